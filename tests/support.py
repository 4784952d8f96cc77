"""Test helpers for building small tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse import schemas

NOON = datetime(2024, 4, 1, 12)


def after(seconds: float) -> datetime:
    """Return ``NOON`` plus the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def to_arrow_table(rows: Iterable[Mapping | Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write each input table to ``folder`` as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_file(path: Path, text: str) -> str:
    """Write a UTF-8 text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def evaluate(
    spark: SparkSession, column_fn, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values)).repartition(
        2
    )
    result: Column = column_fn(F.col("value"))
    return [
        row[1]
        for row in sorted(df.select("place", result).collect(), key=lambda r: r[0])
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert the columns of ``expected`` match in any row order, with 1e-9 float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            zip(*table.select(expected.column_names).to_pydict().values()),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_share(df: DataFrame, group_col: Column) -> float:
    """Return the fraction of rows with the most frequent value of ``group_col``."""
    sizes = [size for _, size in df.groupBy(group_col.alias("part")).count().collect()]
    return max(sizes) / sum(sizes)


def scraped_item(
    dataset_id: str, item_pos: int, post_id: str, **overrides: object
) -> dict:
    """Build a scraped post, defaulting to subject ``ada``, location Austin and noon UTC."""
    return {
        "id": post_id,
        "subject": "ada",
        "dataset_id": dataset_id,
        "item_pos": item_pos,
        "created_at": "Mon Apr 01 07:00:00 -0500 2024",
        "text": f"post {post_id}",
        "author": {"location": "Austin"},
        **overrides,
    }


def post_payload(
    tweet: object, state: object = "Ohio", state_code: object = "OH"
) -> bytes:
    """Build the JSON payload that a producer publishes to an input topic."""
    return json.dumps(
        {"tweet": tweet, "state": state, "state_code": state_code}
    ).encode()


def score_payload(
    scored_at: object, name: object = "ada", **overrides: object
) -> bytes:
    """Build a JSON payload for the sentiment topic, omitting null fields."""
    score = {
        "state": "Ohio",
        "sentiment": 1,
        "timestamp": str(scored_at),
        "name": name,
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in score.items() if value is not None}
    ).encode()


def listing_body(*dataset_ids: object) -> str:
    """Build a run listing response body for the given dataset IDs."""
    return json.dumps(
        {"data": {"items": [{"defaultDatasetId": name} for name in dataset_ids]}}
    )


def geocoder_body(display_name: str, lat: str = "40.1", lon: str = "-83.2") -> str:
    """Build a geocoder response body with a single result."""
    return json.dumps([{"display_name": display_name, "lat": lat, "lon": lon}])


def _sort_key(row: Sequence) -> list:
    return [
        (0, 0) if v is None else (1, round(v, 7) if isinstance(v, float) else v)
        for v in row
    ]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(value) is type(wanted) and value == wanted
