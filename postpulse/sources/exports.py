"""Read historical CSV exports, whose quoted fields may span multiple lines."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.text import empty_as_null
from postpulse.sources.files import Folder, first_line, folder_value, escape_glob
from postpulse.sources.tables import empty_dataframe

MAX_CONCURRENT_HEADER_READS = 16


def read_history_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read ``tweet``, ``state`` and ``state_code`` from a CSV export, using each file's header.

    Empty fields become null, and empty files are skipped. Multiline CSV is not splittable, so one
    task parses each file: split large exports into many files.
    """
    files = [unquote(uri) for uri in spark.read.text(location).inputFiles()]
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(MAX_CONCURRENT_HEADER_READS) as pool:
        for file, header in zip(files, pool.map(partial(first_line, spark), files)):
            files_by_header[header].append(file)
    dfs = [
        _read_csv_group(spark, paths, header)
        for header, paths in files_by_header.items()
        if header
    ]
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else empty_dataframe(spark, schemas.POST_PAYLOAD_SCHEMA)
    )


def _read_csv_group(spark: SparkSession, files: list[str], header: str) -> DataFrame:
    (header_cols,) = csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")])
    required_cols = schemas.POST_PAYLOAD_SCHEMA.names
    missing = [name for name in required_cols if name not in header_cols]
    if missing:
        raise ValueError(
            f"the CSV export {files[0]} has no column {', '.join(missing)}"
        )

    raw_cols = [f"cell_{index}" for index in range(len(header_cols))]
    reader = spark.read.schema(schemas.record(**dict.fromkeys(raw_cols, schemas.TEXT)))
    # Set lineSep explicitly: auto-detection would also rewrite line endings inside quoted fields.
    reader = reader.options(header=True, multiLine=True, escape='"', lineSep="\n")
    df = reader.csv([escape_glob(file) for file in files])
    if header.endswith("\r"):
        df = df.withColumn(raw_cols[-1], F.regexp_replace(raw_cols[-1], r"\r\z", ""))
    columns = (
        empty_as_null(F.col(raw_cols[header_cols.index(name)])).alias(name)
        for name in required_cols
    )
    return df.select(*columns)


def exports_by_subject(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each subject to its CSV directory, for exports stored as ``location/subject=<name>/``."""
    folder = Folder(spark, location)
    return {folder_value(name): folder.path(name) for name in folder.names("subject=")}
