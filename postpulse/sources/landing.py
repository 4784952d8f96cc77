"""Readers for the scraper's raw JSON files in the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from postpulse import schemas
from postpulse.functions.expressions import evaluate_once
from postpulse.functions.payloads import (
    parse_tagged_array,
    tagged_as_int,
    tagged_as_string,
    tagged_fields,
)
from postpulse.functions.times import to_utc_time
from postpulse.sources.json_lines import read_json_lines
from postpulse.sources.scratch import Materializer, pin_as_table

# Maps column names to the scraper's JSON keys where the two differ.
SCRAPER_KEYS = {
    "created_at": "createdAt",
    "like_count": "likeCount",
    "retweet_count": "retweetCount",
    "user_name": "userName",
}


def with_scraper_keys(data_type: DataType) -> DataType:
    """Recursively rename struct fields to match the scraper's JSON keys."""
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                SCRAPER_KEYS.get(field.name, field.name),
                with_scraper_keys(field.dataType),
            )
            for field in data_type
        ]
    )


LANDED_ITEM_SCHEMA = with_scraper_keys(schemas.SCRAPED_ITEM_SCHEMA)
POSITION_COLUMNS = ("subject", "dataset_id", "item_pos")


def read_landed_items(
    spark: SparkSession, location: str, materialize: Materializer = pin_as_table
) -> DataFrame:
    """Scraped items from JSON Lines files under ``location/dataset_id=<id>/``.

    Each line is one item with its ``subject`` and ``item_pos``. Such files split across tasks,
    so a dataset may have any size, and tasks list them, so there may be any number of datasets.
    """
    return _rename_scraper_fields(
        read_json_lines(spark, location, LANDED_ITEM_SCHEMA, materialize)
    )


def check_landed_items(
    spark: SparkSession, location: str, materialize: Materializer = pin_as_table
) -> DataFrame:
    """Validate the input of ``read_landed_items``, returning one row per ``dataset_id``.

    ``sound`` is true if every line is a well-formed JSON object with a subject and a position.
    """
    schema = StructType.fromDDL(
        "subject string, item_pos long, corrupt string, dataset_id string"
    )
    lines = read_json_lines(
        spark, location, schema, materialize, columnNameOfCorruptRecord="corrupt"
    )
    lines = lines.fillna({"dataset_id": ""})
    is_valid = F.expr(
        "corrupt IS NULL AND subject IS NOT NULL AND item_pos IS NOT NULL"
    )
    return lines.groupBy("dataset_id").agg(F.bool_and(is_valid).alias("sound"))


def parse_download(body: Column) -> Column:
    """Parse a scraper dataset's JSON array into items, or null if it is malformed.

    String fields accept strings and integers, and count fields accept in-range integers. Any other
    value nulls only that field. An element or author that is not a JSON object becomes null.
    """
    item_schema = StructType(
        [field for field in LANDED_ITEM_SCHEMA if field.name not in POSITION_COLUMNS]
    )
    return F.transform(
        parse_tagged_array(body), lambda element: _coerce_to_type(element, item_schema)
    )


def _coerce_to_type(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StructType):
        return (
            tagged_as_int(value)
            if data_type == schemas.INT
            else tagged_as_string(value)
        )

    def coerce_fields(fields: Column) -> Column:
        coerced = (
            _coerce_to_type(fields[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(fields.isNotNull(), F.struct(*coerced))

    return evaluate_once(tagged_fields(value, data_type.names), coerce_fields)


def read_downloads(spark: SparkSession, location: str) -> DataFrame:
    """One row per raw download under ``location/subject=<name>/dataset_id=<id>/``.

    A download is a file with one JSON array. ``items`` is that array, or null for a broken file.
    One task parses a file, so bulk scrapes are better landed for ``read_landed_items``.
    """
    items = parse_download(F.col("value")).alias("items")
    files = _read_whole_files(spark, location, "subject string, dataset_id string")
    return files.select("subject", "dataset_id", "fetched_at", items)


def explode_download_items(
    downloads: DataFrame, start_pos: Column | int = 0
) -> DataFrame:
    """Explode ``read_downloads`` output into items, numbered in array order from ``start_pos``."""
    items = downloads.select("*", F.posexplode("items").alias("place", "item"))
    items = items.withColumn("item_pos", F.col("place") + start_pos)
    return _rename_scraper_fields(items.select(*POSITION_COLUMNS, "item.*"))


def _rename_scraper_fields(landed_items: DataFrame) -> DataFrame:
    landed_items = landed_items.withColumn(
        "dataset_id", F.coalesce("dataset_id", F.lit(""))
    )
    item = F.struct(*LANDED_ITEM_SCHEMA.names).cast(schemas.SCRAPED_ITEM_SCHEMA)
    return landed_items.select(item.alias("item")).select("item.*")


def read_downloaded_listings(spark: SparkSession, location: str) -> DataFrame:
    """Read one run listing per file under ``location/subject=<name>/listing_id=<number>/``."""
    files = _read_whole_files(spark, location, "subject string, listing_id long")
    return files.withColumnRenamed("value", "body").select(
        *schemas.RUN_LISTING_SCHEMA.names
    )


def _read_whole_files(
    spark: SparkSession, location: str, partition_ddl: str
) -> DataFrame:
    files = spark.read.schema(f"value string, {partition_ddl}").text(
        location, wholetext=True
    )
    return files.withColumn(
        "fetched_at", to_utc_time(F.col("_metadata.file_modification_time"))
    )
