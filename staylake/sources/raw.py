"""Schemas and readers for the raw tables, which store source values as unmodified strings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from staylake.session import apply_defaults

# Source file columns, in file order.
LISTING_COLUMNS = (
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)
AREA_COLUMNS = ("lga_code", "lga_name")
SUBURB_COLUMNS = ("lga_name", "suburb_name")

# Ingested listing rows also record their source file.
EXTRACT_COLUMNS = (*LISTING_COLUMNS, "source_file")

LANDING_SCHEMA = (
    "delivery_id bigint, feed_id bigint, kind string, file_name string,"
    " arrived_at timestamp_ntz, content string"
)


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


_FIXED_SCHEMAS = {
    "listing_extracts": text_schema(EXTRACT_COLUMNS),
    "lga_codes": text_schema(AREA_COLUMNS),
    "lga_suburbs": text_schema(SUBURB_COLUMNS),
    "landing_files": LANDING_SCHEMA,
}


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`. Census table schemas are inferred from the files."""
    reader = apply_defaults(spark).read
    if table in _FIXED_SCHEMAS:
        reader = reader.schema(_FIXED_SCHEMAS[table])
    return reader.parquet(f"{data_dir}/{table}.parquet")


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw listing rows from all source files, including non-monthly files."""
    return read_raw(spark, data_dir, "listing_extracts")


def read_area_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the official area list and the suburb-to-area mapping."""
    return read_raw(spark, data_dir, "lga_codes"), read_raw(
        spark, data_dir, "lga_suburbs"
    )
