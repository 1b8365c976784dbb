"""Discovery, validation and loading of the CSV files in the `landing_files` table."""

from pyspark.sql import DataFrame, SparkSession

from staylake.landing import appends, deliveries, intake, releases, replacements
from staylake.sources.raw import read_raw
from staylake.sources.store import TableStore

RECORD_QUARANTINE = "record_quarantine"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "landing_files")


def monthly_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's pending monthly extracts in the required load order."""
    return deliveries.get_pending_extracts(_files(spark, data_dir))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file passes strict load validation."""
    return deliveries.build_validation_report(_files(spark, data_dir))


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's header as sanitised, unique column names."""
    return deliveries.header_columns(_files(spark, data_dir))


def csv_listing_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append accepted monthly listing files as string columns. `get_rejected_files` lists the rest."""
    return appends.append_listing_files(
        TableStore(spark, output), _files(spark, data_dir)
    )


def landing_intake_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and clean each feed's listing files, and return the status of each file."""
    return intake.ingest_deliveries(TableStore(spark, output), _files(spark, data_dir))


def csv_clip_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append accepted suburb files to a two-column table, dropping extra trailing fields."""
    return appends.append_suburb_files(
        TableStore(spark, output), _files(spark, data_dir)
    )


def csv_bad_record_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed records from all delivered files, with a rejection reason for each."""
    store = TableStore(spark, output)
    store.replace(
        RECORD_QUARANTINE, deliveries.find_malformed_records(_files(spark, data_dir))
    )
    return store.read(RECORD_QUARANTINE)


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether header-defined tables are created, kept or rebuilt as file schemas drift."""
    return replacements.detect_schema_drift(_files(spark, data_dir))


def csv_full_replace_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fully refresh the header-defined tables and return their final contents, one row per cell."""
    return replacements.replace_feed_tables(
        TableStore(spark, output), _files(spark, data_dir)
    )


def lga_history_from_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build area history from code list releases, closing areas that a release drops."""
    return releases.merge_releases(TableStore(spark, output), _files(spark, data_dir))
