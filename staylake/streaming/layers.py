"""Streaming jobs that maintain the warehouse, each extending one layer further downstream.

State is kept in the stored tables rather than Spark's state store. Arbitrarily late data is
accepted, so no watermark could bound the state store, while tables only patch changed rows.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from staylake.models.dimensions import DIMENSIONS, Dimension
from staylake.models.listings import filter_monthly_rows
from staylake.models.marts import MARTS, Mart
from staylake.plans.raw_layer import RAW_LISTINGS
from staylake.plans.warehouse import Warehouse
from staylake.sources.files import FileSystemClient
from staylake.sources.raw import EXTRACT_COLUMNS, text_schema
from staylake.sources.store import TableStore
from staylake.streaming.inbox import Inbox

_LOADED_DELIVERIES_KEY = "loaded deliveries"


def start_raw_stream(store: TableStore, inbox: Inbox) -> StreamingQuery:
    """Start a stream that appends rows from monthly files to the raw table exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(RAW_LISTINGS, batch_df, f"batch-{batch_id}")

    return inbox.start(
        "raw", filter_monthly_rows(inbox.read(store.spark)), store, append_batch
    )


def ingest_and_archive_raw(
    store: TableStore, landing_dir: str, archive_dir: str
) -> None:
    """Ingest and archive pending deliveries in `landing_dir`, leaving later arrivals in place.

    Spark never reprocesses a path, but a file name may be reused. Each delivery is therefore staged
    at a unique path in `<landing_dir>-loading`, where it remains until a run has loaded it.
    """
    fs = FileSystemClient(store.spark)
    staging_dir = f"{landing_dir.rstrip('/')}-loading"
    for name in _list_deliveries(fs, landing_dir):
        fs.move(f"{landing_dir}/{name}", f"{staging_dir}/{uuid.uuid4().hex}-{name}")
    staged_deliveries = _list_deliveries(fs, staging_dir)
    if not staged_deliveries:
        return

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(
            RAW_LISTINGS,
            filter_monthly_rows(batch_df).drop("claim"),
            f"drained-{batch_id}",
        )
        loaded_claim_ids = batch_df.agg(collect_set("claim")).first()[0]
        store.notes[_LOADED_DELIVERIES_KEY] = sorted(
            {*store.notes.get(_LOADED_DELIVERIES_KEY, []), *loaded_claim_ids}
        )

    inbox = Inbox(staging_dir)
    claim_id_col = regexp_extract(
        "_metadata.file_path", ".*-loading/([0-9a-f]{32})-", 1
    )
    stream_df = inbox.read(store.spark).withColumn("claim", claim_id_col)
    inbox.start("drain", stream_df, store, append_batch).awaitTermination()

    # An externally stopped query terminates without error, possibly before processing its batch.
    reader = store.spark.read.schema(text_schema(EXTRACT_COLUMNS))
    for entry in staged_deliveries:
        (claim_id, _, name), path = entry.partition("-"), f"{staging_dir}/{entry}"
        is_loaded = claim_id in store.notes.get(_LOADED_DELIVERIES_KEY, [])
        if not (is_loaded or reader.parquet(path, recursiveFileLookup=True).isEmpty()):
            raise RuntimeError(
                f"{path} was not loaded; it stays there for the next run"
            )
        fs.archive(path, archive_dir, name)
    with store.transaction():
        store.notes.pop(_LOADED_DELIVERIES_KEY, None)


def _list_deliveries(fs: FileSystemClient, directory: str) -> list[str]:
    hidden_prefixes = ("_", ".")
    return [
        n
        for n in fs.names(directory)
        if not (n.startswith(hidden_prefixes) or n.endswith("_COPYING_"))
    ]


def start_observations_stream(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Start a stream that upserts cleaned observations. Row order and batching do not matter."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.merge_observations(batch_df)

    return inbox.start(
        "observations", inbox.read(warehouse.spark), warehouse.store, upsert_batch
    )


def start_histories_stream(
    warehouse: Warehouse, inbox: Inbox, dimensions: Sequence[Dimension] = DIMENSIONS
) -> StreamingQuery:
    """Start a stream that updates observations and dimension histories.

    Monthly files must arrive complete and in order. The stream fails if a file is older than the
    last one applied or has changed since it was applied. Multiple files in one batch are applied
    individually.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.apply_files(batch_df, dimensions)

    return inbox.start(
        "histories", inbox.read(warehouse.spark), warehouse.store, merge_batch
    )


def start_marts_stream(
    warehouse: Warehouse, inbox: Inbox, marts: Sequence[Mart] = MARTS
) -> StreamingQuery:
    """Start a stream that updates every warehouse layer.

    Areas must be published first. The input requirements of `start_histories_stream` also apply.
    """

    def update_layers(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.advance(batch_df, marts)

    return inbox.start(
        "marts", inbox.read(warehouse.spark), warehouse.store, update_layers
    )
