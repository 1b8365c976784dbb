"""The file source shared by all streams: a landing directory for raw Parquet files."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylake.session import apply_defaults
from staylake.sources.raw import EXTRACT_COLUMNS, text_schema
from staylake.sources.store import TableStore


@dataclass(frozen=True)
class Inbox:
    """A monitored directory. Files and subdirectories must arrive atomically, with unique names.

    `interval` sets the processing-time trigger, e.g. '10 minutes'. If omitted, the stream processes
    all available data and then stops.
    """

    folder: str
    interval: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of raw rows with the fixed all-string schema."""
        return (
            apply_defaults(spark)
            .readStream.schema(text_schema(EXTRACT_COLUMNS))
            .option("recursiveFileLookup", True)
            # By default, Spark skips files more than a week older than the newest file.
            .option("maxFileAge", "36500d")
            .parquet(self.folder)
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        store: TableStore,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that runs `process_batch` in one `store` transaction per micro-batch.

        The checkpoint is saved under the store root, so a restarted query resumes from it. The last
        batch may be replayed after a failure, so `process_batch` must be idempotent.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with store.transaction():
                process_batch(batch_df, batch_id)

        # Record the checkpoint path in the store, so resetting the store also resets its streams.
        with store.transaction():
            checkpoint_dir = store.notes.setdefault(
                f"stream {name}", f"streams/{name}-{uuid.uuid4().hex}"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/{checkpoint_dir}")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )
