"""Track each feed's high-water mark so incremental runs can resume from its latest delivery."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from staylake.functions.months import OutOfOrderError
from staylake.landing.deliveries import ARRIVAL_ORDER_COLUMNS
from staylake.operators.joins import lookup_join
from staylake.sources.store import TableStore


def get_latest_per_feed(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each feed."""
    # Avoid a window here: Spark would push it below other per-feed windows and shuffle entire feeds.
    latest = max_by(struct(*deliveries.columns), struct(*ARRIVAL_ORDER_COLUMNS))
    return deliveries.groupBy("feed_id").agg(latest.alias("last")).select("last.*")


@contextmanager
def incremental_transaction(
    store: TableStore, table: str, deliveries: DataFrame
) -> Iterator[DataFrame]:
    """Open a transaction and yield each feed's latest delivery in `table` plus newer `deliveries`.

    An unprocessed delivery that predates its feed's high-water mark can no longer be applied. It is
    logged as `refused`, and `OutOfOrderError` is raised after the other deliveries are committed.
    """
    ledger = _ledger_table_name(table)
    partition = f"load-{store.version + 1}"
    is_incremental = table in store
    if is_incremental:
        stored = store.read(table)
        arrival = struct(*ARRIVAL_ORDER_COLUMNS)
        unprocessed = deliveries.join(store.read(ledger), "delivery_id", "anti")
        watermarks = stored.select("feed_id", arrival.alias("reached"))
        joined = lookup_join(
            unprocessed, watermarks, {"feed_id": col("feed_id")}, ["delivery_id"]
        )
        flagged = joined.withColumn(
            "refused", (arrival < col("reached")).eqNullSafe(True)
        )
        to_apply = stored.unionByName(
            flagged.filter("NOT refused").select(stored.columns)
        )
    else:
        flagged = deliveries.withColumn("refused", lit(False))
        to_apply = deliveries

    with store.transaction():
        store.append(
            ledger,
            flagged.select("feed_id", *ARRIVAL_ORDER_COLUMNS, "refused"),
            partition,
        )
        yield to_apply
    if is_incremental and (
        rejected_count := store.read(ledger, [partition]).filter("refused").count()
    ):
        raise OutOfOrderError(
            f"{rejected_count} deliveries came after later ones of their feed; see {ledger}"
        )


def get_out_of_order_deliveries(store: TableStore, table: str) -> DataFrame:
    """Return the deliveries rejected for `table` because a later one was already applied."""
    return store.read(_ledger_table_name(table)).filter("refused").drop("refused")


def _ledger_table_name(table: str) -> str:
    return f"{table}_ledger"
