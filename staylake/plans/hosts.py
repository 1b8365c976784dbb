"""Incrementally maintain the table of each host's latest observation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    unix_date,
    when,
)

from staylake.models.dimensions import HOST, latest_first_order
from staylake.models.listings import standing
from staylake.operators.joins import lookup_join
from staylake.operators.membership import split_by_bloom_filter
from staylake.operators.ranking import first_per_key
from staylake.sources.monthly_table import MonthlyTable
from staylake.sources.store import TableStore

CURRENT_HOSTS = "current_hosts"

_HOST_COLUMNS = [HOST.key, *HOST.attributes, "updated_at"]
# Observations with a null date sort after all dated ones.
_MAX_DAY_SENTINEL = 2**31 - 1


def current_hosts(store: TableStore) -> DataFrame:
    """Return the latest observation of each host."""
    return store.read(CURRENT_HOSTS).select(_HOST_COLUMNS)


def merge_current_hosts(
    store: TableStore, revisions: MonthlyTable, changed_revisions: DataFrame
) -> None:
    """Upsert hosts from `changed_revisions`, which must already be stored in `revisions`.

    Older observations are read only when a correction reassigns a host's latest one to another host.
    """
    if CURRENT_HOSTS in store:
        existing = store.read(CURRENT_HOSTS).drop("withdrawn")
        revised_keys = standing(changed_revisions).selectExpr(
            "listing_id AS listing", "updated_at AS day"
        )
        join_condition = expr("listing_id = listing AND updated_at <=> day")
        joined = existing.join(revised_keys, join_condition, "left")
        flagged = joined.withColumn("withdrawn", isnotnull("listing"))
        candidates = _select_host_observations(changed_revisions).unionByName(
            flagged.drop("listing", "day")
        )
    else:
        candidates = _get_latest_day_candidates(
            _select_host_observations(revisions.read())
        )
    _upsert_latest_hosts(store, candidates, replacing=store.parts(CURRENT_HOSTS))

    if "withdrawn" in store.parts(CURRENT_HOSTS):
        withdrawn_hosts = store.read(CURRENT_HOSTS, ["withdrawn"]).selectExpr(
            HOST.key, "true AS wanted"
        )
        observations = _select_host_observations(revisions.read())
        host_history = lookup_join(
            observations, withdrawn_hosts, {HOST.key: col(HOST.key)}, ["listing_id"]
        )
        _upsert_latest_hosts(
            store, host_history.filter("wanted").drop("wanted"), replacing=["withdrawn"]
        )


def _select_host_observations(revisions: DataFrame) -> DataFrame:
    observations = standing(revisions).dropna(subset=HOST.key)
    return observations.selectExpr(*_HOST_COLUMNS, "listing_id", "false AS withdrawn")


def _get_latest_day_candidates(observations: DataFrame) -> DataFrame:
    """Return the observations from each host's latest day, without shuffling attribute columns.

    The result may include Bloom filter false positives.
    """
    epoch_day = coalesce(
        unix_date(col("updated_at").cast("date")), lit(_MAX_DAY_SENTINEL)
    )
    with_day = observations.withColumn("_day", epoch_day)
    latest_days = with_day.groupBy(HOST.key).agg(F.max("_day").alias("_day"))
    return split_by_bloom_filter(with_day, latest_days, [HOST.key, "_day"])[0].drop(
        "_day"
    )


def _upsert_latest_hosts(
    store: TableStore, candidates: DataFrame, replacing: list[str]
) -> None:
    latest = first_per_key(
        candidates, [HOST.key], [*latest_first_order(), asc("withdrawn")]
    )
    partition = when(col("withdrawn"), "withdrawn").otherwise("standing")
    store.rewrite(CURRENT_HOSTS, latest, partition, replacing)
