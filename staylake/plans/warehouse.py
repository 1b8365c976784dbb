"""Persisted warehouse with incremental updates whose cost scales with the load, not total history.

Observations and the fact table are partitioned by month, and a load writes only the listing-months
that it changes. Marts, tests and totals are recomputed only for changed months. SCD2 tables store
closed versions in a separate partition, which is never read during a merge.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, lit, when

from staylake.functions.months import file_months
from staylake.models import census, geography, listings
from staylake.models.dimensions import (
    DIMENSIONS,
    HOST,
    PROPERTY,
    Dimension,
    build_scd2_history,
    get_latest_state,
)
from staylake.models.fact import (
    FACT_TABLE,
    filter_unexpired_versions,
    misfiled,
    select_published_columns,
    wide_fact,
)
from staylake.models.marts import MARTS, Mart
from staylake.operators.checks import find_failing_rows
from staylake.plans import quality
from staylake.plans.applied import AppliedFiles, contents, get_file_months
from staylake.plans.hosts import CURRENT_HOSTS, current_hosts, merge_current_hosts
from staylake.session import run_concurrently
from staylake.sources.monthly_table import UNDATED, MonthlyTable
from staylake.sources.scratch import materialize
from staylake.sources.store import TableStore

REVISIONS = "listing_revisions"
WIDE_FACT = "wide_fact"
ROW_COUNTS = "row_counts"
AREA_DIM_TABLE = "dim_lga"

# Maps each SQL view name to its backing table.
VIEWS = {
    FACT_TABLE: WIDE_FACT,
    **{
        name: name
        for name in (
            AREA_DIM_TABLE,
            *(d.table for d in DIMENSIONS),
            *(m.name for m in MARTS),
        )
    },
}


@dataclass(frozen=True)
class LoadBatch:
    """A batch's new monthly `files` and all revisions of the affected listing-months."""

    files: list[str]
    months: list[str]
    changed: DataFrame


class Warehouse:
    """Modelled tables stored under `root`, or in a new scratch directory by default.

    Opening the warehouse registers `VIEWS` as temp views, which are refreshed on every commit made
    through the same session. Reopen it to pick up commits from another writer.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.store = TableStore(spark, root, on_commit=self._publish_views)
        self.applied = AppliedFiles(self.store, "applied_files")
        self.revisions = MonthlyTable(self.store, REVISIONS, "scraped_date")
        self.facts = MonthlyTable(self.store, WIDE_FACT, "fact_month")
        self._published: dict[str, list[str]] = {}
        self._publish_views()

    def table(self, name: str) -> DataFrame:
        """Return the consumer-facing table, without internal bookkeeping columns."""
        marts = {mart.name: mart for mart in MARTS}
        if name in marts:
            return self.mart(marts[name])
        if name == "listings_clean":
            return listings.standing(self.revisions.read())
        if name == "host_current" and CURRENT_HOSTS in self.store:
            return current_hosts(self.store)
        if name == "host_current":
            return get_latest_state(HOST, self.table("listings_clean"))
        return (
            select_published_columns(self.fact())
            if name == FACT_TABLE
            else self.store.read(name)
        )

    def tables(
        self, names: Iterable[str] = quality.TESTED_TABLES
    ) -> dict[str, DataFrame]:
        """Return tables keyed by name, defaulting to all tables that the test suite reads."""
        return {name: self.table(name) for name in names}

    def monthly_tables(self, months: list[str]) -> dict[str, DataFrame]:
        """Return observations and facts for `months`, and the versions unexpired at their start."""
        start_month = min(set(months) - {UNDATED}, default=None)
        return {
            "listings_clean": listings.standing(self.revisions.read(months)),
            FACT_TABLE: select_published_columns(self.facts.read(months)),
            **{
                d.table: filter_unexpired_versions(
                    self.store.read(d.table), start_month
                )
                for d in DIMENSIONS
            },
        }

    def fact(self, months: int | None = None) -> DataFrame:
        """Read the wide fact table, optionally pruning partitions to the last `months` calendar months."""
        partitions = self.facts.months
        if months:
            partitions = [
                p
                for p in partitions
                if _month_number(partitions[-1]) - _month_number(p) < months
            ]
        return self.facts.read(partitions)

    def mart(self, mart: Mart, ordered: bool = False) -> DataFrame:
        """Return a mart reflecting the current fact table, sorted by its key if `ordered`."""
        return mart.finish(self.store.read(mart.name), ordered)

    def publish_areas(
        self, codes: DataFrame, suburbs: DataFrame, run_time: datetime | None = None
    ) -> None:
        """Overwrite the suburb bridge, merge it into the area history, and rebuild facts if needed.

        Areas missing from the reference lists are closed at `run_time` (default: now, in UTC).
        """
        store = self.store
        old_gazetteer = store.read("gazetteer") if self.facts.exists else None
        with store.transaction():
            store.replace(
                "suburb_bridge", geography.build_suburb_bridge(codes, suburbs)
            )
            bridge = store.read("suburb_bridge")
            store.replace(AREA_DIM_TABLE, merge_area_history(store, bridge, run_time))
            store.replace(
                "gazetteer",
                geography.build_versioned_gazetteer(bridge, store.read(AREA_DIM_TABLE)),
            )
            if (
                old_gazetteer is not None
                and not difference(old_gazetteer, store.read("gazetteer")).isEmpty()
            ):
                self.rebuild_months(self.facts.months)

    def publish_census(self, population: DataFrame, medians: DataFrame) -> None:
        """Overwrite the census population and medians tables."""
        replace = self.store.replace
        with self.store.transaction():
            run_concurrently(
                self.spark,
                partial(
                    replace,
                    "census_population_table",
                    census.build_population_table(population),
                ),
                partial(
                    replace, "census_medians_table", census.build_medians_table(medians)
                ),
            )

    def merge_observations(self, extracts: DataFrame) -> None:
        """Upsert raw rows into the cleaned observations. Idempotent and order-independent."""
        with self.store.transaction():
            batch = self._merge_revisions(
                extracts, lambda incoming_files: incoming_files
            )
            if CURRENT_HOSTS in self.store:
                merge_current_hosts(self.store, self.revisions, batch.changed)

    def apply_files(
        self, extracts: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> None:
        """Merge complete monthly files into the observations and SCD2 tables, as in `advance`."""
        if self.facts.exists:
            self.advance(extracts, marts=())
            return
        with self.store.transaction():
            self.merge_histories(
                self._merge_revisions(extracts, self._admit), dimensions
            )

    def merge_histories(
        self,
        batch: LoadBatch,
        dimensions: Sequence[Dimension] = DIMENSIONS,
        file_by_file: bool = True,
    ) -> None:
        """Apply SCD2 changes for a batch whose observations have already been merged.

        Each file is applied separately unless `file_by_file` is false, which treats the batch as one
        snapshot. Existing histories are always updated; new ones in `dimensions` are backfilled.
        """
        in_batch = col("loaded_in").isin(file_months(batch.files))

        def merge_dimension(dimension: Dimension) -> None:
            if dimension.table in self.store:
                updates = batch.changed.filter(in_batch)
                open_versions = self.store.read(dimension.table, ["open"])
            else:
                updates = self.revisions.read()
                open_versions = None
            if not file_by_file:
                updates = listings.standing(updates).withColumn("loaded_in", lit(1))
            versions = build_scd2_history(
                dimension, updates, open_versions, stored=True
            )
            upsert_versions(self.store, dimension.table, versions)

        to_merge = [
            d
            for d in DIMENSIONS
            if (batch.files if d.table in self.store else d in dimensions)
        ]
        with self.store.transaction():
            run_concurrently(
                self.spark,
                *(partial(merge_dimension, dimension) for dimension in to_merge),
            )

    def advance(
        self,
        extracts: DataFrame,
        marts: Sequence[Mart] = MARTS,
        file_by_file: bool = True,
        concurrent_tasks: Sequence[Callable[[], object]] = (),
    ) -> list[str]:
        """Load complete monthly files through every layer in one commit; return the changed months.

        Previously applied files are skipped. If one has since changed, or a new file predates the
        last applied file, `OutOfOrderError` is raised and nothing is committed. Areas must be
        published first. Existing marts are refreshed in addition to `marts`, and `concurrent_tasks`
        run in parallel with that refresh, against the updated fact table.
        """

        def update_current_hosts(batch: LoadBatch) -> None:
            if batch.files:
                merge_current_hosts(self.store, self.revisions, batch.changed)

        def update_star_schema(batch: LoadBatch) -> list[str]:
            self.merge_histories(batch, file_by_file=file_by_file)
            months = (
                self._patch_fact(batch) if self.facts.exists else self._rebuild_fact()
            )
            run_concurrently(
                self.spark,
                partial(self._refresh_marts, months, marts),
                *concurrent_tasks,
            )
            return months

        with self.store.transaction():
            batch = self._merge_revisions(extracts, self._admit)
            return run_concurrently(
                self.spark,
                partial(update_star_schema, batch),
                partial(update_current_hosts, batch),
            )[0]

    def rebuild_months(self, months: list[str]) -> None:
        """Rebuild facts and marts for `months` from the stored observations and SCD2 tables."""
        with self.store.transaction():
            self._refresh_marts(self._rebuild_fact(months), ())

    def by_month(self, name: str, compute: Callable[[list[str]], dict]) -> list:
        """Return the monthly results cached under `name`, calling `compute` only for stale months."""
        cache = self.store.notes.get(name, {})
        states = {
            m: self.revisions.state(m) + self.facts.state(m)
            for m in self.revisions.months
        }
        stale_months = [
            m for m, state in states.items() if cache.get(m, {}).get("state") != state
        ]
        recomputed = compute(stale_months) if stale_months else {}
        cache = cache | {
            month: {"state": states[month], "figures": recomputed.get(month)}
            for month in stale_months
        }
        self.store.notes[name] = {month: cache[month] for month in states}
        return [cache[month]["figures"] for month in states if cache[month]["figures"]]

    def test_months(self) -> list:
        """Check observations, histories and facts for changed months; return results for all months."""

        def run_monthly_checks(months: list[str]) -> dict:
            tables = self.monthly_tables(months) | self.tables([AREA_DIM_TABLE])
            return quality.findings(quality.MONTHLY_CHECKS, tables)

        with self.store.transaction():
            return self.by_month("findings", run_monthly_checks)

    def test(self, build: str, fatal: bool = False, afresh: bool = False) -> DataFrame:
        """Run and record all checks, reusing cached results for unchanged months unless `afresh`."""

        def run_other_checks() -> list:
            tables = self.tables({check.table for check in quality.OTHER_CHECKS})
            return list(quality.findings(quality.OTHER_CHECKS, tables).values())

        with self.store.transaction():
            if afresh:
                self.store.notes.pop("findings", None)
            monthly_results, other_results = run_concurrently(
                self.spark, self.test_months, run_other_checks
            )
            totals = quality.summarise_check_results(
                self.spark, monthly_results + other_results
            )
            results = quality.store_results(self.store, totals, build)
        quality.report_failures(results, fatal)
        return results

    def offending_rows(self, table: str, column: str, test: str) -> DataFrame:
        """Return the failing rows for one check, identified as in the test results."""
        checks_by_key = {
            (check.table, check.column, check.test): check
            for check in quality.CHECK_SUITE
        }
        check = checks_by_key[table, column, test]
        return find_failing_rows(check, self.tables(check.tables))

    def count_rows(
        self, raw: DataFrame, fatal: bool = False, **minimums: int
    ) -> DataFrame:
        """Record row counts for the `raw` listings and main tables, and check them against minimums."""
        modelled_tables = self.tables(
            name for name in quality.MINIMUM_ROWS if name != "raw_listings"
        )
        counts = quality.check_row_counts(
            {"raw_listings": raw, **modelled_tables}, **minimums
        )
        self.store.replace(ROW_COUNTS, counts)
        quality.report_failures(self.table(ROW_COUNTS), fatal)
        return self.table(ROW_COUNTS)

    def _publish_views(self) -> None:
        for name, table in VIEWS.items():
            if table not in self.store:
                if self._published.pop(name, None) is not None:
                    self.spark.catalog.dropTempView(name)
            elif self._published.get(name) != self.store.folders(table):
                self.table(name).createOrReplaceTempView(name)
                self._published[name] = self.store.folders(table)

    def _admit(self, incoming_files: dict) -> dict:
        new_files = self.applied.new_among(incoming_files)
        self.applied.record(new_files)
        return new_files

    def _merge_revisions(
        self, extracts: DataFrame, select_files: Callable[[dict], dict]
    ) -> LoadBatch:
        """Upsert revisions from the files that `select_files` selects based on their contents."""

        def get_affected_keys() -> DataFrame | None:
            if self.revisions.months:
                return materialize(
                    self.revisions.groups_of(listings.parse_raw_rows(extracts)),
                    "touched",
                )
            return None

        incoming_files, affected_keys = run_concurrently(
            self.spark, partial(contents, extracts), get_affected_keys
        )
        files = select_files(incoming_files)
        if self.revisions.exists and not files:
            return LoadBatch([], [], self.revisions.read([]))
        incoming_rows = extracts.filter(col("source_file").isin(list(files)))
        existing_keys = existing_revisions = None
        if affected_keys is not None:
            existing_keys = materialize(
                self.revisions.held_among(affected_keys, get_file_months(files)), "held"
            )
            existing_revisions = materialize(
                self.revisions.read(get_file_months(files), existing_keys), "revised"
            )
        merged = listings.build_merged_revisions(incoming_rows, existing_revisions)
        return LoadBatch(list(files), *self.revisions.upsert(merged, existing_keys))

    def _fact_of(self, revisions: DataFrame, months: list[str]) -> DataFrame:
        histories = {
            dimension: self.store.read(dimension.table) for dimension in DIMENSIONS
        }
        observations = listings.standing(revisions)
        start_month = min(months, default=None)
        return wide_fact(
            observations, self.store.read("gazetteer"), histories, start_month
        )

    def _rebuild_fact(self, months: list[str] | None = None) -> list[str]:
        months = [
            m
            for m in (self.revisions.months if months is None else months)
            if m != UNDATED
        ]
        self.facts.replace(self._fact_of(self.revisions.read(months), months), months)
        return months

    def _patch_fact(self, batch: LoadBatch) -> list[str]:
        """Upsert the batch's listing-months and any whose dimension keys its new versions invalidate."""
        months = [month for month in batch.months if month != UNDATED]
        if not months:
            return []
        months_to_check = [month for month in self.facts.months if month >= months[0]]

        def upsert_facts() -> None:
            self.facts.upsert(self._fact_of(batch.changed, months))

        def find_stale_keys(existing_facts: DataFrame) -> DataFrame | None:
            keys = self.facts.groups_of(
                misfiled(existing_facts, self.store.read(PROPERTY.table))
            )
            return None if keys.isEmpty() else materialize(keys, "misfiled")

        _, stale_keys = run_concurrently(
            self.spark,
            upsert_facts,
            partial(find_stale_keys, self.facts.read(months_to_check)),
        )
        if stale_keys is not None:
            months += self.facts.upsert(
                self._fact_of(
                    self.revisions.read(months_to_check, stale_keys), months_to_check
                )
            )[0]
        return sorted(set(months))

    def _refresh_marts(
        self, months: list[str], requested_marts: Sequence[Mart]
    ) -> None:
        def refresh(mart: Mart) -> None:
            if mart.name not in self.store:
                metrics = mart.monthly_figures(self.fact())
            else:
                is_changed_month = array_contains(
                    lit(months).cast("array<date>"), col("month_year")
                )
                unchanged = self.store.read(mart.name).filter(~is_changed_month)
                metrics = mart.monthly_figures(self.facts.read(months)).unionByName(
                    unchanged
                )
            self.store.replace(mart.name, metrics.hint("rebalance"))

        to_refresh = [
            mart
            for mart in MARTS
            if (months if mart.name in self.store else mart in requested_marts)
        ]
        run_concurrently(self.spark, *(partial(refresh, mart) for mart in to_refresh))


def merge_area_history(
    store: TableStore, bridge: DataFrame, run_time: datetime | None
) -> DataFrame:
    """Return the areas in `bridge` merged with any stored area history, effective at `run_time`."""
    current_areas = geography.build_area_dimension(bridge)
    if AREA_DIM_TABLE not in store:
        return current_areas
    effective_at = run_time or datetime.now(timezone.utc)
    return geography.merge_area_versions(
        store.read(AREA_DIM_TABLE), current_areas, f"{effective_at:%Y-%m-%d %H:%M:%S}"
    )


def upsert_versions(store: TableStore, table: str, versions: DataFrame) -> None:
    """Write `versions` to an SCD2 table, overwriting open versions and appending closed ones."""
    partition = when(col("valid_to").isNull(), "open").otherwise("closed")
    store.rewrite(table, versions, partition, ["open"])


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames, respecting duplicate counts."""
    return old.exceptAll(new).union(new.exceptAll(old))


def _month_number(label: str) -> int:
    year, month, _ = label.split("-")
    return int(year) * 12 + int(month)
