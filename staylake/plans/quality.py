"""Data quality checks and minimum row counts for the warehouse tables."""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from staylake.functions.columns import named
from staylake.functions.keys import UNKNOWN_KEY
from staylake.models.dimensions import DIMENSIONS
from staylake.models.fact import FACT_TABLE, GRAIN
from staylake.models.marts import MARTS
from staylake.operators.checks import (
    Check,
    accepted_values,
    failures_by_scope,
    not_null,
    relationships,
    run_checks,
    unique,
)
from staylake.sources.monthly_table import month_label
from staylake.sources.store import TableStore

log = logging.getLogger(__name__)

TEST_RESULTS = "test_results"

_PRIMARY_KEYS = (
    ("host_current", "host_id"),
    *((dimension.table, dimension.surrogate) for dimension in DIMENSIONS),
    ("dim_lga", "lga_dim_id"),
    ("dim_lga", "lga_code"),
    ("census_population_table", "lga_code"),
    ("census_medians_table", "lga_code"),
)

CHECK_SUITE = (
    not_null("listings_clean", "listing_id"),
    not_null("listings_clean", "updated_at"),
    unique(
        "suburb_bridge", "lga_code_suburb_name", "concat(lga_code, '-', suburb_name)"
    ),
    *(
        make_check(table, column)
        for table, column in _PRIMARY_KEYS
        for make_check in (not_null, unique)
    ),
    accepted_values("dim_host", "host_is_superhost", "true", "false"),
    *(not_null(FACT_TABLE, column) for column in GRAIN),
    accepted_values(FACT_TABLE, "active_flag", "true", "false"),
    *(
        relationships(
            FACT_TABLE,
            d.surrogate,
            d.table,
            d.surrogate,
            f"{d.surrogate} != '{UNKNOWN_KEY}'",
        )
        for d in DIMENSIONS
    ),
    relationships(
        FACT_TABLE,
        "host_lga_dim_id",
        "dim_lga",
        "lga_dim_id",
        f"host_lga_dim_id != '{UNKNOWN_KEY}'",
    ),
    # A host's area may be unknown, but every listing should resolve to a known area.
    relationships(FACT_TABLE, "listing_lga_dim_id", "dim_lga", "lga_dim_id"),
    *(
        not_null(mart.name, column)
        for mart in MARTS
        for column in (*mart.segment, "month_year")
        if column != "accommodates"
    ),
)
TESTED_TABLES = sorted({table for check in CHECK_SUITE for table in check.tables})

# Tables checked per month, and the date column that determines the month. This is safe because
# surrogate keys derive from `valid_from`, so duplicates share a month, and no load removes
# dimension versions that a fact references.
MONTH_COLUMNS = {
    "listings_clean": "scraped_date",
    FACT_TABLE: "fact_month",
    **{dimension.table: "valid_from" for dimension in DIMENSIONS},
}
MONTHLY_CHECKS = tuple(check for check in CHECK_SUITE if check.table in MONTH_COLUMNS)
OTHER_CHECKS = tuple(check for check in CHECK_SUITE if check.table not in MONTH_COLUMNS)

# The fact may have duplicate listing-months, so only its strict variant must be unique on the grain.
STRICT_GRAIN_CHECK = unique(
    "fact_strict_grain", "_".join(GRAIN), f"struct({', '.join(GRAIN)})"
)

# Tables counted after a run, and the minimum row count for each (None for no minimum).
MINIMUM_ROWS = {
    "raw_listings": 1,
    "listings_clean": None,
    FACT_TABLE: 1,
    "dim_host": None,
    "dim_property": None,
    "mart_host_lga": 1,
    "mart_listing_neighbourhood": None,
    "mart_property_type": None,
}


class QualityError(Exception):
    """Raised when data quality or row count checks fail. `failed` holds their result rows."""

    def __init__(self, failed: list[Row]):
        super().__init__("; ".join(str(row.asDict()) for row in failed))
        self.failed = failed


def all_checks_passed(results: DataFrame) -> bool:
    """Return whether every check in `results` passed."""
    return results.filter(~col("passed")).isEmpty()


def report_failures(results: DataFrame, fatal: bool) -> None:
    """Log any failed checks, or raise them as a `QualityError` if `fatal` is set."""
    failed = results.filter(~col("passed")).drop("passed").collect()
    if failed and fatal:
        raise QualityError(failed)
    if failed:
        log.warning("FAILED: %s", QualityError(failed))
    else:
        log.info("PASSED")


def run_and_record_tests(
    store: TableStore,
    tables: Mapping[str, DataFrame],
    build_id: str,
    fatal: bool = False,
    only: str | None = None,
) -> DataFrame:
    """Run the suite, or just the checks for table `only`, and store the results under `build_id`."""
    checks = (
        [check for check in (*CHECK_SUITE, STRICT_GRAIN_CHECK) if check.table == only]
        if only
        else CHECK_SUITE
    )
    results = store_results(store, run_checks(checks, tables), build_id)
    report_failures(results, fatal)
    return results


def store_results(store: TableStore, results: DataFrame, build_id: str) -> DataFrame:
    """Append check results under `build_id` and read them back from the store."""
    store.append(TEST_RESULTS, results.withColumn("build", lit(build_id)), build_id)
    return store.read(TEST_RESULTS, [build_id]).drop("build")


def findings(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> dict[str | None, list]:
    """Return check failures by month. Tables without a month column are reported under None."""
    scopes = {
        table: month_label(date_col)
        for table, date_col in MONTH_COLUMNS.items()
        if table in tables
    }
    if scopes:
        # Grouping by month takes a second shuffle, so do it only for checks that failed.
        failed_indices = {
            row.number for row in failures_by_scope(checks, tables, {}).collect()
        }
        checks = [checks[index] for index in sorted(failed_indices)]
    if not checks:
        return {}
    failures_by_month = defaultdict(list)
    for index, month, failure_count, invalid_values in failures_by_scope(
        checks, tables, scopes
    ).collect():
        failures_by_month[month].append(
            [_check_identifier_sql(checks[index]), failure_count, invalid_values]
        )
    return {month: sorted(failures) for month, failures in failures_by_month.items()}


def summarise_check_results(
    spark: SparkSession, monthly_failures: Iterable[list]
) -> DataFrame:
    """Aggregate per-month failures into table-level results for the whole suite."""
    failure_counts = Counter()
    invalid_values = defaultdict(set)
    for check_id, count, values in chain.from_iterable(monthly_failures):
        failure_counts[check_id] += count
        invalid_values[check_id].update(values)
    check_ids = map(_check_identifier_sql, CHECK_SUITE)
    values_sql = ", ".join(
        f"({check_id}, {len(invalid_values[check_id]) or failure_counts[check_id]}L)"
        for check_id in check_ids
    )
    return spark.sql(
        f"SELECT /*+ COALESCE(1) */ *, failures = 0 AS passed FROM VALUES {values_sql}"
        " AS results (table_name, column_name, test_name, failures)"
    )


def _check_identifier_sql(check: Check) -> str:
    return f"'{check.table}', '{check.column}', '{check.test}'"


def check_row_counts(tables: Mapping[str, DataFrame], **overrides: int) -> DataFrame:
    """Check each table's row count against its minimum. Keyword arguments override `MINIMUM_ROWS`."""
    minimums = MINIMUM_ROWS | overrides

    def count_rows(name: str) -> DataFrame:
        minimum = lit(minimums.get(name)).cast("bigint")
        return tables[name].agg(
            *named(relation=lit(name), row_count=F.count("*"), minimum_rows=minimum)
        )

    counts = reduce(DataFrame.unionByName, map(count_rows, tables))
    return counts.withColumn(
        "passed", col("row_count") >= coalesce("minimum_rows", lit(0))
    )
