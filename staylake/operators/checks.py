"""Declarative data quality checks, any number of which run as a single query.

Each table is scanned once and reduced to the values its checks need. These are counted per check
and value, which validates both uniqueness and referential integrity without a join that a hot key
or an unknown member could skew. A key with both kinds of check is counted only once.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from staylake.operators.joins import lookup_join
from staylake.sources.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A check that validates the SQL expression `value` on the rows of `table` matching `where`."""

    table: str
    column: str
    test: str
    value: str
    where: str
    parent_table: str | None = None
    parent_column: str | None = None

    @property
    def tables(self) -> set[str]:
        """The names of the tables that the check reads."""
        return {self.table, self.parent_table or self.table}


def not_null(table: str, column: str) -> Check:
    """Build a not-null check. Each row with a null counts as a failure."""
    return Check(table, column, "not_null", column, f"{column} IS NULL")


def unique(table: str, column: str, expression: str | None = None) -> Check:
    """Build a uniqueness check. Each duplicated non-null value counts as a failure.

    If `expression` is given, it is checked instead and `column` serves as its label.
    """
    value = expression or column
    return Check(table, column, "unique", value, f"({value}) IS NOT NULL")


def accepted_values(table: str, column: str, *literals: str) -> Check:
    """Build a check that fails for each distinct non-null value not among the SQL `literals`."""
    where = f"{column} NOT IN ({', '.join(literals)})"
    return Check(table, column, "accepted_values", column, where)


def relationships(
    table: str, column: str, parent_table: str, parent_column: str, where: str = "true"
) -> Check:
    """Build a referential integrity check on the rows matching `where`.

    Each row whose non-null key is missing from the parent table counts as a failure.
    """
    where = f"{column} IS NOT NULL AND ({where})"
    return Check(
        table, column, "relationships", column, where, parent_table, parent_column
    )


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check, with its number of `failures` and whether it `passed`."""
    # Add a zero-failure row per check so that checks with no matching rows are still reported.
    default_rows_sql = f"SELECT int(id), 0 FROM range(0, {len(checks)}, 1, 1)"
    return _run_check_query(
        checks,
        tables,
        f"""SELECT inline(array(test)), failures, failures = 0 AS passed
        FROM (SELECT {_build_check_metadata_sql(checks)}[number] AS test, sum(failures) AS failures
              FROM (SELECT number, failures FROM judged UNION ALL {default_rows_sql})
              GROUP BY number)""",
    )


def find_failing_values(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each failing `value` of every check, as a string, with its row count."""
    return _run_check_query(
        checks,
        tables,
        f"SELECT inline(array({_build_check_metadata_sql(checks)}[number])), value, row_count"
        " FROM judged WHERE failures > 0",
    )


def failures_by_scope(
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    scopes: Mapping[str, Column],
) -> DataFrame:
    """Count `failures` per check `number` and `scope`, omitting scopes with no failures.

    `scopes` partitions some of the tables by a string expression; the others have one null scope.
    Failures are additive across scopes, provided that equal values of a unique column always share
    a scope. The exception is an accepted-values check: count its distinct `refused` values instead.
    """
    is_accepted_values = (
        f"{_build_check_metadata_sql(checks)}[number].test_name = 'accepted_values'"
    )
    return _run_check_query(
        checks,
        tables,
        f"""SELECT number, scope, sum(failures) AS failures,
            collect_set(if({is_accepted_values}, value, null)) AS refused
        FROM judged WHERE failures > 0 GROUP BY number, scope""",
        scopes,
    )


def _build_check_metadata_sql(checks: Sequence[Check]) -> str:
    structs = (
        f"struct('{c.table}' AS table_name, '{c.column}' AS column_name, '{c.test}' AS test_name)"
        for c in checks
    )
    return f"array({', '.join(structs)})"


def _map_parent_unique_checks(checks: Sequence[Check]) -> dict[int, int]:
    """Map relationship checks to the uniqueness checks on their parent keys, by index."""
    index_by_parent = {
        (c.parent_table, c.parent_column): i for i, c in enumerate(checks)
    }
    return {
        index_by_parent[check.table, check.value]: index
        for index, check in enumerate(checks)
        if (check.table, check.value) in index_by_parent
        and check == unique(check.table, check.value)
    }


def _run_check_query(
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    select_sql: str,
    scopes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run `select_sql` on the `judged` CTE, which holds failures per check `number` and value."""
    projections = defaultdict(list)

    def add_projection(
        table: str, index: int, value: str, where: str, is_parent: bool
    ) -> None:
        struct_sql = (
            f"struct({index} AS number, string({value}) AS text, {is_parent} AS parent)"
        )
        projections[table].append(f"CASE WHEN {where} THEN {struct_sql} END")

    parent_checks = _map_parent_unique_checks(checks)
    for index, check in enumerate(checks):
        if index not in parent_checks.values():
            add_projection(check.table, index, check.value, check.where, False)
        if check.parent_table:
            add_projection(check.parent_table, index, check.parent_column, "true", True)
    scans = (
        f"SELECT inline(array({', '.join(exprs)})), _scope AS scope FROM {{{table}}}"
        for table, exprs in projections.items()
    )
    has_parent = (
        "bool_or(parent) OVER (PARTITION BY number, is_hex, bytes)"
        if scopes
        else "parent"
    )
    # Most checked values are hashed keys, so shuffle them as 16 bytes instead of 32 hex digits.
    values_sql = f"""SELECT *, octet_length(text) = 32 AND lower(hex(unhex(text))) <=> text AS is_hex
        FROM ({" UNION ALL ".join(scans)}) WHERE number IS NOT NULL"""
    counts_sql = f"""SELECT number, is_hex, scope, bytes,
            count_if(NOT parent) AS row_count, count_if(parent) AS parents
        FROM (SELECT *, if(is_hex, unhex(text), binary(text)) AS bytes FROM ({values_sql}))
        GROUP BY number, is_hex, scope, bytes"""
    parent_indices = ", ".join(
        str(parent_checks.get(i, "int(null)")) for i in range(len(checks))
    )
    outcomes_sql = f"""array(
        struct(number, row_count, parents > 0 AS parent),
        CASE WHEN parents > 1 AND bytes IS NOT NULL THEN
            struct(array({parent_indices})[number] AS number, parents AS row_count, false AS parent)
        END)"""
    failures_sql = f"""
        SELECT number, if(is_hex, lower(hex(bytes)), string(bytes)) AS value, scope, row_count,
            CASE {_build_check_metadata_sql(checks)}[number].test_name
                WHEN 'unique' THEN if(row_count > 1, 1, 0)
                WHEN 'accepted_values' THEN 1
                ELSE if({has_parent}, 0, row_count)
            END AS failures
        FROM (SELECT is_hex, scope, bytes, inline({outcomes_sql}) FROM ({counts_sql}))
        WHERE number IS NOT NULL"""
    scope_cols = defaultdict(lambda: lit(None).cast("string"), scopes or {})
    inputs = {
        table: tables[table].withColumn("_scope", scope_cols[table])
        for table in projections
    }
    return tables[checks[0].table].sparkSession.sql(
        f"WITH judged AS ({failures_sql}) {select_sql}", **inputs
    )


def find_failing_rows(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows of the checked table that cause the check's failures."""
    df = tables[check.table].filter(check.where)
    if check.test not in ("unique", "relationships"):
        return df
    failures_df = find_failing_values([check], tables).selectExpr(
        "value", "true AS _failed"
    )
    join_keys = {"value": expr(f"string({check.value})")}
    joined_df = lookup_join(
        df, materialize(failures_df, "failed-values"), join_keys, df.columns
    )
    return joined_df.filter("_failed").drop("_failed")
