"""Helpers that read shuffle metrics from executed query plans, for testing shuffle volume."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from staylake.operators.joins import BROADCAST_LIMIT_SETTING

# Disable broadcast joins so small test tables use the same join strategy as large ones.
NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int
    size: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute the query and return the columns, row count and bytes written for each shuffle."""
    df.collect()
    return list(_iter_plan_shuffles(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Return the total number of rows written by shuffles that include `column`."""
    return sum(
        shuffle.rows for shuffle in collect_shuffles(df) if column in shuffle.columns
    )


def _iter_plan_shuffles(node) -> Iterator[Shuffle]:
    name = node.nodeName()
    if name == "Exchange":
        metric_names = ("shuffleRecordsWritten", "shuffleBytesWritten")
        metric_values = (
            node.metrics().apply(metric).value() for metric in metric_names
        )
        yield Shuffle(list(node.schema().fieldNames()), *metric_values)
    if name == "AdaptiveSparkPlan":
        yield from _iter_plan_shuffles(node.executedPlan())
    if name.endswith("QueryStage"):
        yield from _iter_plan_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _iter_plan_shuffles(node.children().apply(index))
