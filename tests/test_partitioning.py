"""Test that large shuffles are dictionary-encoded and sized by row count without data loss."""

import pytest
from pyspark.sql.functions import col

from staylake.models.dimensions import DIMENSIONS
from staylake.operators import joins, partitioning
from staylake.operators.partitioning import compact_repartition
from staylake.session import override_settings
from tests.shuffles import count_shuffled_rows, collect_shuffles
from tests.support import assert_same_rows, seen, format_rows, make_star


def test_encoded_shuffle_preserves_common_rare_and_null_values(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10_000)
    # The first and last column groups have more distinct values than the dictionary can hold.
    df = spark.range(70_000).selectExpr(
        "id",
        "string(id) AS a",
        "element_at(array('', 'x', 'X', 'x ', null), int(id % 5) + 1) AS b",
        "nullif(id % 3, 1) AS c",
        "nullif(id % 2 = 0, true) AS d",
        "nullif(-id, -7) AS e",
    )
    column_groups = [["a"], ["b"], ["c", "d"], ["e"]]
    assert_same_rows(compact_repartition(df, "id", stored=df, coded=column_groups), df)
    with pytest.raises(ValueError, match="at most 4"):
        compact_repartition(df, "id", stored=df, coded=[[name] for name in "abcde"])


def test_encoded_shuffle_size_is_independent_of_string_length(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10_000)

    def measure_shuffle_bytes(name_expr: str) -> int:
        df = spark.range(20_000).selectExpr("id", f"{name_expr} AS name")
        repartitioned_df = compact_repartition(df, "id", stored=df, coded=[["name"]])
        return sum(shuffle.size for shuffle in collect_shuffles(repartitioned_df))

    short_expr = "string(id % 500)"
    long_expr = "sha2(string(id % 500), 256)"
    assert measure_shuffle_bytes(long_expr) < 1.1 * measure_shuffle_bytes(short_expr)


@pytest.mark.parametrize("row_limit", [20, 1000], ids=["salted", "broadcast"])
def test_fact_partition_count_scales_with_observation_count(
    spark, monkeypatch, row_limit
):
    rows = [
        seen(n, f"2020-0{m}-10", host_id=min(n, 70)) for n in range(99) for m in (5, 6)
    ]
    rows += [
        seen(1, "2020-06-20", host_id=2, property_type="Annexe", accommodates=9),
        seen(
            2,
            "2020-06-20",
            host_neighbourhood=None,
            room_type=None,
            availability_30=None,
        ),
    ]
    star = make_star(spark, *rows)
    single_partition_fact = star.fact(*DIMENSIONS)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(joins, "_COUNT_ROWS_ABOVE", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", row_limit)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact = star.fact(*DIMENSIONS)
        assert count_shuffled_rows(fact, "price") == len(rows)
        assert fact.rdd.getNumPartitions() == 10
        assert format_rows(fact) == format_rows(single_partition_fact)


def test_hot_key_detection_does_not_shuffle_all_keys(spark):
    df = spark.range(30_000).selectExpr("id", "least(id, 20000) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS found")
    joined = joins.salted_join(df, lookup_df, {"key": col("key")}, ["id"])
    assert 0 < count_shuffled_rows(joined, "count") < 5000
