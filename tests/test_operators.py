"""Test the generic operators against plain Python references, using random input with a hot key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from staylake.operators import checks, history, joins
from staylake.operators.components import connected_components
from staylake.operators.median import mark_median_values
from staylake.operators.sequences import OrderedRows
from staylake.session import override_settings
from staylake.sources.scratch import materialize
from tests.support import format_rows, to_tuples


def make_df(spark, columns: str, rows):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns.split()))


def merge_batches_sequentially(batches: list[dict], close_missing: bool) -> Counter:
    """Return SCD2 versions as (key, opening batch, valid_from, valid_to).

    Batch n runs at time 100 + n.
    """
    versions, open_versions = [], {}
    for batch_id, timestamps in enumerate(batches):
        for key, timestamp in timestamps.items():
            if key in open_versions and timestamp <= open_versions[key][2]:
                continue
            if key in open_versions:
                open_versions[key][3] = timestamp
            open_versions[key] = [key, batch_id, timestamp, None]
            versions.append(open_versions[key])
        for key in open_versions.keys() - timestamps.keys() if close_missing else ():
            open_versions.pop(key)[3] = 100 + batch_id
    return Counter(map(tuple, versions))


@pytest.fixture
def batches() -> list[dict]:
    rng = random.Random(1)
    return [
        {key: batch_id + rng.randrange(-3, 3) for key in rng.sample(range(200), 150)}
        for batch_id in range(8)
    ]


@pytest.fixture
def sightings(spark, batches):
    rows = [
        (
            key,
            batch_id,
            timestamp,
            batch_id,
            101 + batch_id if batch_id + 1 < len(batches) else None,
        )
        for batch_id, timestamps in enumerate(batches)
        for key, timestamp in timestamps.items()
    ]
    return make_df(spark, "key opened_in valid_from batch next_run", rows)


def test_timestamp_versions_match_sequential_merge(batches, sightings):
    versions = history.build_timestamp_versions(
        sightings.drop("next_run"), "key", "batch"
    )
    assert Counter(to_tuples(versions)) == merge_batches_sequentially(
        batches, close_missing=False
    )


def test_snapshot_versions_match_sequential_merge_with_deletes(batches, sightings):
    versions = history.build_snapshot_versions(sightings, "key", "batch", "next_run")
    assert Counter(
        to_tuples(versions.drop("end_reason"))
    ) == merge_batches_sequentially(batches, close_missing=True)
    reasons = versions.selectExpr(
        "valid_to >= 100 AS at_run_time", "end_reason"
    ).distinct()
    assert format_rows(reasons) == ["false|replaced", "null|null", "true|deleted"]


def test_reverted_attributes_start_new_version(spark):
    rows = [
        (1, None, 1, 2),
        (1, None, 2, 3),
        (1, "b", 3, 4),
        (1, None, 4, 5),
        (1, None, 5, None),
    ]
    merged = history.merge_unchanged_versions(
        make_df(spark, "key name valid_from valid_to", rows), "key", ["name"]
    )
    assert format_rows(merged) == ["1|1|3|null|2", "1|3|4|b|1", "1|4|null|null|2"]


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["salted", "broadcast"])
def test_as_of_join_matches_version_valid_at_event_time(spark, limit):
    intervals = [(1, "old", 10, 20), (1, "new", 20, None), (None, "keyless", 0, None)]
    versions = materialize(
        make_df(spark, "key name valid_from valid_to", intervals), "versions"
    )
    events = [
        (1, 9),
        (1, 10),
        (1, 19),
        (1, 20),
        (1, 20),
        (2, 20),
        (None, 20),
        (1, None),
    ]
    with override_settings(spark, {joins.BROADCAST_LIMIT_SETTING: limit}):
        joined = joins.as_of_join(
            make_df(spark, "key at", events), versions, ["key"], "at", ["at"]
        )
    matched = ["1|10|old", "1|19|old", "1|20|new", "1|20|new"]
    unmatched = ["1|9|null", "1|null|null", "2|20|null", "null|20|null"]
    assert format_rows(joined, "key", "at", "name") == matched + unmatched


def test_lookup_join_salts_hot_and_null_keys_above_broadcast_limit(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1L WHEN 1 THEN id END AS key"
    )
    lookup_df = materialize(
        spark.range(30_000).selectExpr("id AS key", "-id AS found"), "table"
    )
    shuffle_settings = {
        joins.BROADCAST_LIMIT_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with override_settings(spark, shuffle_settings):
        joined = joins.lookup_join(df, lookup_df, {"key": col("key")}, ["id"])
        result = to_tuples(joined.withColumn("task", spark_partition_id()))
    assert len(result) == 30_000
    assert all(value == (key and -key) for _, key, value, _ in result)
    assert max(Counter(row[-1] for row in result).values()) < 4000


def test_fits_broadcast_requires_materialized_table(spark):
    assert not joins.fits_broadcast(spark.range(1))
    assert joins.fits_broadcast(materialize(spark.range(1), "one"))


@pytest.mark.parametrize("later", [False, True])
def test_with_nearest_skips_nulls_across_partitions(spark, later):
    rng = random.Random(2)
    start = datetime(2020, 10, 4, 2)
    rows = [
        (
            rng.choice([1, 1, 2]),
            start + timedelta(seconds=20 * rng.randrange(60)),
            number,
        )
        for number in range(300)
    ]
    expected, nearest = {}, {}
    for key, _, number in sorted(rows, reverse=later):
        expected[number] = nearest.get(key)
        if number % 15 == 0:
            nearest[key] = number
    events_df = spark.createDataFrame(rows, "key int, at timestamp_ntz, number int")
    value = expr("if(number % 15 = 0, number, null)")
    with override_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "30"},
    ):
        ordered = OrderedRows.of(events_df, ["key"], ["at", "number"])
    assert ordered.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 15
    result_df = ordered.with_nearest("nearest", value, later).rows
    assert dict(to_tuples(result_df.select("number", "nearest"))) == expected


def test_mark_median_values_gives_exact_median_from_histogram(spark):
    rng, groups = random.Random(3), defaultdict(list)
    rows = [(rng.randrange(60), rng.choice([None, *range(6)])) for _ in range(300)]
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    histogram = make_df(spark, "key value", rows).groupBy("key", "value").count()
    marked = mark_median_values(histogram, ["key"], "value", "count", "middle")
    medians = marked.groupBy("key").avg("middle")
    assert dict(to_tuples(medians)) == {
        k: statistics.median(v) if v else None for k, v in groups.items()
    }


def test_connected_components_converges_quickly_on_chains_stars_and_cycles(
    spark, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        "staylake.operators.components.materialize",
        lambda df, purpose: materialize_calls.append(purpose)
        or materialize(df, purpose),
    )
    random_nodes = random.Random(4).sample(range(-5000, -100), 2000)
    components = [
        list(range(60)),
        random_nodes,
        list(range(100, 150)),
        [2**62, 7_000, 7_001],
    ]
    edges = [pair for chain in components[:2] for pair in zip(chain, chain[1:])]
    edges += [(149, leaf) for leaf in components[2]] * 2
    edges += [(2**62, 7_000), (7_000, 7_001), (7_001, 2**62), (None, 1)]
    nodes_by_label = defaultdict(list)
    for node, label in to_tuples(connected_components(make_df(spark, "a b", edges))):
        nodes_by_label[label].append(node)
    assert {label: sorted(nodes) for label, nodes in nodes_by_label.items()} == {
        min(nodes): sorted(nodes) for nodes in components
    }
    assert materialize_calls.count("labels") <= 12


def test_connected_components_on_random_graph_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("staylake.operators.components.EDGES_PER_PART", 100)
    edges = np.random.default_rng(5).integers(0, 5000, (2700, 2))
    edges = edges[edges[:, 0] != edges[:, 1]]
    labels = list(range(5000))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    result_df = connected_components(make_df(spark, "a b", edges.tolist()))
    assert sorted(to_tuples(result_df)) == [
        (node, labels[node]) for node in np.unique(edges)
    ]


def test_each_check_type_reports_failure_count_and_failing_rows(spark):
    child_rows = [
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (4, "x"),
        (5, "x"),
        (6, "-1"),
        (7, None),
        (8, None),
    ]
    tables = {
        "child": make_df(spark, "id code", child_rows),
        "parent": make_df(spark, "name", [("a",), ("a",), ("unused",), (None,)]),
        "empty": spark.range(0),
    }
    expected_by_check = {
        checks.not_null("child", "code"): (2, "78"),
        checks.unique("child", "code"): (2, "12345"),
        checks.unique("child", "pair", "id || code"): (0, ""),
        checks.accepted_values("child", "code", "'a'", "'b'"): (2, "456"),
        checks.relationships("child", "code", "parent", "name", "code != '-1'"): (
            2,
            "45",
        ),
        checks.unique("empty", "id"): (0, ""),
    }
    results = to_tuples(checks.run_checks(list(expected_by_check), tables))
    assert len(results) == len(expected_by_check)
    for check, (failures, ids) in expected_by_check.items():
        assert (
            check.table,
            check.column,
            check.test,
            failures,
            failures == 0,
        ) in results
        assert format_rows(checks.find_failing_rows(check, tables), "id") == list(ids)
