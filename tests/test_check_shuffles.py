"""Test that data quality checks pack hashed keys to reduce shuffle size without collisions."""

from staylake.operators.checks import (
    find_failing_values,
    relationships,
    run_checks,
    unique,
)
from tests.shuffles import count_shuffled_rows, collect_shuffles
from tests.support import format_rows


def test_hashed_keys_shuffle_fewer_bytes_than_their_hex_length(spark):
    keys_df = spark.range(20_000).selectExpr("md5(string(id)) AS key")
    results_df = run_checks([unique("keys", "key")], {"keys": keys_df})
    assert sum(shuffle.size for shuffle in collect_shuffles(results_df)) < 30 * 20_000


def test_key_packing_causes_no_collisions(spark):
    unique_keys = ["6A" * 16, "6b" * 16, "k" * 16]
    duplicate_keys = ["6a" * 16, "j" * 16, "z" * 32, "é" * 16, ""]
    keys_df = spark.createDataFrame(
        [(key,) for key in unique_keys + duplicate_keys * 2], "key string"
    )
    failures_df = find_failing_values([unique("keys", "key")], {"keys": keys_df})
    assert format_rows(failures_df, "value", "row_count") == sorted(
        f"{key}|2" for key in duplicate_keys
    )


def test_key_shared_by_unique_and_relationship_checks_is_shuffled_once(spark):
    keys = [(key,) for key in (*range(1000), 5, 5, None, None)]
    tables = {
        "hosts": spark.createDataFrame(keys, "key int"),
        "facts": spark.createDataFrame([(5,), (6,), (6,), (-3,), (-3,)], "host int"),
    }
    checks = [unique("hosts", "key"), relationships("facts", "host", "hosts", "key")]
    failures_df = find_failing_values(checks, tables)
    assert count_shuffled_rows(failures_df, "bytes") < 1100
    assert format_rows(failures_df) == [
        "facts|host|relationships|-3|2",
        "hosts|key|unique|5|3",
    ]
