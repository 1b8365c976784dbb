"""Test that fact table joins shuffle only the required rows and columns."""

from staylake.models.dimensions import DIMENSIONS, HOST
from staylake.operators import joins
from staylake.session import override_settings
from tests.shuffles import NO_BROADCAST_SETTINGS, count_shuffled_rows, collect_shuffles
from tests.support import assert_same_rows, seen, format_rows, make_star


def test_host_surrogate_keys_are_computed_after_join(spark):
    rows = (
        seen(1, "2020-05-10"),
        seen(1, "2020-06-10"),
        seen(2, "2020-06-10", host_id=None),
    )
    star = make_star(spark, *rows)
    surrogate_keys = [row.host_dim_id for row in star.histories(HOST)[HOST].collect()]
    with override_settings(spark, NO_BROADCAST_SETTINGS):
        fact_df = star.fact(HOST)
        history_shuffles = [
            shuffle
            for shuffle in collect_shuffles(fact_df)
            if "valid_to" in shuffle.columns
        ]
    assert history_shuffles and not any(
        "host_dim_id" in shuffle.columns for shuffle in history_shuffles
    )
    assert sorted(row.host_dim_id for row in fact_df.collect()) == sorted(
        ["-1", *surrogate_keys]
    )


def test_redundant_updated_at_timestamp_is_not_shuffled(spark):
    fact_df = make_star(spark, seen(1, "2020-05-10"), seen(1, "2020-06-10")).fact(HOST)
    assert count_shuffled_rows(fact_df, "updated_at") == 0
    assert format_rows(fact_df, "host_valid_from") == ["2020-05-10", "2020-06-10"]


def test_rollup_and_large_host_history_join_share_one_shuffle(spark, monkeypatch):
    rows = [
        seen(n, f"2020-0{m}-10", host_id=min(n, 50)) for n in range(100) for m in (5, 6)
    ]
    host_updates = {1: 2, 3: 0, 4: None, 5: 5, 6: 50, 70: 50, 100: None}
    rows += [
        seen(n, "2020-06-20", host_id=host_id, price=7)
        for n, host_id in host_updates.items()
    ]
    star = make_star(spark, *rows)
    broadcast_fact_df = star.fact(*DIMENSIONS)
    monkeypatch.setattr(joins, "_COUNT_ROWS_ABOVE", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 20)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = star.fact(*DIMENSIONS)
        assert count_shuffled_rows(fact_df, "room_type") == len(rows)
        assert_same_rows(fact_df, broadcast_fact_df)
