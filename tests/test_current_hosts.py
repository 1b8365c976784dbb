"""Test that the current hosts merge shuffles attributes only for each host's latest date."""

from staylake.plans import hosts
from staylake.plans.warehouse import Warehouse
from tests.shuffles import count_shuffled_rows
from tests.support import extracts, seen, format_rows


def test_host_attributes_from_earlier_months_are_not_shuffled(
    spark, tmp_path, monkeypatch
):
    rows = [
        seen(n, f"2020-0{month}-10", host_id=n, host_name=f"month {month}")
        for n in range(100)
        for month in range(1, 9)
    ]
    rows += [seen(0, None, "01_2020.csv", host_id=0, host_name="undated")]
    warehouse = Warehouse(spark, str(tmp_path))
    written_dfs = []
    warehouse.merge_observations(extracts(spark, *rows))
    monkeypatch.setattr(
        warehouse.store, "rewrite", lambda _, df, *args: written_dfs.append(df)
    )
    hosts.merge_current_hosts(
        warehouse.store, warehouse.revisions, warehouse.revisions.read()
    )
    assert count_shuffled_rows(written_dfs[0], "host_name") < 110
    assert format_rows(written_dfs[0], "host_name") == ["month 8"] * 99 + ["undated"]
