import pytest

from staylake.cli import main
from staylake.plans.warehouse import Warehouse
from tests.support import (
    write_listing_files,
    write_reference_files,
    write_to_inbox,
    seen,
)


def test_warehouse_commands_end_to_end(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    inbox_dir = tmp_path / "inbox"
    warehouse_dir = str(tmp_path / "warehouse")
    write_reference_files(landing_dir)
    write_listing_files(landing_dir, seen(1, "2020-05-10"))
    write_to_inbox(inbox_dir, "june", seen(1, "2020-06-10"))

    assert main(["load", str(landing_dir), warehouse_dir]) == 0
    assert main(["monthly", str(landing_dir), warehouse_dir, "--fatal-tests"]) == 0
    assert "05_2020.csv" in capsys.readouterr().out
    write_listing_files(landing_dir, seen(1, "2020-05-10", price="5"))
    assert main(["monthly", str(landing_dir), warehouse_dir]) == 1
    assert main(["backfill", str(landing_dir), warehouse_dir, "05_2020.csv"]) == 0
    assert spark.table("fact_listing_monthly").first().avg_price == 5
    assert main(["follow", str(inbox_dir), warehouse_dir]) == 0
    assert list(Warehouse(spark, warehouse_dir).applied.contents) == [
        "05_2020.csv",
        "06_2020.csv",
    ]
    assert main(["check", warehouse_dir]) == 0
    assert main(["check", warehouse_dir, "--minimum", "fact_listing_monthly=3"]) == 1


def test_logs_name_of_missing_input_file(spark, tmp_path, caplog):
    assert (
        main(["monthly", str(tmp_path), str(tmp_path / "warehouse"), "--bootstrap"])
        == 1
    )
    assert "reference/lga_codes.csv" in caplog.text


def test_query_command_resolves_name_and_writes_parquet(spark, data_root, tmp_path):
    output_dir = str(tmp_path / "shares")
    data_dir = str(data_root / "sf0.001")
    assert (
        main(["query", "market.census_age_shares", data_dir, "--to", output_dir]) == 0
    )
    assert "pct_age_65_plus" in spark.read.parquet(output_dir).columns
    with pytest.raises(SystemExit):
        main(["query", "market.no_such_query", str(data_root)])
