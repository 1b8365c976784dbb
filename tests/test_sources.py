"""Test CSV files, the table store and scratch tables with synthetic, sometimes malformed, data."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif
from staylake.sources import monthly_table
from staylake.sources.files import FileSystemClient
from staylake.sources.monthly_table import UNDATED, MonthlyTable
from staylake.sources.scratch import materialize
from staylake.sources.store import DEFAULT_PARTITION, TableStore
from tests.support import format_rows

EDGE_CASE_CELLS = [
    None,
    "",
    " pad ",
    "NaN",
    "#x",
    'a,"b"',
    "\\",
    "x\n\n,y\n",
    "x\r\ny",
    "x\ry",
    "岚\U0001f3e1",
]


def quote_csv_cell(cell: str | None) -> str:
    return "" if cell is None else '"' + cell.replace('"', '""') + '"'


def test_archive_appends_timestamp_and_never_overwrites(spark, tmp_path):
    source = tmp_path / "07_2020.csv"
    archive = tmp_path / "archive"
    for content in ("first", "second"):
        source.write_text(content)
        target = Path(FileSystemClient(spark).archive(str(source), str(archive)))
        assert re.fullmatch(r"07_2020_\d{8}-\d{6}(-2)?\.csv", target.name)
        assert not source.exists()
    assert sorted(file.read_text() for file in archive.iterdir()) == ["first", "second"]


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert format_rows(materialized_df) == ["0", "1", "2"]


def test_replace_supports_reading_from_target_table(spark, store):
    store.replace("numbers", spark.range(2))
    original_df = store.read("numbers")
    store.replace("numbers", original_df.selectExpr("id + 5 AS id"))
    assert format_rows(TableStore(spark, store.root).read("numbers")) == ["5", "6"]
    assert format_rows(original_df) == ["0", "1"]
    assert [
        folder in original_df.inputFiles()[0] for folder in store.unused_folders()
    ] == [True]


@pytest.mark.parametrize(
    ("limits", "folders"),
    [({}, 4), ({"MOST_PATCHES": 2}, 2), ({"COMPACT_AT_BYTES": 0}, 1)],
    ids=["patched", "patches merged", "month rewritten"],
)
def test_monthly_table_upsert_keeps_latest_rows_per_key(
    spark, store, monkeypatch, limits, folders
):
    for name, value in limits.items():
        monkeypatch.setattr(monthly_table, name, value)
    table = MonthlyTable(store, "visits", "day", ["key"])
    may = "DATE '2020-05-09'"
    june = "DATE '2020-06-09'"
    for values in (
        f"(1, {may}, 'a'), (1, {may}, 'b'), (2, {may}, 'c'), (1, {june}, 'd'), (1, null, 'e')",
        f"(1, {may}, 'f'), (1, null, 'g')",
        f"(3, {may}, 'h')",
        f"(1, {may}, 'i'), (1, {may}, 'i')",
    ):
        table.upsert(spark.sql(f"VALUES {values} AS visits (key, day, value)"))
    assert table.months == ["2020-05-01", "2020-06-01", UNDATED]
    assert format_rows(table.read(), "value") == list("cdghii")
    assert len(store.folders("visits", ["2020-05-01", "2020-05-01_patches"])) == folders


def test_failed_transaction_rolls_back(spark, store):
    store.replace("kept", spark.range(1))
    with pytest.raises(Exception, match="halfway"), store.transaction():
        store.reset()
        store.notes["progress"] = 1
        store.replace("added", spark.range(1))
        assert list(TableStore(spark, store.root)) == ["kept"]
        store.replace(
            "kept", spark.range(1).selectExpr("bigint(raise_error('halfway')) AS id")
        )
    for reader in (store, TableStore(spark, store.root)):
        assert (list(reader), reader.notes, format_rows(reader.read("kept"))) == (
            ["kept"],
            {},
            ["0"],
        )


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    concurrent_writer = TableStore(spark, store.root)
    store.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace("numbers", spark.range(2))
    assert format_rows(concurrent_writer.read("numbers")) == ["0"]


def test_append_is_idempotent_per_partition(spark, store):
    for partition in ("a", "a", "b"):
        store.append("numbers", spark.range(1), partition)
    assert format_rows(store.read("numbers")) == ["0", "0"]
    with pytest.raises(ValueError, match="columns"):
        store.append("numbers", spark.range(1).toDF("other"), "c")


def test_rewrite_overwrites_only_specified_partitions(spark, store):
    partition_expr = nullif(col("id") % 3, lit(0))
    store.rewrite("numbers", spark.range(3), partition_expr, [])
    store.rewrite("numbers", spark.range(4, 6), partition_expr, ["1"])
    assert store.parts("numbers") == ["1", "2", DEFAULT_PARTITION]
    assert format_rows(store.read("numbers")) == ["0", "2", "4", "5"]
    assert format_rows(store.read("numbers", ["2", "absent"])) == ["2", "5"]
