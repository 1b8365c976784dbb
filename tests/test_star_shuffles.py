"""Test that the single-pass build ranks only duplicate observations and keeps scratch data small."""

import random

import pyarrow.parquet as pq

from staylake.models.dimensions import HOST
from staylake.plans import star
from staylake.sources.files import iter_input_file_sizes
from tests.shuffles import count_shuffled_rows
from tests.support import seen, format_rows, make_star


def test_unique_observations_are_materialized_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(star, "materialize", lambda df, purpose: df)
    revisions = make_star(
        spark, *(seen(n, "2020-05-10") for n in (0, *range(100)))
    ).revisions
    assert count_shuffled_rows(revisions, "price") <= 3
    assert len(revisions.collect()) == 100


def test_fact_prunes_unused_host_history_columns(spark):
    star_schema = make_star(spark, seen(1, "2020-05-10"))
    file_columns = (
        pq.read_schema(file).names for file in star_schema.fact(HOST).inputFiles()
    )
    history_columns = {
        name for names in file_columns if "valid_to" in names for name in names
    }
    assert history_columns == {"host_id", "host_is_superhost", "valid_from", "valid_to"}
    assert format_rows(
        star_schema.histories(HOST)[HOST], "host_name", "host_since"
    ) == ["Ann|2015-02-01"]


def test_scratch_tables_compress_as_well_as_stored_tables(spark, store):
    # Host names are random digit strings.
    rows = (
        seen(n, "2020-05-10", host_name=random.Random(n).getrandbits(256))
        for n in range(4000)
    )
    revisions = make_star(spark, *rows).revisions
    store.replace("revisions", revisions)
    assert sum(iter_input_file_sizes(revisions)) < 1.3 * store.size(
        "revisions", ["all"]
    )
