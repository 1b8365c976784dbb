"""Test that writing a table partitioned by month does not require a sort."""

from staylake.session import apply_defaults


def test_partitioned_write_does_not_sort(spark, tmp_path):
    session = apply_defaults(spark.newSession())
    session.sql(
        "CREATE TABLE by_month (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
        f" LOCATION '{tmp_path}'"
    )
    try:
        plan = session.sql(
            "EXPLAIN INSERT INTO by_month SELECT id, id % 12 FROM range(99)"
        ).first()
    finally:
        session.sql("DROP TABLE by_month")
    assert "WriteFiles" in plan[0] and "Sort " not in plan[0]
