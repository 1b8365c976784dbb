"""Test that marts count hosts without shuffling per-host measures."""

from staylake.models.marts import NEIGHBOURHOOD_MART
from tests.shuffles import collect_shuffles


def test_mart_shuffle_size_is_independent_of_per_host_revenue(spark):
    def measure_shuffle_bytes(cardinality: int) -> int:
        fact_df = spark.range(20_000).selectExpr(
            "'Northby' AS listing_neighbourhood",
            "DATE '2020-05-01' AS fact_month",
            "id AS host_id",
            "TIMESTAMP_NTZ '2020-05-01' AS host_valid_from",
            *(
                f"true AS {name}"
                for name in ("host_is_superhost", "is_primary", "active_flag")
            ),
            *(f"90.00 AS {name}" for name in ("avg_price", "avg_review_rating")),
            f"pmod(xxhash64(id), {cardinality}) AS total_stays_active",
            f"cast(pmod(hash(id), {cardinality}) AS decimal(12, 2)) AS revenue_active",
        )
        return sum(
            shuffle.size for shuffle in collect_shuffles(NEIGHBOURHOOD_MART.of(fact_df))
        )

    assert measure_shuffle_bytes(10**9) < 1.05 * measure_shuffle_bytes(1)


def measure_mart_shuffle_bytes(spark, **overrides: str) -> int:
    column_exprs = {
        "listing_neighbourhood": "'Northby'",
        "fact_month": "DATE '2020-05-01'",
        "host_id": "7L",
        "host_valid_from": "TIMESTAMP_NTZ '2020-05-01'",
        **dict.fromkeys(("host_is_superhost", "is_primary", "active_flag"), "true"),
        **dict.fromkeys(("avg_price", "avg_review_rating", "revenue_active"), "90.00"),
        "total_stays_active": "1L",
    } | overrides
    fact_df = spark.range(0, 20_000, 1, 2).selectExpr(
        *(f"{v} AS {k}" for k, v in column_exprs.items())
    )
    return sum(
        shuffle.size for shuffle in collect_shuffles(NEIGHBOURHOOD_MART.of(fact_df))
    )


def test_mart_shuffle_size_is_independent_of_per_price_revenue(spark):
    price_expr = "cast(id AS decimal(10, 2))"
    revenue_expr = "cast(hash(id) AS decimal(12, 2))"
    varied_revenue_bytes = measure_mart_shuffle_bytes(
        spark, avg_price=price_expr, revenue_active=revenue_expr
    )
    assert varied_revenue_bytes < 1.05 * measure_mart_shuffle_bytes(
        spark, avg_price=price_expr
    )


def test_mart_shuffle_size_does_not_grow_with_interleaved_segments(spark):
    contiguous_bytes, interleaved_bytes = (
        measure_mart_shuffle_bytes(
            spark,
            host_id="bigint(hash(id))",
            listing_neighbourhood=f"md5(string({segment_expr}))",
        )
        for segment_expr in ("id DIV 40", "id DIV 10000 * 250 + id % 250")
    )
    assert interleaved_bytes < 1.2 * contiguous_bytes


def test_long_segment_names_do_not_add_shuffle_overhead_per_month(spark):
    def measure_host_shuffle_bytes(segment_expr: str) -> int:
        fact_df = spark.range(0, 20_000, 1, 2).selectExpr(
            f"{segment_expr} AS listing_neighbourhood",
            "add_months(DATE '2020-05-01', int(id % 40)) AS fact_month",
            "7L AS host_id",
            "TIMESTAMP_NTZ '2020-05-01' AS host_valid_from",
            *(
                f"true AS {flag}"
                for flag in ("host_is_superhost", "is_primary", "active_flag")
            ),
            *(
                f"90.00 AS {measure}"
                for measure in ("avg_price", "avg_review_rating", "revenue_active")
            ),
            "1L AS total_stays_active",
        )
        shuffles = collect_shuffles(NEIGHBOURHOOD_MART.of(fact_df))
        return sum(shuffle.size for shuffle in shuffles if "host_id" in shuffle.columns)

    assert measure_host_shuffle_bytes(
        "sha2(string(id DIV 40), 256)"
    ) < 1.3 * measure_host_shuffle_bytes("string(id DIV 40)")
