"""Test column expressions on synthetic input, much of it deliberately malformed."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from staylake.functions import arithmetic, keys, months, parsing
from tests.support import make_text_table


@pytest.fixture
def assert_reads(spark):
    def check(column_fn, expected: dict) -> None:
        input_df = spark.createDataFrame(
            make_text_table(["text"], [(text,) for text in expected])
        )
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    return check


def test_parse_integer_accepts_only_digits_with_optional_sign_and_spaces(assert_reads):
    valid = {"12": 12, " +007 ": 7, "-2147483648": -(2**31)}
    invalid = [
        "4.0",
        "16+",
        "1,024",
        "\t2",
        "2\n",
        "1e3",
        "2147483648",
        "٣",
        "",
        "NaN",
        None,
    ]
    assert_reads(parsing.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_year_first_and_day_first_formats(assert_reads):
    valid = [
        "2020-03-04",
        "2020-03-04T23:59",
        "4/3/2020",
        "04/03/20",
        "4/3/202",
        "4/3/20 9:00",
    ]
    invalid = [
        "2021-02-29",
        "31/4/2020",
        "0000-01-01",
        "1/1/0000",
        " 2020-03-04",
        "2020-3-4",
    ]
    expected = dict.fromkeys(valid, date(2020, 3, 4)) | dict.fromkeys([*invalid, None])
    assert_reads(parsing.parse_date, expected)


def test_parse_price_keeps_only_digits_and_decimal_points(assert_reads):
    amounts = {
        "$1,200.00": "1200",
        "-80": "80",
        "1.005 a night": "1.01",
        ".5": "0.5",
        "7.": "7",
    }
    invalid = ["on request", ".", "1.2.3", "99999999.995", None]
    expected = {text: Decimal(amount) for text, amount in amounts.items()}
    assert_reads(parsing.parse_price, expected | dict.fromkeys(invalid))


def test_parse_flag_is_true_only_for_unpadded_t(assert_reads):
    assert_reads(
        parsing.parse_flag,
        {"t": True, "T": True, " t": False, "true": False, None: False},
    )


def test_parse_text_trims_spaces_and_maps_exact_nan_marker_to_null(assert_reads):
    assert_reads(
        parsing.parse_text,
        {" a  b ": "a  b", "\ta": "\ta", " NaN": None, "nan": "nan", " ": ""},
    )


def test_place_key_normalizes_case_and_whitespace_but_keeps_accents(assert_reads):
    assert_reads(
        keys.place_key, {" sea \t side ": "SEA SIDE", "élan": "ÉLAN", None: None}
    )


def test_normalize_area_code_strips_prefixes_and_leading_zeros(assert_reads):
    assert_reads(
        keys.normalize_area_code,
        {"LGA01230": "1230", "000": "0", "9" * 50: "9" * 50, "LGA": None},
    )


def test_monthly_file_names_must_match_pattern_exactly(assert_reads):
    invalid = [
        "13_2020.csv",
        "6_2020.csv",
        "06_2020.CSV",
        "06_2020.csv\n",
        "06_2020 (1).csv",
    ]
    assert_reads(
        months.is_monthly_file, {"12_2020.csv": True} | dict.fromkeys(invalid, False)
    )
    assert months.sort_monthly_files(["01_2021.csv", *invalid, "12_2020.csv"]) == [
        "12_2020.csv",
        "01_2021.csv",
    ]


def test_out_of_order_file_is_rejected_unless_already_applied():
    applied = ["05_2020.csv", "07_2020.csv"]
    assert months.extend_in_order(applied, ["01_2021.csv", "05_2020.csv"]) == [
        *applied,
        "01_2021.csv",
    ]
    with pytest.raises(months.OutOfOrderError, match="06_2020"):
        months.extend_in_order(applied, ["06_2020.csv", "08_2020.csv"])


def test_ratio_rounds_half_away_from_zero_and_is_null_for_zero_divisor(spark):
    pairs_df = spark.sql(
        "SELECT * FROM VALUES (1, 8), (-1, 8), (4999999, 1000000000), (1, 0) AS t(a, b)"
    )
    ratios = pairs_df.select(
        arithmetic.ratio(col("a"), col("b")).cast("string")
    ).collect()
    assert [row[0] for row in ratios] == ["0.13", "-0.13", "0.00", None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ("(1, 6), (2, 4), (3, 2), (9, null)", -1.0),
        ("(0.1, 1), (0.1, 2), (0.1, 3), (9, null)", None),
        ("(1, 1)", None),
    ],
)
def test_correlation_is_null_for_zero_variance(spark, pairs, expected):
    pairs_df = spark.sql(
        f"SELECT double(x) AS x, double(y) AS y FROM VALUES {pairs} AS t(x, y)"
    )
    actual = pairs_df.agg(arithmetic.correlation(col("x"), col("y"))).first()[0]
    assert actual == pytest.approx(expected)
