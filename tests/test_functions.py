"""Tests for column expressions against hand-computed values."""

import random
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from starmill.functions import clock
from starmill.functions.logic import concat_matching_names, percent, row_hash
from starmill.functions.money import parse_money, plain_decimal_text
from starmill.plans.vocabulary import AFFLUENCE, BOROUGH, PAYMENT_NAME, SERVICE_ZONE
from tests.builders import make_df
from tests.comparison import collect_rows


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> list:
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(col("x"))))]


def test_parse_money_rounds_half_away_from_zero_without_double_rounding(spark):
    texts = [
        "2,5",
        "-2,5",
        "0,495",
        "7.2",
        " 12,50 ",
        "+,5",
        "3.",
        "0,4" + "9" * 60,
        "999999999999,999",
    ]
    assert evaluate(spark, lambda x: parse_money(x, 0), texts, "string") == [
        3,
        -3,
        0,
        7,
        13,
        1,
        3,
        0,
        10**12,
    ]
    assert evaluate(spark, parse_money, ["2,495", "-2,495"], "string") == [
        Decimal("2.50"),
        Decimal("-2.50"),
    ]


# These values are intentionally malformed for these tests.
UNPARSEABLE_AMOUNTS = [
    "",
    " ",
    ",",
    "-",
    "1.234,50",
    "abc",
    "NaN",
    "1e3",
    "１２",
    "\t1",
    "1\n",
    "\u00a01",
    "1000000000000",
]


def test_parse_money_returns_null_for_unparseable_text(spark):
    assert set(
        evaluate(spark, parse_money, [*UNPARSEABLE_AMOUNTS, None], "string")
    ) == {None}


def test_strict_parsing_raises_on_unparseable_text_but_not_on_null(spark):
    assert evaluate(
        spark, lambda x: parse_money(x, strict=True), ["1,5", None], "string"
    ) == [Decimal("1.5"), None]
    with pytest.raises(PySparkException, match="Unreadable amount: 1.234,50"):
        evaluate(spark, lambda x: parse_money(x, strict=True), ["1.234,50"], "string")


def test_plain_decimal_text_has_no_exponent(spark):
    expected = {
        12.0: "12",
        -0.5: "-0.5",
        1e7: "10000000",
        12345678.5: "12345678.5",
        -1.25e-5: "-0.0000125",
    }
    expected |= {100.0: "100", inf: "Infinity", nan: "NaN", None: None}
    assert evaluate(spark, plain_decimal_text, expected, "double") == list(
        expected.values()
    )


def test_plain_decimal_text_round_trips_doubles(spark):
    rng = random.Random(0)
    numbers = [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-300, 300) for _ in range(300)
    ]
    texts = evaluate(spark, plain_decimal_text, numbers, "double")
    assert [float(text) for text in texts] == numbers
    assert set("".join(texts)) <= set("-.0123456789")


def test_timestamp_arithmetic_ignores_session_dst_transition(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 5)
    before_gap = clock.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 30))
    assert evaluate(spark, clock.hour_start, [in_dst_gap], "timestamp_ntz") == [
        datetime(2024, 3, 10, 2)
    ]
    assert evaluate(
        spark,
        lambda x: clock.seconds_between(before_gap, x),
        [in_dst_gap],
        "timestamp_ntz",
    ) == [3600.000005]


def test_pre_epoch_timestamps_are_rounded_down(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59)]
    assert evaluate(spark, clock.minute_number, timestamps, "timestamp_ntz") == [-1]
    assert evaluate(spark, clock.hour_start, timestamps, "timestamp_ntz") == [
        datetime(1969, 12, 31, 23)
    ]


def test_weekday_names(spark):
    days = [date(2024, 1, 7), date(2024, 1, 10), date(2024, 1, 13), None]
    assert evaluate(spark, clock.weekday_name, days, "date") == [
        "Sunday",
        "Wednesday",
        "Saturday",
        None,
    ]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (
            PAYMENT_NAME,
            {
                0: "Unknown or Fraud",
                1: "Credit card",
                6: "Prepaid",
                7: "Unknown",
                None: "Unknown",
            },
        ),
        (
            BOROUGH,
            {
                0: "Unknown",
                100: "Manhattan",
                101: "Brooklyn",
                250: "Queens",
                300: "Bronx",
                301: "Unknown",
            },
        ),
        (
            SERVICE_ZONE,
            {
                1: "Airport",
                2: "Business",
                100: "Airport",
                200: "Residential",
                251: "Other",
            },
        ),
        (
            AFFLUENCE,
            {50: "High", 51: "Medium", 150: "Medium", 151: "Low", 251: "Unknown"},
        ),
    ],
)
def test_labels_at_range_boundaries(spark, labels, expected):
    assert evaluate(spark, labels.of, expected, "int") == list(expected.values())


def test_percent_is_exact_at_ten_percent_and_zero_for_zero_denominator(spark):
    assert evaluate(
        spark, lambda x: percent(x, x * 10), [0, 3, 7, 10**12 + 1], "long"
    ) == [0, 10, 10, 10]


def test_concat_matching_names_lists_true_conditions_in_order(spark):
    actual = evaluate(
        spark,
        lambda x: concat_matching_names({"b": x > 0, "a": x > 1}),
        [0, 1, 2, None],
        "int",
    )
    assert actual == ["", "b", "a,b", ""]


def test_row_hash_distinguishes_null_positions(spark):
    df = make_df(spark, [(1, None), (None, 1)], "a int, `b.c` int")
    assert df.select(row_hash(df.columns)).distinct().count() == 2
