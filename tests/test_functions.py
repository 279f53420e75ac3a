"""Tests for column expressions, using Python's exact arithmetic and string handling as the reference."""

import random
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.draws import RandomColumnGenerator
from tallyhouse.functions.money import pct_change
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import literal_table
from tests.support import collect_rows

UNPARSEABLE_NUMBERS = [
    "$5",
    "12,50",
    "1 2",
    "1e",
    "e5",
    ".",
    "-",
    "٣",
    "1_0",
    "0x1F",
    "5d",
    "Infinity",
    "7\xa0",
]
NUMERIC_EDGE_CASES = """
    9223372036854775807 9223372036854775808 -9223372036854775808 9007199254740993.0
    9007199254740992 2.99999999999999999999999 7.0000000000000000000001 99999999.994 99999999.995
    -0.0 -0.001 0e50 .5 -.5 5. +7 007 0.7e1 700e-2 12.345 -12.345 1e12
    000123456789012345678901234567890123456789012 123456789012345678901234567890123456789012.0
    1e20 100000000000000000000 1e-19 0 7.0000000000000000001e0 .9999999999999999999 2.9999999999999999999e0
    1e400 10e399 1e-400 -1e-400 -9.223372036854775808e18 .00499999999999999999999 99999999995e-3
    -0e-5 00.00100e3
""".split()


def evaluate(spark, values, expression, sql_type="string"):
    df = literal_table(spark, [(value,) for value in values], f"v {sql_type}")
    return [result for (result,) in collect_rows(df.select(expression))]


def round_to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents) / 100


@pytest.fixture(scope="module")
def spellings():
    random_choice = random.Random(1).choice
    parts = [
        ["", "", " ", "\t"],
        ["", "", "-", "+"],
        ["0", "7", "007", "70", "1500", "2147483648"],
        ["", "", ".", ".0", ".50", ".005", ".999"],
        ["", "", "", "e0", "E+1", "e-1", "e-3", "e9"],
        ["", "", " ", "\n"],
    ]
    return NUMERIC_EDGE_CASES + [
        "".join(map(random_choice, parts)) for _ in range(1500)
    ]


@pytest.mark.parametrize(("sql_type", "bits"), [("int", 31), ("bigint", 63)])
def test_to_integer_truncates_toward_zero(spark, spellings, sql_type, bits):
    truncated = (int(Fraction(raw_value)) for raw_value in spellings)
    expected = [value if -(2**bits) <= value < 2**bits else None for value in truncated]
    assert evaluate(spark, spellings, numbers.to_integer("v", sql_type)) == expected


def test_money_is_rounded_half_away_from_zero(spark, spellings):
    rounded = (round_to_cents(Fraction(raw_value)) for raw_value in spellings)
    expected = [amount if abs(amount) < 10**8 else None for amount in rounded]
    assert evaluate(spark, spellings, numbers.to_money("v")) == expected


def test_is_negative_checks_sign_before_rounding(spark, spellings):
    expected = [Fraction(raw_value) < 0 for raw_value in spellings]
    assert evaluate(spark, spellings, numbers.is_negative("v")) == expected
    assert evaluate(spark, ["-3,50", "-$5"], numbers.is_negative("v")) == [False, False]


@pytest.mark.parametrize("whole", [False, True])
def test_number_keys_are_equal_iff_values_are_equal(spark, spellings, whole):
    values = [int(Fraction(s)) if whole else Fraction(s) for s in spellings]
    keys = evaluate(spark, spellings, numbers.number_key("v", whole=whole))
    assert None not in keys
    assert len(set(zip(values, keys))) == len(set(values)) == len(set(keys))


@pytest.mark.parametrize(
    "read", [numbers.to_integer, numbers.to_money, numbers.number_key]
)
def test_unparseable_numbers_are_null(spark, read):
    assert set(evaluate(spark, [*UNPARSEABLE_NUMBERS, None], read("v"))) == {None}


def test_extreme_exponents_are_not_expanded(spark):
    assert evaluate(spark, ["1e-99999999", "1e99999999"], numbers.to_money("v")) == [
        0,
        None,
    ]
    extremes = [f"{prefix}{'9' * 400}" for prefix in ("1e-", "0e", "1e", "2e")]
    assert evaluate(spark, extremes, numbers.to_integer("v")) == [0, 0, None, None]
    assert len(set(evaluate(spark, ["0", *extremes], numbers.number_key("v")))) == 4
    assert (
        len(set(evaluate(spark, ["0", *extremes], numbers.number_key("v", whole=True))))
        == 3
    )


def test_missing_tokens_match_exactly(spark):
    non_missing_values = ["na", " NA", "none", "0", " "]
    results = evaluate(
        spark, [*text.MISSING_TOKENS, *non_missing_values], text.null_if_missing("v")
    )
    assert results == [None] * len(text.MISSING_TOKENS) + non_missing_values


def test_strip_matches_python(spark):
    values = [
        f"{chr(code)}a {chr(code)}b{chr(code)}" for code in [*range(1, 0x3002), 0xFEFF]
    ]
    assert evaluate(spark, values, text.strip("v")) == [
        value.strip() for value in values
    ]


def test_regex_whitespace_matches_python(spark):
    padded = [f"{chr(code)}a" for code in range(1, 0x3002)]
    assert evaluate(spark, padded, text.is_label("v", ["a"])) == [
        v.strip() == "a" for v in padded
    ]


def test_is_label_ignores_only_case_and_surrounding_whitespace(spark):
    values = ["on hold", "\tON Hold\xa0", "onhold", "on holds", "paid\n", "paid\nx"]
    expected = [True, True, False, False, True, False]
    assert evaluate(spark, values, text.is_label("v", ["on hold", "paid"])) == expected


def test_is_email_matches_reference_implementation(spark):
    def reference_is_email(value):
        local_part, _, domain = value.removesuffix("\n").partition("@")
        return (
            bool(local_part)
            and "." in domain[1:-1]
            and not re.search(r"[@\s]", local_part + domain)
        )

    random_choices = random.Random(2).choices
    values = ["a@b.c\n", "a@b.c\n\n", "a@b.c\r"]
    values += [
        "".join(random_choices("aé@. \n\x1c", [9, 3, 3, 4, 1, 1, 1], k=6))
        for _ in range(3000)
    ]
    assert evaluate(spark, values, text.is_email("v")) == list(
        map(reference_is_email, values)
    )


def test_csv_fields_are_quoted_only_where_needed(spark):
    values = [None, "", " a\\ ", "a,b", 'a"b', "a\nb"]
    expected = [
        ",",
        ",",
        " a\\ , a\\ ",
        '"a,b","a,b"',
        '"a""b","a""b"',
        '"a\nb","a\nb"',
    ]
    assert evaluate(spark, values, text.to_csv_record(["v", "v"])) == expected


def test_to_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2026-02-30",
        "2026-2-3",
        "2026-02",
        " 2026-02-03",
        "2026-02-03 10:00",
        "0000-01-01",
    ]
    results = evaluate(spark, ["2024-02-29", *invalid_dates], dates.to_date("v"))
    assert results == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_weeks_start_on_monday(spark):
    days = [date(2026, 1, 4), date(2026, 1, 5)]
    assert evaluate(spark, days, dates.week_start("v"), "date") == [
        date(2025, 12, 29),
        days[1],
    ]


def test_utc_day_ignores_session_time_zone(spark):
    late_evening_utc = datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, [late_evening_utc], dates.utc_day("v"), "timestamp") == [
            date(2026, 3, 1)
        ]


def test_percent_change_is_exact(spark):
    randint = random.Random(3).randint
    cents = [
        (randint(-(10**6), 10**6), randint(1, 800) * randint(-1, 1)) for _ in range(500)
    ]
    cents.append((20001 * 10**13 + 1, 20000 * 10**13 + 1))
    pairs = [
        (Decimal(current) / 100, Decimal(previous) / 100) for current, previous in cents
    ]
    df = literal_table(spark, pairs, "now decimal(20,2), before decimal(20,2)")
    expected = [
        round_to_cents(Fraction(100 * (a - b), b)) if b else None for a, b in cents
    ]
    assert collect_rows(df.select(pct_change(col("now"), col("before")))) == list(
        zip(expected)
    )


def test_random_money_bounds_are_inclusive(spark):
    samples_df = spark.range(5000).select(
        RandomColumnGenerator(1, "id").money("price", -2, -1).alias("v")
    )
    assert collect_rows(
        samples_df.agg(F.min("v"), F.max("v"), count_distinct("v"))
    ) == [(-2, -1, 101)]
