"""Tests for text, date and money expressions. The dirty names and phone numbers are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tillwright.functions import dates, money, text
from tillwright.session import create_literal_df


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = create_literal_df(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_cases


def test_snake_case_converts_headers_without_collapsing_separators(check):
    cases = {
        "Customer ID": "customer_id",
        "Sub-Category": "sub_category",
        "Price per product": "price_per_product",
        "\t Internal  Note ": "internal__note",
        "Größe (cm)": "größe_(cm)",
    }
    assert {header: text.snake_case(header) for header in cases} == cases
    assert all(map(text.is_snake_case, cases.values())) and not any(
        map(text.is_snake_case, cases)
    )
    check(text.snake_case_of, cases)


def test_clean_name_strips_symbols_then_outer_hyphens_then_extra_whitespace(check):
    cases = {
        "Orla42 Quist": "Orla Quist",
        "--Zoë  O'Neil-Ray--": "Zoë O'Neil-Ray",
        "Ann_Lee Jr.": "AnnLee Jr",
        "\tЯна\x0b\r\nЛи ": "Яна Ли",
        "Zoë Ray": "ZoeRay",
        "12345": "",
        "7 -Ann": "-Ann",
        "Ann-\n": "Ann-",
        None: None,
    }
    check(text.clean_name, cases)


def test_clean_phone_nulls_only_error_markers_and_negative_integers(check):
    unchanged_phones = [
        "555-0101",
        "-12.5",
        "#N/A",
        "#error!",
        "-",
        "",
        "-4021\n",
        "-٤٢",
    ]
    check(
        text.clean_phone,
        {"#ERROR!": None, "-4021": None, None: None}
        | {phone: phone for phone in unchanged_phones},
    )


def test_flatten_lines_replaces_line_feeds_and_preserves_carriage_returns(check):
    check(
        text.flatten_lines,
        {"1 Elm\nAyr": "1 Elm Ayr", "1 Elm\r\nAyr\n": "1 Elm\r Ayr "},
    )


def test_parses_dates_in_strict_day_first_format(check):
    invalid_inputs = [
        "31/2/2016",
        "29/2/2023",
        "2016-03-05",
        "5/3/16",
        "005/3/2016",
        " 5/3/2016",
        "5/3/2016\n",
        "1/1/0000",
    ]
    valid_cases = {
        "5/3/2016": date(2016, 3, 5),
        "05/03/2016": date(2016, 3, 5),
        "29/2/2024": date(2024, 2, 29),
    }
    check(
        dates.parse_day_first, valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    )


def test_money_rounds_halves_away_from_zero(check):
    cases = {
        63.691: 63.69,
        -14.923: -14.92,
        0.0: 0.0,
        0.125: 0.13,
        1.005: 1.01,
        -1.005: -1.01,
        None: None,
    }
    check(money.round_money, cases, "double")


def test_listed_price_parses_only_plain_decimal_numbers(check):
    invalid_cases = dict.fromkeys(
        ["$9.5", "9,5", "1e3", "9.", ".5", "+1", "NaN", "7\n", "", None]
    )
    check(
        money.listed_price,
        {"9.5": 9.5, "100.200": 100.2, "-3": -3.0, "007": 7.0} | invalid_cases,
    )


def test_exact_amount_matches_float_repr_rounded_to_four_decimals(spark):
    rng = random.Random(3)
    amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 14), rng.randint(0, 6))
        for _ in range(3000)
    ]
    df = create_literal_df(
        spark,
        [(amount,) for amount in [*amounts, 0.00005, -0.00005, 1e20]],
        "amount double",
    )
    for amount, exact in df.select("amount", money.exact("amount")).collect():
        assert exact == Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_total_avoids_floating_point_precision_loss(spark):
    df = create_literal_df(
        spark, [(1e15,), (0.003,), (0.002,), (-1e15,), (None,)], "profit double"
    )
    assert df.coalesce(1).agg(money.total("profit")).first()[0] == 0.01
    assert df.filter("profit IS NULL").agg(money.total("profit")).first()[0] is None
