"""Example-based tests for parsing the feed's text fields. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from deedworks.feed.parsing import parse_room_counts, with_address, with_party_details
from deedworks.functions import rounding, text, values
from deedworks.functions.expressions import literal, project
from deedworks.session import overridden
from tests.awkward import NBSP
from tests.support import create_frame


def assert_parses(spark, cases: dict, parse, *columns: str) -> None:
    input_df = create_frame(
        spark, [(case,) for case in cases], "text string"
    ).repartition(2)
    results = parse(input_df).selectExpr("text", *columns).collect()
    assert {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in results
    } == cases


def assert_expression_results(spark, cases: dict, expression: str) -> None:
    assert_parses(spark, cases, lambda df: df, expression)


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(spark, request):
    with overridden(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.codegen.wholeStage": "true",
        },
    ):
        yield


def test_parses_amounts(spark):
    valid_cases = {
        "850000.0": "850000",
        "8.5E+05": "850000",
        f"{NBSP}+12\t\n": "12",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.004" + "9" * 60: "0",
        "0" * 60 + "1.5": "1.5",
        "9999999999.99": "9999999999.99",
        "0e99": "0",
        "1e-999999999": "0",
        "1e00002": "100",
    }
    invalid_inputs = [
        "",
        None,
        "$9",
        "1,000",
        ".5",
        "5.",
        "1e",
        "NaN",
        "1d",
        "١٢",
        "9999999999.995",
        "1e2147483647",
    ]
    cases = {
        case: Decimal(value) for case, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_expression_results(spark, cases, values.amount("text"))


def test_integer_parsing_truncates_toward_zero(spark):
    cases = {
        "1200.9": 1200,
        " -3.7 ": -3,
        "1.25e2": 125,
        "19e-1": 1,
        "0." + "9" * 40: 0,
        "2147483647.9": 2147483647,
        "-2147483648.9": -2147483648,
        "2147483648": None,
        "1.2.3": None,
        "900 sq ft": None,
    }
    assert_expression_results(spark, cases, values.whole_number("text"))


def test_parses_dates(spark):
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        " 2024-03-04 23:59:59\n": date(2024, 3, 4),
        f"{NBSP}3/4/2024": date(2024, 3, 4),
        "03/04/99": date(2099, 3, 4),
        "1500-01-01": date(1500, 1, 1),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024-3-4",
        "2024-03-04 24:00:00",
        "2024-03-04T00:00:00",
        "13/1/24",
        "1/2/024",
        "2024",
    ]
    assert_expression_results(
        spark,
        valid_cases | dict.fromkeys([*invalid_inputs, "0000-01-01", "00/00/00", ""]),
        values.day("text"),
    )


def test_unpadded_values_skip_regexp_replace_and_parse_like_padded_values(spark):
    date_cases = {
        "2024-02-29": date(2024, 2, 29),
        "12/31/00": date(2000, 12, 31),
        "2023-02-29": None,
        "13/01/24": None,
    }
    integer_cases = {"007": 7, "999999999": 999_999_999}
    for parse, cases in (
        (values.day, date_cases),
        (values.whole_number, integer_cases),
        (text.squeeze, {"É b": "É b", "a": "a"}),
    ):
        assert_expression_results(
            spark,
            {f"{NBSP}{case} ": value for case, value in cases.items()},
            parse("text"),
        )
        # Swap regexp_replace for concat so that any value that misses the fast path is corrupted.
        assert_expression_results(
            spark, cases, parse("text").replace("regexp_replace(", "concat('?', ")
        )


def test_parses_addresses(spark):
    cases = {
        "7 Elm Rd #2B Port Osk NY 13001": ("7 Elm Rd #2B", "Port Osk", "NY", "13001"),
        "7 Elm Rd Osk NY 13001": ("7", "Elm Rd Osk", "NY", "13001"),
        "350 5th Ave, Osk, NY 10118": ("350 5th", "Ave, Osk,", "NY", "10118"),
        f" 9{NBSP}Ébrel\nunit  5 ny x ": ("9 unit 5", "Ébrel", "ny", "x"),
        "One Main Osk NY 1": (None, "One Main Osk", "NY", "1"),
        "12 elm st NY 1": ("12 elm st", None, "NY", "1"),
        " Port  Osk NY": (" Port  Osk NY", None, None, None),
        " ": (" ", None, None, None),
        "": (None,) * 4,
        None: (None,) * 4,
    }
    assert_parses(
        spark,
        cases,
        lambda df: with_address(df, "text"),
        "address",
        "city",
        "state",
        "zip_code",
    )


def test_parses_very_long_address_without_truncation(spark):
    street = "Aa b " * 20_000 + "c"
    city = " ".join(["Osk"] * 20_000)
    cases = {f"{street} {city} NY 1": (street, city)}
    assert_parses(spark, cases, lambda df: with_address(df, "text"), "address", "city")


def test_parses_room_counts(spark):
    cases = {
        "about 10BR/1.5BA + den": (10, Decimal("1.5")),
        "Studio/0.25BA or 2BR/1BA": (0, Decimal("0.3")),
        "99999999999BR/1BA": (None, Decimal(1)),
        "1BR/99.95BA": (1, None),
        **dict.fromkeys(["2br/1ba", "2BR / 1BA", "9" * 50_000, "", None], (None, None)),
    }
    assert_parses(
        spark,
        cases,
        lambda df: project(df, "text", **parse_room_counts("text")),
        "bedrooms",
        "bathrooms",
    )


def test_parses_budgets(spark):
    budgets = {
        "Budget 1.125M-2M": (1_125_000, 2_000_000),
        "Budget 500 - 800K-1": (500, 800_000),
        "Budget 1.5M-open": (Decimal("1.5"), None),
        "Budget 99999M-2K": (None, 2000),
        **dict.fromkeys(
            ["Budget any-2M", "Budget: 1M-2M", "Budget 3M", "1M-2M"], (None, None)
        ),
    }
    cases = {
        f"Bo Buyer | Chef | {budget}": bounds for budget, bounds in budgets.items()
    }
    assert_parses(
        spark,
        cases,
        lambda df: with_party_details(df, "text"),
        "budget_min",
        "budget_max",
    )


def test_parses_party_details(spark):
    cases = {
        "Ana": ("Ana", "", None, None),
        f" Ana{NBSP} de la Cruz |  | x | note | more": (
            "Ana",
            "de la Cruz",
            "",
            "note",
        ),
    }
    detail_columns = ("first_name", "last_name", "profession", "notes")
    assert_parses(
        spark, cases, lambda df: with_party_details(df, "text"), *detail_columns
    )


def test_splits_list_items(spark):
    assert_expression_results(
        spark,
        {f"a,b, , {NBSP}c , a": ["a,b", "c", "a"], "": [], None: None},
        text.split_list_items("text"),
    )


def test_count_parts_matches_split_length(spark):
    cases = {
        case: len(case.split(" | ")) for case in ["", "é | b", "a | | b", " |  | "]
    }
    assert_expression_results(spark, cases, text.count_parts("text", " | "))


def test_string_literals_round_trip_through_sql(spark):
    special_chars = "it's a \\ \\n % _ \n ≤"
    assert spark.sql(f"SELECT {literal(special_chars)}").first()[0] == special_chars


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        (1, 2, 1),
        (-1, 2, -1),
        (5, -2, -3),
        (49_999_999_999, 100_000_000_000, 0),
        (1, 0, None),
        ("NULL", 1, None),
    ],
)
def test_integer_ratio_rounds_half_away_from_zero_without_double_rounding(
    spark, numerator, denominator, expected
):
    assert (
        spark.sql(f"SELECT {rounding.integer_ratio(numerator, denominator)}").first()[0]
        == expected
    )


def test_round_double_rounds_ties_up_despite_floating_point_error(spark):
    assert (
        spark.sql(f"SELECT {rounding.round_double('1.0049999999999997D', 2)}").first()[
            0
        ]
        == 1.01
    )
