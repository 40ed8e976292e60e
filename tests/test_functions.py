"""Test column expressions against hand-written cases and Python reference implementations."""

import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.building import make_dataframe, session_settings
from tillhouse.functions import contacts, dates, numbers
from tillhouse.tables import Table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Return a function that maps each input string to the result of a column expression."""

    def evaluate_expression(expression, texts) -> dict:
        df = make_dataframe(
            spark,
            Table("texts", {"text": "string"}),
            [{"text": text} for text in texts],
        )
        return dict(
            df.repartition(1).select("text", expression(F.col("text"))).collect()
        )

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_order_timestamp_parses_only_valid_dates(evaluate):
    jan_5 = datetime(2024, 1, 5)
    expected = {
        "2024-01-05 10:11:12": datetime(2024, 1, 5, 10, 11, 12),
        "2024-1-5 1:2:3 pm": datetime(2024, 1, 5, 1, 2, 3),
        "1/13/2024": datetime(2024, 1, 13),
        **dict.fromkeys(
            ("05/01/2024", "Jan-05-2024", "5-JANUARY-2024", "2024/01/05\nx"), jan_5
        ),
        **dict.fromkeys(
            ("2024-01-05T10:11:12", "2024-01-05 24:00:00", "2024-1-5 1:2:345"), jan_5
        ),
        **dict.fromkeys(
            ("2024-02-30", "20240105", "2024-01-055", "Janu-05-2024", "5/1/24")
        ),
        **dict.fromkeys(("0000-01-05", "２０２４-01-05", "", None)),
    }
    assert evaluate(dates.order_timestamp, expected) == expected


def reference_parse_date(text: str) -> datetime | None:
    formats = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y"]
    formats += ["%b-%d-%Y", "%B-%d-%Y", "%d-%b-%Y", "%d-%B-%Y", "%Y/%m/%d"]
    prefixes = [text[: match.end()] for match in re.finditer("[0-9]+", text)]
    for date_format, prefix in product(formats, prefixes):
        try:
            return datetime.strptime(prefix, date_format)
        except ValueError:
            continue
    return None


def test_order_timestamp_matches_reference_parser(evaluate):
    fields = [
        "0",
        "2",
        "04",
        "12",
        "13",
        "29",
        "31",
        "32",
        "2023",
        "2024",
        "feb",
        "June",
        "Sept",
    ]
    texts = [
        separator.join(parts) + time_suffix
        for parts in product(fields, repeat=3)
        if {"2023", "2024"} & set(parts)
        for separator, time_suffix in product("-/", ["", " 9:05:59", " 9:60:00"])
    ]
    expected = {text: reference_parse_date(text) for text in texts}
    assert evaluate(dates.order_timestamp, texts) == expected


def test_parse_integer_truncates_decimals_and_nulls_invalid_input(evaluate):
    expected = {
        **{
            "12": 12,
            " 12 ": 12,
            "12.7": 12,
            "-1.7": -1,
            "+007": 7,
            "2147483647.9": 2**31 - 1,
        },
        **dict.fromkeys(
            ("2147483648", "1e3", "1,000", "１２", "\t12", "May", "", None)
        ),
    }
    assert evaluate(lambda col: numbers.parse_integer(col, "int"), expected) == expected


def test_parse_integer_preserves_bigint_precision(evaluate):
    expected = {
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert (
        evaluate(lambda col: numbers.parse_integer(col, "bigint"), expected) == expected
    )


def test_order_total_rounds_half_away_from_zero(evaluate):
    expected = {
        **{"1.005": 1.01, "-2.675": -2.68, " 1e3 ": 1000.0, ".5": 0.5},
        **dict.fromkeys(("1,000", "NaN", "Infinity", "1e999", "1d", "0x1p3", "", None)),
    }
    assert evaluate(numbers.order_total, expected) == expected


def test_percentage_rounds_half_up(evaluate):
    def percentage_of_total(col):
        return numbers.percentage(col.cast("bigint"), F.lit(20_000))

    expected = {"0": 0.0, "1": 0.01, "201": 1.01, "20000": 100.0}
    assert evaluate(percentage_of_total, expected) == expected


def test_contact_keys_are_normalized_and_validated(evaluate):
    # All email addresses and phone numbers are synthetic.
    emails = {
        " Ada@Shop.Example ": "ada@shop.example",
        "É@x": "É@x",
        "ada": None,
        None: None,
    }
    phones = {
        "(555) 010-0000": "5550100000",
        "0" * 10: None,
        "1" * 9: None,
        "1" * 11: None,
    }
    assert evaluate(contacts.email_key, emails) == emails
    assert evaluate(contacts.phone_key, phones) == phones
