import csv
import io
import random
from decimal import Decimal

import pytest

from tests.helpers import evaluate, utc
from tillhouse.functions.csv import parse_csv_fields
from tillhouse.functions.numbers import format_grouped_number, parse_int
from tillhouse.functions.text import normalize_name, string_literal, title_case
from tillhouse.functions.times import parse_pos_timestamp, utc_date
from tillhouse.plans.silver import DEAL_SIZE, PRODUCT_SEGMENT


@pytest.fixture(params=["compiling_spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def assert_expression_results(session, expression, cases, input_type="string"):
    assert (
        dict(zip(cases, evaluate(session, expression, list(cases), input_type)))
        == cases
    )


def test_parse_int_truncates_toward_zero(session):
    cases = {
        "12.99": 12,
        "-12.99": -12,
        "+2": 2,
        " 3\t": 3,
        "1.2E+3": 1200,
        "25e-1": 2,
        ".5": 0,
        "5.": 5,
        "007": 7,
    }
    cases |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "0e999": 0,
        "1e-999999999": 0,
    }
    cases |= {
        "0." + "9" * 60: 0,
        "+2." + "9" * 60: 2,
        "9" * 60 + "e-59": 9,
        "0" * 50 + "1": 1,
    }
    cases |= {"9999999999.9999999999999999999e-10": 0, "0.00012e5": 12, " -1e0": -1}
    assert_expression_results(session, parse_int("x"), cases)


def test_parse_int_returns_null_for_invalid_or_out_of_range_input(session):
    texts = [
        "1,299",
        "NaN",
        "Infinity",
        "",
        " ",
        ".",
        "-",
        "1e",
        "1d",
        "1 2",
        "0x1F",
        "٣",
        " 3",
        "1.2.3",
        None,
    ]
    assert_expression_results(
        session,
        parse_int("x"),
        dict.fromkeys([*texts, "2147483648", "-2147483649", "1e10", "1e999999999999"]),
    )


def test_parse_int_matches_decimal_on_random_input(spark):
    rng = random.Random(0)
    texts = [
        f"{rng.choice(['', '-', '+'])}{rng.randrange(10 ** rng.randrange(1, 13))}.{rng.randrange(10**30)}"
        + rng.choice(["", f"e{rng.randint(-12, 12)}"])
        for _ in range(2000)
    ]
    exact = {text: int(Decimal(text)) for text in texts}
    assert_expression_results(
        spark,
        parse_int("x"),
        {text: n if -(2**31) <= n < 2**31 else None for text, n in exact.items()},
    )


def test_pos_timestamps_are_parsed_as_utc(session):
    cases = {
        "05-Jan-2026 12.30.00 AM": utc(2026, 1, 5, 0, 30),
        "05-JAN-2026 01.30.00 pm": utc(2026, 1, 5, 13, 30),
        "29-feb-2028 12.00.59 PM": utc(2028, 2, 29, 12, 0, 59),
    }
    assert_expression_results(session, parse_pos_timestamp("x"), cases)
    assert_expression_results(
        session,
        utc_date(parse_pos_timestamp("x")),
        {text: ts.date() for text, ts in cases.items()},
    )


def test_invalid_pos_timestamps_are_null(session):
    days = [
        "5-Jan-2026",
        " 5-Jan-2026",
        "31-Feb-2026",
        "05-June-2026",
        "05-Jan-26",
        "05-Jan-0000",
        "05-Jan-+12026",
    ]
    times = [
        "00.30.00 AM",
        "13.30.00 PM",
        "01.60.00 PM",
        "01.30.60 PM",
        "01:30:00 PM",
        "01.30.00",
        "01.30.00 PM ",
    ]
    texts = [f"{day} 01.30.00 PM" for day in days] + [
        f"05-Jan-2026 {time}" for time in times
    ]
    assert_expression_results(
        session, parse_pos_timestamp("x"), dict.fromkeys([*texts, "", None])
    )


def test_only_spaces_are_trimmed_and_treated_as_word_separators(spark):
    assert_expression_results(
        spark,
        title_case("x"),
        {" hi-fi TV ": "Hi-fi Tv", "ÉLAN\tbox": "Élan\tbox", "  ": "", None: None},
    )
    assert_expression_results(
        spark, normalize_name("x"), {" straße  1 ": "STRASSE  1", "\ta ": "\tA "}
    )


def test_product_segment_and_deal_size_boundaries(spark):
    prices = {
        "5000": "BUDGET",
        "5000.001": "MID_RANGE",
        "10000": "MID_RANGE",
        "10000.004": "PREMIUM",
        None: "BUDGET",
    }
    amounts = {
        "24999": "SMALL",
        "99999.99": "SMALL",
        "100000": "MID_MARKET",
        None: "MID_MARKET",
    }
    assert_expression_results(
        spark,
        PRODUCT_SEGMENT.replace("unit_price", "CAST(x AS DECIMAL(18, 3))"),
        prices,
    )
    assert_expression_results(
        spark, DEAL_SIZE.replace("amount", "CAST(x AS DECIMAL(18, 2))"), amounts
    )


def test_currency_format_rounds_half_away_from_zero_without_negative_zero(spark):
    cases = {
        "1234.5": "$1,234.50",
        "-12": "-$12.00",
        "0.125": "$0.13",
        "-0.005": "-$0.01",
        "-0.004": "$0.00",
    }
    assert_expression_results(
        spark, format_grouped_number("x", 2, "$"), {**cases, None: None}
    )
    assert_expression_results(
        spark,
        format_grouped_number("x"),
        {-(2**63): "-9,223,372,036,854,775,808", 0: "0"},
        "bigint",
    )


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    fields = ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(300)]
    records = [rng.sample(fields, rng.randint(2, 5)) for _ in range(500)]
    records.append(['very "long", field' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, parse_csv_fields("x"), buffer.getvalue().splitlines())
        == records
    )


def test_parse_csv_fields_preserves_text_with_malformed_quotes(spark):
    assert_expression_results(
        spark,
        parse_csv_fields("x"),
        {
            '"open,b': ['"open', "b"],
            '"a"b,c': ['"a"b', "c"],
            '5" nail,x': ['5" nail', "x"],
        },
    )


def test_string_literal_escapes_quotes_and_backslashes(spark):
    text = 'it\'s \\n ${not_a_variable} "so"'
    assert evaluate(spark, string_literal(text), [""]) == [text]
