"""Test money, time and JSON functions against Python's decimal, datetime and json modules."""

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.tables import at, make_df, to_sorted_tuples
from tillworks.functions import json_values
from tillworks.functions.money import (
    compute_included_tax,
    parse_money,
    parse_rate,
    safe_divide,
)
from tillworks.functions.times import parse_time, utc_date, utc_hour_start, utc_month

few_examples_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

json_texts = st.text('a1:"\\{[,\n🍵', max_size=6)
json_names = st.text('a1:"\\')
json_documents = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | json_texts,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(json_names, inner, max_size=3),
    max_leaves=6,
)


def evaluate_expression(spark, expression, texts):
    """Evaluate the expression on a ``text`` column of the inputs and return the values in order."""
    df = make_df(spark, "number int, text string", enumerate(texts))
    return [
        value
        for _, value in to_sorted_tuples(df.select("number", expression.alias("value")))
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_money_returns_decimal_or_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "-$1,200.505": "-1200.51",
        "25.35$": "25.35",
        " $ 19 ": "19.00",
        "+.5": "0.50",
        "$99,999,999.994": "99999999.99",
    }
    invalid_inputs = [
        "",
        "$",
        "n/a",
        "($4.00)",
        "€8.40",
        "1.2.3",
        "1e2",
        "1 0",
        "5\n",
        "٣",
        "99999999.995",
    ]
    amounts = evaluate_expression(
        spark, parse_money("text"), [*valid_cases, *invalid_inputs, None]
    )
    assert amounts == [
        *map(Decimal, valid_cases.values()),
        *[None] * (len(invalid_inputs) + 1),
    ]


def test_parse_rate_accepts_only_unsigned_decimals(spark):
    rates = evaluate_expression(
        spark, parse_rate("text"), [" 0.0825 ", "0", "6.75%", "-0.1", "exempt", "."]
    )
    assert rates == [Decimal("0.0825"), 0, None, None, None, None]


@few_examples_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**15), 10**15)),
        min_size=30,
    )
)
def test_safe_divide_rounds_half_up_without_double_rounding(spark, cents):
    ties = [(201, 200), (-201, 200)]
    just_below_tie = (10**16 - 1, 2 * 10**18)
    large_quotient = (10**17, 1)
    cents = [*cents, *ties, just_below_tie, large_quotient, (1, 0)]
    pairs = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in cents]
    df = make_df(spark, "n decimal(20,2), d decimal(20,2)", pairs)
    with localcontext(prec=60):
        for n, d, quotient in to_sorted_tuples(
            df.withColumn("q", safe_divide(F.col("n"), F.col("d")))
        ):
            assert quotient == (
                (n / d).quantize(Decimal("0.01"), ROUND_HALF_UP) if d else None
            )


def test_tax_is_exact_for_high_precision_rates(spark):
    rates = [
        "0",
        "1",
        "0.2",
        "0.05999999865889549",
        "0.999999999999999999999999",
        "1234567",
    ]
    totals = ["0", "0.01", "-0.01", "0.03", "1125.26", "-4.87", "9999999999999999.99"]
    cases = [(Decimal(total), rate) for total in totals for rate in rates]
    df = make_df(spark, "gross decimal(20,2), rate string", cases)
    result_df = df.withColumn(
        "tax", compute_included_tax(F.col("gross"), parse_rate("rate"))
    )
    with localcontext(prec=80):
        for gross, rate, tax in to_sorted_tuples(result_df):
            exact = gross * Decimal(rate) / (1 + Decimal(rate))
            assert tax == exact.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_parse_time_defaults_to_utc_without_offset(spark):
    valid_cases = {
        "2024-03-01T10:00:00": "2024-03-01T10:00",
        "2024-03-01T10:00:00.250Z": "2024-03-01T10:00:00.25",
        "2024-03-01T01:00:00+09:00": "2024-02-29T16:00",
        "2024-03-01T10:00-0530": "2024-03-01T15:30",
        "2024-03-01T10:00": "2024-03-01T10:00",
        "2024-03-01": "2024-03-01T00:00",
    }
    invalid_inputs = [
        "",
        "31/01/2025",
        "2023-02-29T00:00:00",
        "2024",
        "now",
        "2024-03-01T10:00:00 CET",
    ]
    timestamps = evaluate_expression(
        spark, parse_time(F.col("text")), [*valid_cases, *invalid_inputs]
    )
    assert timestamps == [*map(at, valid_cases.values()), *[None] * len(invalid_inputs)]


def test_timestamp_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps = [(at("1969-12-31T23:59:59.5"),), (at("2024-01-31T23:30"),)]
    result_df = make_df(spark, "t timestamp", timestamps).select(
        utc_date("t"), utc_month("t"), utc_hour_start("t")
    )
    assert to_sorted_tuples(result_df) == [
        (date(1969, 12, 31), date(1969, 12, 1), at("1969-12-31T23:00")),
        (date(2024, 1, 31), date(2024, 1, 1), at("2024-01-31T23:00")),
    ]


@few_examples_settings
@given(st.lists(json_documents, min_size=30), st.sampled_from([None, 1]))
def test_json_round_trip_preserves_values(spark, documents, indent):
    texts = [json.dumps([document], indent=indent) for document in documents]
    round_tripped = evaluate_expression(
        spark, json_values.as_text(json_values.parse(F.col("text"))), texts
    )
    assert [
        json.dumps(json.loads(text), indent=indent) for text in round_tripped
    ] == texts


@few_examples_settings
@given(
    st.lists(
        st.tuples(
            json_documents, st.integers(0, 40), st.text("1:\"\\{}[],-.e '", max_size=2)
        ),
        min_size=40,
    )
)
def test_json_validation_matches_python_on_corrupted_input(spark, mutations):
    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    # These documents are intentionally malformed.
    texts = [
        "[1] x",
        "[1]]",
        '[1],"end"]',
        "[1],[2]",
        "{1: 2}",
        "[01]",
        "['a']",
        '["a\tb"]',
        "",
        " ",
    ]
    for document, position, replacement in mutations:
        text = json.dumps(document)
        texts.append(text[:position] + replacement + text[position + 1 :])
    assert evaluate_expression(
        spark, json_values.is_valid_json(F.col("text")), texts
    ) == list(map(is_valid, texts))
    documents = [json.loads(text) if is_valid(text) else None for text in texts]
    lengths = [len(value) if isinstance(value, list) else None for value in documents]
    assert (
        evaluate_expression(spark, json_values.get_array_length(F.col("text")), texts)
        == lengths
    )
    assert (
        evaluate_expression(
            spark, F.array_size(json_values.parse_array(F.col("text"))), texts
        )
        == lengths
    )


def test_json_preserves_number_formatting(spark):
    numbers = [
        "8.20",
        "1e2",
        "-0",
        "0.1234567890123456789012",
        "123456789012345678901234567890",
    ]
    round_trip_expr = json_values.as_text(json_values.parse(F.col("text")))
    assert evaluate_expression(spark, round_trip_expr, numbers) == numbers


def test_long_json_string_is_not_truncated(spark):
    long_text = 'quote " and 12, ' * 100_000
    value = F.get(json_values.parse_array(F.col("text")), 0)
    assert evaluate_expression(
        spark, json_values.as_text(value), [json.dumps([long_text])]
    ) == [long_text]


def test_type_inference_distinguishes_literals_from_quoted_strings(spark):
    expected_types = {
        "true": "boolean",
        '"true"': "string",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "12.0": "double",
        "1e2": "double",
        '"12"': "string",
        '"12:"': "string",
        '"2024-03-01T10:00:00Z"': "timestamp",
        '"2024-03-01"': "string",
        '"2024-02-30T10:00:00Z"': "string",
        "[]": "list",
        "{}": "object",
        '"{}"': "string",
        "null": None,
    }
    inferred_types = evaluate_expression(
        spark, json_values.kind(json_values.parse(F.col("text"))), expected_types
    )
    assert dict(zip(expected_types, inferred_types)) == expected_types
