"""Tests for the money, key, name and time column expressions."""

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from hourledger.functions.keys import (
    normalize_key,
    is_canonical_id,
    normalize_key_digits,
)
from hourledger.functions.money import (
    as_money,
    decimal_product_sum,
    entry_cost,
    exact_multiple,
    exact_sum,
)
from hourledger.functions.text import normalize_name
from hourledger.functions.times import seconds_between
from tests.support import make_df, session_with_settings

hours = st.decimals(-1000, 1000, places=4)
rates = st.decimals(-1000, 1000, places=4)


def compute_total_cost(spark, entries):
    df = make_df(spark, "hours double, cost_rate double", entries)
    return df.agg(exact_sum(entry_cost()), as_money(exact_sum(entry_cost()))).first()


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.tuples(hours, rates), min_size=1, max_size=200))
@example([(Decimal("0.75"), Decimal("20.06"))])
@example([(Decimal("-0.5"), Decimal("0.25"))])
@example([(Decimal("0.5"), Decimal("0.01"))] * 2)
def test_sums_match_decimal_arithmetic(spark, entries):
    exact = sum(hours * rate for hours, rate in entries)
    rounded = float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert compute_total_cost(
        spark, [tuple(map(float, entry)) for entry in entries]
    ) == (exact, rounded)


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.000000004, 0.000000004], "0"),
        ([0.000000005, 0.000000025], "0.00000004"),
        ([-0.000000005, -0.000000026], "-0.00000004"),
        ([2.0**60, 0.01, -(2.0**60)], "0.01"),
        ([7e19, 0.25], f"{7 * 10**19}.25"),
    ],
)
def test_amounts_are_rounded_to_eight_places_then_summed_exactly(spark, amounts, total):
    assert compute_total_cost(spark, [(amount, 1.0) for amount in amounts])[
        0
    ] == Decimal(total)


@pytest.mark.parametrize(
    ("amount", "cents"),
    [(2984222092.125, 2984222092.13), (72925887.195, 72925887.20), (0.254999995, 0.26)],
)
def test_large_and_boundary_amounts_round_to_correct_cent(spark, amount, cents):
    assert compute_total_cost(spark, [(amount, 1.0)])[1] == cents
    assert compute_total_cost(spark, [(amount, -1.0)])[1] == -cents


def test_rounding_matches_decimal_across_magnitudes(spark):
    rng = Random(1)
    values = [10 ** rng.uniform(-9, 12) for _ in range(10_000)]
    values += [float(f"{value:.{places}f}5") for value in values for places in (2, 8)]
    values += [
        math.nextafter(value, direction)
        for value in values
        for direction in (0, math.inf)
    ]
    amounts = make_df(
        spark,
        "amount double",
        [(rng.choice([value, -value]),) for value in set(values)],
    )
    for amount, rounded in amounts.groupBy("amount").agg(exact_sum("amount")).collect():
        assert rounded == Decimal(repr(amount)).quantize(Decimal("1e-8"), ROUND_HALF_UP)


@pytest.mark.parametrize("kind", ["decimal(16,10)", "decimal(38,18)"])
def test_decimal_products_preserve_precision(spark, kind):
    entries = [(Decimal("0.75"), Decimal("20.0599999999")), (None, Decimal(1))]
    df = make_df(spark, f"hours {kind}, rate {kind}", entries)
    total = decimal_product_sum({field.name: field.dataType for field in df.schema})
    assert df.agg(total, as_money(total)).first() == (Decimal("15.044999999925"), 15.04)


def test_excess_decimal_places_raise_instead_of_rounding(spark):
    df = make_df(
        spark, "hours decimal(38,18), rate decimal(38,18)", [(Decimal("1e-11"),) * 2]
    )
    with pytest.raises(Exception, match="does not fit"):
        df.agg(
            decimal_product_sum({field.name: field.dataType for field in df.schema})
        ).first()


def test_total_is_null_without_finite_amounts(spark):
    entries = [(None, 1.0), (float("nan"), 1.0), (0.0, float("inf")), (1e200, 1e200)]
    assert compute_total_cost(spark, entries) == (None, None)


def test_overflowing_amount_raises_instead_of_being_skipped(spark):
    with pytest.raises(ArithmeticException):
        compute_total_cost(spark, [(1e30, 1.0), (1.0, 1.0)])


def test_exact_multiple_matches_repeated_addition(spark):
    multiple = (
        spark.range(1).select(exact_multiple(F.lit(-1e6 / 3), F.lit(1000))).first()[0]
    )
    assert multiple == compute_total_cost(spark, [(-1e6 / 3, 1.0)] * 1000)[0]


def test_key_validation_and_normalization(spark):
    expected = {
        "7": (True, "7", "7"),
        "0": (True, "0", None),
        "-7": (True, "-7", None),
        str(2**63 - 1): (True, str(2**63 - 1), str(2**63 - 1)),
        "9" * 24: (False, None, "9" * 24),
        " 007.0  ": (False, "7", "7"),
        "000": (False, "0", None),
        **dict.fromkeys(
            ["", "-0", "+7", "7\n", "\t7", "7.00", "٧", "TBD"], (False, None, None)
        ),
    }
    key = F.col("key")
    keys = make_df(spark, "key string", [(text,) for text in expected])
    actual = keys.select(
        key, is_canonical_id(key), normalize_key(key), normalize_key_digits(key)
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_name_normalization_only_affects_ascii_letters_and_spaces(spark):
    expected = {
        "  ACME   Works ": "acme works",
        "ÉLAN\tCo": "Élan\tco",
        "  ": None,
        None: None,
    }
    names = make_df(spark, "name string", [(name,) for name in expected])
    assert (
        dict(names.select("name", normalize_name(F.col("name"))).collect()) == expected
    )


def test_durations_ignore_session_time_zone_dst(spark):
    session = session_with_settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    rows = [(datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30, 0, 1))]
    df = make_df(session, "a timestamp_ntz, b timestamp_ntz", rows)
    assert df.select(seconds_between(df.a, df.b)).first()[0] == Decimal("7200.000001")
