import random
from datetime import date, datetime
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.dates import date_and_hour, day_of_year
from tallyloom.functions.money import sum_floor_cents
from tallyloom.functions.scores import (
    apply_threshold,
    argmax_class,
    binarize_label,
    is_finite_vector,
)
from tallyloom.functions.sql_text import literal, quoted
from tests.support import INFINITY, NAN, collect_sorted_rows


def evaluate_expression(spark, expression, values, sql_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.select(expression).collect()]


def compute_money_totals(spark, groups):
    rows = [
        (group_id, amount)
        for group_id, amounts in enumerate(groups)
        for amount in amounts
    ]
    amounts = spark.createDataFrame(rows, "number int, amount double").repartition(5)
    return [
        total
        for _, total in collect_sorted_rows(
            amounts.groupBy("number").agg(sum_floor_cents("amount"))
        )
    ]


def test_money_total_floors_the_exact_sum(spark):
    cases = [
        ([0.29], 0.29),
        ([1.999], 1.99),
        ([-0.001], -0.01),
        ([0.1] * 10, 1.0),
        ([0.005, 0.005], 0.01),
        ([0.0099995], 0.01),
        ([0.0099994], 0.0),
        ([-0.0000005], -0.01),
        ([-0.0000004], 0.0),
        ([12345678901.29], 12345678901.29),
        ([9e12, 9e12, 0.01], 18000000000000.01),
        ([None], None),
        ([NAN, INFINITY, -INFINITY], None),
        ([NAN, 2.5, None], 2.5),
    ]
    assert compute_money_totals(spark, [amounts for amounts, _ in cases]) == [
        total for _, total in cases
    ]


def test_money_total_handles_extreme_amounts_without_overflow_or_precision_loss(spark):
    groups = [
        [1e17],
        [1e17, 32.0],
        [1e17, 0.29, -1e17, 0.005, 0.005],
        [-1e300, NAN, 1.0],
        [9e16, 9e16],
        [0.29],
    ]
    assert compute_money_totals(spark, groups) == [
        1e17,
        1e17 + 32,
        0.3,
        -1e300,
        1.8e17,
        0.29,
    ]


def test_money_total_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    groups = [
        [
            round(rng.uniform(-1, 1) * 10 ** rng.randint(-2, 9), rng.randint(0, 8))
            for _ in range(5)
        ]
        for _ in range(2000)
    ]

    def compute_decimal_total(amounts):
        total = sum(
            Decimal(repr(amount)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            for amount in amounts
        )
        return float(total.quantize(Decimal("0.01"), ROUND_FLOOR))

    assert compute_money_totals(spark, groups) == [
        compute_decimal_total(amounts) for amounts in groups
    ]


def test_day_of_year_requires_valid_date_prefix(spark):
    cases = {
        "2024-12-31": 366,
        "2025-01-01": 1,
        "2024-03-10 02:30:00": 70,
        "2164-02-10junk": 41,
        "2023-02-29": None,
        "2024-1-5": None,
        "2024": None,
        " 2024-01-05": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, day_of_year("x"), cases, "string") == list(
        cases.values()
    )


def test_date_and_hour_preserves_local_time_in_dst_gap(spark):
    (parts,) = evaluate_expression(
        spark,
        F.struct(*date_and_hour("x")),
        [datetime(2023, 3, 12, 2, 30)],
        "timestamp_ntz",
    )
    assert tuple(parts) == (date(2023, 3, 12), 2)


@pytest.mark.parametrize(("inclusive", "at_threshold"), [(True, 1), (False, 0)])
def test_apply_threshold(spark, inclusive, at_threshold):
    prediction = apply_threshold(F.col("x"), 0.4, inclusive=inclusive)
    assert evaluate_expression(
        spark, prediction, [0.39, 0.4, 0.41, NAN, None], "double"
    ) == [0, at_threshold, 1, None, None]


def test_binarize_label_requires_exact_match(spark):
    assert evaluate_expression(
        spark, binarize_label(F.col("x"), "<30"), ["<30", "<30 ", ">30", None], "string"
    ) == [1, 0, 0, 0]


def test_argmax_returns_first_index_on_tie(spark):
    assert evaluate_expression(
        spark, argmax_class("x"), [[0.1, 0.4, 0.4], [0.0, 0.0], None], "array<double>"
    ) == [1, 0, None]


def test_is_finite_vector(spark):
    arrays = [[1.0, 2.0], [1.0], [1.0, None], [1.0, NAN], [1.0, -INFINITY], None]
    assert (
        evaluate_expression(spark, is_finite_vector("x", 2), arrays, "array<double>")
        == [True] + [False] * 5
    )


def test_sql_literals_round_trip(spark):
    # The SQL injection string is synthetic test data.
    values = [
        "",
        "it's",
        "back\\slash",
        "') OR 1 = 1 --",
        "${env:HOME}",
        "内科\n",
        -5,
        2**40,
        1e-300,
        -INFINITY,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_identifiers_support_special_characters(spark):
    assert spark.range(1).toDF("a.`b` c").selectExpr(quoted("a.`b` c")).first()[0] == 0
