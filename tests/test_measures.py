"""Tests for percentiles, rounding and outlier trimming, checked against exact rational arithmetic."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from starloom.functions.numbers import percent, round_half_away, round_half_even
from starloom.operators.measures import fence_outliers, sigma_clipped_ranges
from starloom.operators.quantiles import exact_percentiles
from starloom.plans.auditing.salaries import salary_trimmed_ranges
from tests.support import query, collect_sorted_rows


def make_amounts_df(spark, groups: dict):
    rows = [
        (name, value if value is None else Decimal(value))
        for name, values in groups.items()
        for value in values
    ]
    return spark.createDataFrame(rows, "name string, amount decimal(18,2)")


def reference_percentile(values: list[Decimal], fraction: float) -> Fraction:
    sorted_values = sorted(map(Fraction, values))
    position = Fraction(str(fraction)) * (len(values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + position % 1 * (high - low)


def reference_trimmed_stats(values: list) -> tuple:
    remaining, passes = [Fraction(value) for value in values], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                passes,
                min(remaining),
                max(remaining),
                pytest.approx(float(mean), rel=1e-12),
            )
        remaining, passes = inliers, passes + 1


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "single": [Decimal(5)],
        "one band": [
            Decimal(rng.randrange(10**7, 10**7 + 500)) / 100 for _ in range(800)
        ],
        "ties": [Decimal(rng.choice([-1, 0, 0, 0, 7])) for _ in range(101)],
        "vast": [
            Decimal(rng.randrange(-(10**digits), 10**digits)) / 100
            for digits in range(1, 19)
        ],
        None: [Decimal(1), Decimal(2)],
    }
    fractions = {
        f"p{index}": fraction
        for index, fraction in enumerate([0, 0.05, 0.25, 0.5, 0.95, 1])
    }
    result_df = exact_percentiles(
        make_amounts_df(spark, {**groups, "unmeasured": [None]}),
        "amount",
        fractions,
        ["name"],
    )
    assert {name: stats for name, *stats in collect_sorted_rows(result_df)} == {
        name: [
            len(values),
            *[
                reference_percentile(values, fraction)
                for fraction in fractions.values()
            ],
        ]
        for name, values in groups.items()
    }


def test_percentiles_treat_weights_as_row_counts(spark):
    histogram_df = spark.createDataFrame(
        [(10, 3), (20, 1), (50, 4)], "days int, spans long"
    )
    assert collect_sorted_rows(
        exact_percentiles(histogram_df, "days", {"median": 0.5}, weight="spans")
    ) == [(8, 35)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    central_values = ["0.10", "0.10", "0.20", "0.20", "0.20", "0.20", "0.30", "0.30"]
    groups = {
        "judged": [*central_values, "-0.21", "-0.20", "0.60", "0.61"],
        "too few": ["1"] * 6 + ["999"],
    }
    outliers_df = fence_outliers(make_amounts_df(spark, groups), "amount", ["name"])
    assert collect_sorted_rows(outliers_df, "amount", "side") == [
        (Decimal("-0.21"), "low"),
        (Decimal("0.61"), "high"),
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    groups = {
        "constant": ["0.07"] * 30,
        "exactly three deviations": ["100000.01"] * 9 + ["100000.02"],
        "just beyond": ["100000.01"] * 10 + ["100000.02"],
        "layers": [*map(str, range(40)), "-500", "9000", "800000"],
        "single": ["-1"],
    }
    actual = collect_sorted_rows(
        sigma_clipped_ranges(
            make_amounts_df(spark, {**groups, "unmeasured": [None]}), "amount", ["name"]
        )
    )
    assert actual == [
        (name, *reference_trimmed_stats(values)) for name, values in groups.items()
    ]
    assert [row[3] for row in actual] == [0, 0, 1, 3, 0]


def test_trimmed_salary_ranges(spark, data_dir):
    salaries_sql = "SELECT job_country, list(salary_year_avg) FROM cleaned WHERE salary_year_avg NOTNULL GROUP BY ALL"
    expected = [
        (country, *reference_trimmed_stats(values))
        for country, values in sorted(query(data_dir, salaries_sql))
    ]
    assert collect_sorted_rows(salary_trimmed_ranges(spark, data_dir)) == expected


def test_rounding_rules(spark):
    amounts_df = make_amounts_df(spark, {"x": ["-2.50", "0.50", "1.50", "2.51"]})
    rounded_df = amounts_df.select(
        "amount", round_half_away(col("amount")), round_half_even(col("amount"))
    )
    assert [row[1:] for row in collect_sorted_rows(rounded_df)] == [
        (-3, -2),
        (1, 0),
        (2, 2),
        (3, 3),
    ]

    counts = [
        (0, 0),
        (1, 800),
        (2, 3),
        (10**15 - 1, 8 * 10**17),
        (2**63 - 1, 2**63 - 1),
    ]
    percentages_df = spark.createDataFrame(counts, "some long, all long").select(
        "some", percent(col("some"), col("all"))
    )
    assert [str(pct) for _, pct in collect_sorted_rows(percentages_df)] == [
        "None",
        "0.13",
        "66.67",
        "0.12",
        "100.00",
    ]
