from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import pytest

from starloom.operators.itemsets import mine_frequent_itemsets, count_item_pairs
from tests.support import collect_sorted_rows

RNG = random.Random(5)
# Random baskets, some empty, and many copies of one long basket.
BASKETS = [sorted(RNG.sample(range(-3, 9), RNG.randrange(7))) for _ in range(200)] + [
    list(range(14))
] * 30


@pytest.fixture(scope="module")
def baskets(spark):
    return spark.createDataFrame(zip(BASKETS), "items array<bigint>")


def test_pair_counts(baskets):
    expected = Counter(
        pair for basket in BASKETS for pair in combinations_with_replacement(basket, 2)
    )
    assert collect_sorted_rows(count_item_pairs(baskets, "items")) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


@pytest.mark.parametrize("max_size, slice_items", [(1, 1000), (4, 150)])
def test_frequent_itemsets_are_independent_of_candidate_slice_size(
    baskets, max_size, slice_items
):
    sizes = range(1, max_size + 1)
    counts = Counter(
        itemset
        for basket in BASKETS
        for size in sizes
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), n, n / len(BASKETS)) for itemset, n in counts.items() if n >= 31
    ]
    result = mine_frequent_itemsets(
        baskets, "items", Fraction(31, len(BASKETS)), max_size, slice_items
    )
    assert collect_sorted_rows(result) == sorted(expected)
