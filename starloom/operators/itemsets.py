"""Co-occurrence counts and frequent itemset mining. A basket is an ascending array of distinct integer items.

Item combinations are never exploded into rows. Each task counts them over its own baskets and emits one count
per combination, so shuffle size depends on the number of distinct items rather than the number of baskets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    element_at,
    lit,
    sort_array,
    try_divide,
)

from starloom.operators import kernels
from starloom.operators.reshape import union_all
from starloom.sources.scratch import materialize


def count_item_pairs(baskets: DataFrame, items_col: str) -> DataFrame:
    """Return ``a, b, baskets`` for all co-occurring items ``a <= b``. Rows with ``a = b`` hold single-item counts."""
    counts = baskets.select(items_col).mapInArrow(
        kernels.co_occurrences, "a bigint, b bigint, baskets bigint"
    )
    return counts.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def _batch_prefix_groups(
    frequent_itemsets: DataFrame, size: int, items_per_batch: int
) -> Iterator[list[tuple[list, list]]]:
    """Group frequent itemsets of ``size`` by all but the last item, in batches small enough to send to tasks."""
    prefix_groups = (
        frequent_itemsets.filter(F.size("items") == size)
        .groupBy(F.slice("items", 1, size - 1))
        .agg(sort_array(collect_list(element_at("items", -1))).alias("endings"))
        .filter(F.size("endings") > 1)
    )
    batch, item_count = [], 0
    for prefix, suffixes in prefix_groups.toLocalIterator():
        batch.append((prefix, suffixes))
        item_count += len(prefix) + len(suffixes)
        if item_count >= items_per_batch:
            yield batch
            batch, item_count = [], 0
    if batch:
        yield batch


def _count_candidate_itemsets(
    baskets: DataFrame, families: list[tuple[list, list]]
) -> DataFrame:
    count_candidates = partial(kernels.count_extensions, families=families)
    counts = baskets.mapInArrow(count_candidates, "items array<bigint>, baskets bigint")
    return counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))


def mine_frequent_itemsets(
    baskets: DataFrame,
    items_col: str,
    min_support: Fraction,
    max_size: int,
    items_per_batch: int = 1_000_000,
) -> DataFrame:
    """Return ``items, baskets, support`` for every itemset of up to ``max_size`` items that meets ``min_support``.

    Uses Apriori with one scan per itemset size. Unlike FP-growth, it stops at ``max_size`` no matter how often a
    long basket is repeated. Candidates are sent to tasks in batches of about ``items_per_batch`` integers; a
    level that exceeds this takes multiple scans.
    """
    baskets = materialize(baskets.select(items_col))
    basket_count = baskets.count()
    is_frequent = col("baskets") >= math.ceil(min_support * basket_count)

    pairs = count_item_pairs(baskets, items_col).filter(is_frequent)
    levels = [
        materialize(
            pairs.select(array_distinct(array("a", "b")).alias("items"), "baskets")
        )
    ]
    for size in range(2, max_size):
        batch_results = [
            materialize(
                _count_candidate_itemsets(baskets, prefix_groups).filter(is_frequent)
            )
            for prefix_groups in _batch_prefix_groups(levels[-1], size, items_per_batch)
        ]
        if not batch_results:
            break
        levels.append(union_all(batch_results))
    frequent_itemsets = union_all(levels).filter(F.size("items") <= max_size)
    return frequent_itemsets.withColumn(
        "support", try_divide("baskets", lit(basket_count))
    )
