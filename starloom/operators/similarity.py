"""Near-duplicate detection: match each row to a lower-id row in the same block by Jaccard similarity.

Only one match per row is needed, so a block's pairs are never fully enumerated. Identical sets and short sets are
matched by aggregation alone. Only long sets are compared pairwise, after pruning with two filters that produce no
false negatives: a partition filter (a large identical section) and a prefix filter (shared rare items).
"""

from __future__ import annotations

import json
import math
from fractions import Fraction
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.concurrency import run_concurrently
from starloom.functions.rows import fingerprint
from starloom.operators.joins import lookup, semi_join, anti_join
from starloom.operators.reshape import union_all
from starloom.sources.scratch import materialize

# A set is short if a match can omit at most this many of its items: up to 19 items at a threshold of 0.8.
_MAX_DROPPED_ITEMS = 3
# Number of parts per section of a long set, and the maximum number of those that may differ in a match.
_PARTS, _DIFFERING_PARTS = 10, 5
# Maximum items per prefix signature. Fewer are used if a set would produce more signatures than one section does.
_RARE_ITEM_COUNT = 4
_BLOCK_KEY = ("block_high", "block_low")
_CANDIDATE_GROUP_KEY = (*_BLOCK_KEY, "signature", "match_size", "match_most_shared")


def _floor_multiply(size: Column, factor: Fraction) -> Column:
    return call_function("div", size * factor.numerator, lit(factor.denominator)).cast(
        "int"
    )


def _max_short_set_size(threshold: Fraction) -> int:
    return math.ceil((_MAX_DROPPED_ITEMS + 1) / (1 - threshold)) - 1


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate ``id, match_id`` pairs that meet the threshold, with their exact Jaccard similarity."""
    match_sets = sets.withColumnsRenamed({"id": "match_id", "items": "match_items"})
    pairs = lookup(
        lookup(candidates, sets, ["id", *_BLOCK_KEY], "inner"),
        match_sets,
        ["match_id", *_BLOCK_KEY],
        "inner",
    )
    overlap = F.size(array_intersect("items", "match_items"))
    union_size = F.size("items") + F.size("match_items") - overlap
    matches = pairs.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select("id", "match_id", (overlap / union_size).alias("similarity"))


def _drop_singleton_blocks(df: DataFrame) -> DataFrame:
    """Keep only rows in blocks with more than one distinct id."""
    blocks = df.groupBy(*_BLOCK_KEY).agg((F.min("id") < F.max("id")).alias("is_shared"))
    return semi_join(df, blocks.filter("is_shared").select(*_BLOCK_KEY))


def _deletion_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate a signature for every combination of item deletions that the threshold allows.

    ``core`` is the hash of the block key and the remaining subset, ``dropped`` is the number of deleted items,
    and ``allowance`` is the maximum number of items a matching set may have outside that subset.
    """
    size = F.size("hashes")
    signatures = sets.withColumn(
        "hashes", transform("items", lambda item: xxhash64(item))
    ).select(
        "id",
        *_BLOCK_KEY,
        "hashes",
        aggregate(
            "hashes",
            xxhash64(*_BLOCK_KEY),
            lambda acc, item_hash: acc.bitwiseXOR(item_hash),
        ).alias("core"),
        lit(0).alias("dropped"),
        lit(-1).alias("place"),
    )
    for step in range(_MAX_DROPPED_ITEMS):
        # Delete one item after the last deleted index; the index past the end is a sentinel for no deletion.
        start = when(
            _floor_multiply(size, 1 - threshold) > step, least(col("place") + 1, size)
        ).otherwise(size)
        signatures = signatures.withColumn(
            "place", explode(sequence(start, size))
        ).withColumns(
            {
                "core": col("core").bitwiseXOR(
                    coalesce(get("hashes", "place"), lit(0))
                ),
                "dropped": col("dropped") + (col("place") < size).cast("int"),
            }
        )
    max_extra = _floor_multiply(
        size - col("dropped"), (1 - threshold) / threshold
    ) - col("dropped")
    return signatures.select(
        "id",
        *_BLOCK_KEY,
        "core",
        "dropped",
        least(max_extra, lit(_MAX_DROPPED_ITEMS)).alias("allowance"),
    )


def _match_short_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Match short sets using deletion signatures.

    Two sets match if and only if an allowed number of deletions reduces both to the same subset. For each
    signature, the minimum id per deletion count is therefore enough to match every set with that signature.
    """
    signatures = _deletion_signatures(
        sets.filter(F.size("items") <= _max_short_set_size(threshold)), threshold
    )
    min_ids = [
        F.min(when(col("dropped") <= limit, col("id")))
        for limit in range(_MAX_DROPPED_ITEMS + 1)
    ]
    shared_signatures = materialize(
        signatures.groupBy("core")
        .agg(
            array(*min_ids).alias("lowest"),
            (F.min("id") < F.max("id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    candidates = (
        signatures.join(shared_signatures, "core")
        .groupBy("id", *_BLOCK_KEY)
        .agg(F.min(get("lowest", "allowance")).alias("match_id"))
        .filter("match_id < id")
    )
    return _verify_candidates(candidates, sets, threshold)


def _partition_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate PartEnum signatures (Arasu, Ganti and Kaushik, 2006). Matching sets in a block share at least one.

    Items are hashed into enough sections that a matching pair differs by at most five items in some section. Each
    section is split into ten parts, so at least five parts of that section are identical, and every combination of
    five parts is a signature. The smaller set of a pair determines the number of sections, so each set is
    partitioned for every size that a matching set can have.
    """
    size = F.size("items")

    def count_sections(smaller_size: Column) -> Column:
        return (
            _floor_multiply(
                smaller_size, (1 - threshold) / threshold / (_DIFFERING_PARTS + 1)
            )
            + 1
        )

    def hash_part(part: Column) -> Column:
        bucket = col("section") * _PARTS + part
        n_buckets = col("sections") * _PARTS
        return xxhash64(
            bucket,
            n_buckets,
            F.filter("items", lambda x: pmod(xxhash64(x), n_buckets) == bucket),
        )

    combinations_json = json.dumps(
        list(combinations(range(_PARTS), _PARTS - _DIFFERING_PARTS))
    )
    selected_parts = transform("choice", lambda part: get("parts", part))
    return (
        sets.withColumn(
            "sections",
            explode(
                sequence(
                    count_sections(_floor_multiply(size, threshold)),
                    count_sections(size),
                )
            ),
        )
        .withColumn("section", explode(sequence(lit(0), col("sections") - 1)))
        .withColumns(
            {
                "size": size,
                "parts": transform(sequence(lit(0), lit(_PARTS - 1)), hash_part),
            }
        )
        .withColumn(
            "choice", explode(from_json(lit(combinations_json), "array<array<int>>"))
        )
        .select("id", "size", *_BLOCK_KEY, xxhash64(selected_parts).alias("signature"))
    )


def _prefix_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate prefix-filter signatures from each set's rarest items in its block. Matching sets share at least one.

    If a match can omit at most d of a set's items, the k rarest shared items lie within the first d + k positions.
    Frequent items, such as an employer's boilerplate requirements, sort last and fall outside the prefix. Items that
    a signature skips are not shared, which gives the overlap upper bound ``most_shared``. Each set is indexed for
    every k that a matching set may use, but probes only with the k for its own size, flagged by ``seeks``.
    """
    occurrences = sets.select("id", *_BLOCK_KEY, explode("items").alias("item"))
    item_counts = occurrences.groupBy(*_BLOCK_KEY, "item").agg(
        F.count("*").alias("uses")
    )
    items_by_freq = sort_array(collect_list(struct("uses", "item")))["item"].alias(
        "items"
    )
    sorted_sets = (
        lookup(occurrences, item_counts, [*_BLOCK_KEY, "item"])
        .groupBy("id", *_BLOCK_KEY)
        .agg(items_by_freq)
    )

    def choose_width(size: Column) -> Column:
        max_signatures = math.comb(_PARTS, _DIFFERING_PARTS)
        width = lit(1)
        for k in range(2, _RARE_ITEM_COUNT + 1):
            deletion_cutoff = next(
                d for d in count() if math.comb(d + k, k) > max_signatures
            )
            width = when(
                _floor_multiply(size, 1 - threshold) < deletion_cutoff, k
            ).otherwise(width)
        return width

    size = F.size("items")
    width = col("width")
    pos = col("place")
    min_overlap = lit(math.ceil(threshold * (_max_short_set_size(threshold) + 1)))
    probe_width, min_width, max_width = (
        least(choose_width(_floor_multiply(size, scale)), min_overlap)
        for scale in (Fraction(1), 1 / threshold, threshold)
    )
    prefixes = sorted_sets.withColumn("width", explode(sequence(min_width, max_width)))
    prefixes = prefixes.withColumns(
        {
            "seeks": width == probe_width,
            "signature": xxhash64("width"),
            "place": lit(-1),
        }
    )
    for step in range(_RARE_ITEM_COUNT):
        next_positions = sequence(pos + 1, _floor_multiply(size, 1 - threshold) + step)
        prefixes = prefixes.withColumn(
            "place", explode(when(width > step, next_positions).otherwise(array(pos)))
        )
        prefixes = prefixes.withColumn(
            "signature", xxhash64("signature", get("items", pos))
        )
    max_overlap = (size - (pos + 1 - width)).alias("most_shared")
    return prefixes.select(
        "id", size.alias("size"), *_BLOCK_KEY, "signature", max_overlap, "seeks"
    )


def _long_set_candidates(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate groups that each set must probe, and an index of the members of each group.

    A candidate group contains the sets with the same signature, size and ``most_shared``, so it can be pruned
    without enumerating its members. Each set then uses whichever filter yields fewer candidates.
    """
    partition_filter = _partition_signatures(sets, threshold).withColumns(
        {"most_shared": col("size"), "seeks": lit(True)}
    )
    filters = enumerate([partition_filter, _prefix_signatures(sets, threshold)])
    signatures = materialize(
        union_all(df.withColumn("filter", lit(filter_id)) for filter_id, df in filters)
    )
    index = signatures.select(
        *_BLOCK_KEY, "signature", "size", "most_shared", "id"
    ).toDF(*_CANDIDATE_GROUP_KEY, "match_id")
    groups = index.groupBy(*_CANDIDATE_GROUP_KEY).agg(
        F.min("match_id").alias("lowest"), F.count("*").alias("members")
    )

    max_overlap = least("most_shared", "match_most_shared")
    total_size = col("size") + col("match_size")
    candidate_groups = materialize(
        lookup(signatures.filter("seeks"), groups, [*_BLOCK_KEY, "signature"], "inner")
        .filter("lowest < id")
        .filter(greatest("size", "match_size") > _max_short_set_size(threshold))
        .filter(
            max_overlap * threshold.denominator
            >= (total_size - max_overlap) * threshold.numerator
        )
    )
    partition_filter, prefix_filter = (
        F.sum(when(col("filter") == n, col("members")).otherwise(0)) for n in (0, 1)
    )
    best_filter = candidate_groups.groupBy("id", *_BLOCK_KEY).agg(
        (prefix_filter < partition_filter).cast("int").alias("filter")
    )
    return semi_join(candidate_groups, best_filter), index


def _match_long_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find matches that involve at least one long set.

    Each set is first compared with the minimum id of each candidate group, which resolves large clusters of
    near-duplicates in linear time. Only sets that remain unmatched are compared with the other group members.
    """
    min_size = math.ceil(threshold * (_max_short_set_size(threshold) + 1))
    eligible_sets = materialize(
        _drop_singleton_blocks(sets.filter(F.size("items") >= min_size))
    )
    candidate_groups, index = _long_set_candidates(eligible_sets, threshold)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = (
            pairs.filter("match_id < id")
            .select("id", "match_id", *_BLOCK_KEY)
            .distinct()
        )
        return _verify_candidates(candidates, eligible_sets, threshold)

    first_pass_matches = materialize(
        verify_pairs(candidate_groups.withColumnRenamed("lowest", "match_id"))
    )
    unmatched = anti_join(candidate_groups, first_pass_matches.select("id").distinct())
    return first_pass_matches.unionByName(
        verify_pairs(lookup(unmatched, index, _CANDIDATE_GROUP_KEY, "inner"))
    )


def find_lower_id_matches(
    members: DataFrame, item_sets: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Match each id to a lower id in the same block with exact Jaccard similarity of at least ``threshold``.

    Returns ``id, match_id, similarity``, omitting unmatched ids. ``members`` has an id column followed by the
    blocking key columns; an id may belong to several blocks. ``item_sets`` has one row per id, with an array of
    items sorted in ascending order. The cost for short sets is cubic in ``1 / (1 - threshold)``, which is
    practical for thresholds up to about 0.9.
    """
    id_col, *block_cols = members.columns
    blocked = (
        members.select(id_col, *fingerprint(block_cols, into=_BLOCK_KEY).values())
        .toDF("id", *_BLOCK_KEY)
        .distinct()
    )
    rows = materialize(
        lookup(
            _drop_singleton_blocks(blocked),
            item_sets.toDF("id", "items"),
            ["id"],
            "inner",
        )
    )
    groups = materialize(
        rows.groupBy(*_BLOCK_KEY, "items").agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        )
    )
    duplicate_sets = groups.filter("id < last_id").select(
        *_BLOCK_KEY, "items", col("id").alias("match_id")
    )
    exact_matches = lookup(
        rows, duplicate_sets, [*_BLOCK_KEY, "items"], "inner"
    ).filter("match_id < id")
    sets = groups.drop("last_id")
    near_matches = run_concurrently(
        sets.sparkSession,
        lambda: _match_short_sets(sets, threshold),
        lambda: _match_long_sets(sets, threshold),
    )
    matches = union_all(
        [
            exact_matches.select("id", "match_id", lit(1.0).alias("similarity")),
            *near_matches,
        ]
    )
    return matches.groupBy("id").agg(
        F.min("match_id").alias("match_id"),
        min_by("similarity", "match_id").alias("similarity"),
    )
