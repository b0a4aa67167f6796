"""Suggest skills that are likely missing from a posting, based on skill co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    get,
    lit,
    ln,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starloom.operators import kernels
from starloom.operators.itemsets import count_item_pairs
from starloom.operators.joins import lookup
from starloom.plans.learning.evaluation import FIRST_TEST_DAY, report_scores
from starloom.plans.postings import catalogued_skill_sets, read_raw_postings
from starloom.sources.parquet import read_table
from starloom.sources.raw import SKILL_CATALOG
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

NUM_SUGGESTIONS = 5
MIN_SKILLS_TO_TEST = 3
# Pseudo-count added to each skill's job count to down-weight suggestions based on rare skills.
SHRINKAGE = 10.0


def _skill_weights(pair_counts: DataFrame, n_jobs: int) -> DataFrame:
    """Return ``item, candidate, weight``: smoothed P(candidate | item) times the item's inverse document frequency."""
    directed_pairs = pair_counts.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (item, candidate)", "baskets"
    )
    with_job_counts = lookup(
        directed_pairs,
        pair_counts.filter("a = b").selectExpr("a AS item", "baskets AS jobs"),
        ["item"],
    )
    weight = col("baskets") / (col("jobs") + SHRINKAGE) * ln(1 + n_jobs / col("jobs"))
    return with_job_counts.select("item", "candidate", weight.alias("weight"))


def _top_related_skills(
    jobs: DataFrame, weights: DataFrame, n: int, n_blocks: int, n_slices: int
) -> DataFrame:
    """Return ``job_id, related``: the top ``n`` skills that co-occur with any of the job's skills.

    This is a tiled sparse matrix multiplication: each task gets one block of jobs and the weights for one
    slice of candidates. Neither the full set of jobs nor the catalogue has to fit in memory.
    """

    def group_by_tile(df: DataFrame, block_id: Column, slice_id: Column) -> GroupedData:
        tiled = df.select(block_id.alias("block"), slice_id.alias("slice"), "*")
        return tiled.repartition(n_blocks * n_slices, "block", "slice").groupBy(
            "block", "slice"
        )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    job_tiles = group_by_tile(
        jobs.select("job_id", "skills").toDF("id", "items"),
        pmod(F.hash("id"), n_blocks),
        explode_range(n_slices),
    )
    weight_tiles = group_by_tile(
        weights, explode_range(n_blocks), pmod(F.hash("candidate"), n_slices)
    )
    candidates = job_tiles.cogroup(weight_tiles).applyInArrow(
        lambda job_block, weight_slice: kernels.top_n_unseen_candidates(
            job_block, weight_slice, n
        ),
        "id bigint, loss double, candidate bigint",
    )
    ranked = sort_array(collect_list(struct("loss", "candidate")))["candidate"]
    return candidates.groupBy(col("id").alias("job_id")).agg(
        F.slice(ranked, 1, n).alias("related")
    )


def suggest_skills(
    jobs: DataFrame,
    catalog: DataFrame,
    n: int = NUM_SUGGESTIONS,
    block_jobs: int = 50_000,
    slice_pairs: int = 1_000_000,
) -> DataFrame:
    """Add the top ``n`` ``suggestions`` and the ``n`` most ``popular`` skills, excluding those a job already lists.

    ``skills`` must be sorted in ascending order. All co-occurring skill pairs are used, and lists with too few
    related skills are padded with popular ones.
    ``block_jobs`` and ``slice_pairs`` control task size and do not affect the result.
    """
    pair_counts = materialize(count_item_pairs(jobs, "skills"))
    n_jobs, max_skill_count = jobs.agg(
        F.count("*"), zeroifnull(F.max(size("skills")))
    ).first()
    n_blocks = n_jobs // block_jobs + 1
    n_slices = 2 * pair_counts.count() // slice_pairs + 1
    related = _top_related_skills(
        jobs, _skill_weights(pair_counts, n_jobs), n, n_blocks, n_slices
    )

    popularity = catalog.join(
        pair_counts.filter("a = b"), col("skill_id") == col("a"), "left"
    )
    by_popularity = popularity.orderBy(desc_nulls_last("baskets"), "skill_id").select(
        "skill_id"
    )
    most_popular = lit(
        [skill for (skill,) in by_popularity.take(max_skill_count + n)]
    ).cast("array<bigint>")
    popular = F.slice(
        array_except(F.slice(most_popular, 1, size("skills") + n), "skills"), 1, n
    )
    suggestions = F.slice(array_union(coalesce("related", array()), popular), 1, n)
    return jobs.join(related, "job_id", "left").select(
        *jobs.columns, suggestions.alias("suggestions"), popular.alias("popular")
    )


def missing_skill_suggestions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest five additional skills per job, and report the hit rate on skills held out from test-period jobs."""
    first_posted = (
        read_raw_postings(spark, source_dir)
        .groupBy("job_id")
        .agg(F.min("job_posted_date").alias("posted"))
    )
    skill_count = size("skills")
    is_test_job = (skill_count >= MIN_SKILLS_TO_TEST) & (
        col("posted").cast("date") >= lit(FIRST_TEST_DAY)
    )
    held_out = col("held_out_skill")
    jobs = materialize(
        catalogued_skill_sets(spark, source_dir)
        .join(first_posted, "job_id", "left")
        .withColumn(
            "held_out_skill",
            when(is_test_job, get("skills", pmod("job_id", skill_count).cast("int"))),
        )
        .select(
            "job_id",
            held_out,
            coalesce(array_remove("skills", held_out), "skills").alias("skills"),
        )
    )
    suggestions = suggest_skills(jobs, read_table(spark, source_dir, SKILL_CATALOG))
    results = materialize(
        suggestions.select(
            "job_id",
            held_out,
            "suggestions",
            array_contains("popular", held_out).alias("is_popular"),
        )
    )
    hit_rates = results.agg(
        F.count(held_out).alias("test_jobs"),
        avg(array_contains("suggestions", held_out).cast("int")).alias("hit_rate"),
        avg(col("is_popular").cast("int")).alias("hit_rate_of_popular"),
    )
    report_scores(Warehouse(spark, warehouse_dir), "skill_suggestions", hit_rates)
    return results.drop("is_popular")
