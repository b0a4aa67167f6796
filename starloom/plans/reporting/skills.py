"""Skill demand, co-occurrence and salary reports. Uncatalogued skills and reposts are excluded."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    month,
    posexplode_outer,
    sequence,
    size,
    try_divide,
    when,
)

from starloom.functions.numbers import sum_or_zero
from starloom.operators.itemsets import mine_frequent_itemsets, count_item_pairs
from starloom.operators.profiling import value_counts
from starloom.operators.quantiles import exact_percentiles
from starloom.operators.ranking import top_n_per_group
from starloom.plans.loading.dimensions import skill_dimension
from starloom.plans.postings import (
    catalogued_skill_sets,
    get_original_postings,
    read_raw_postings,
    with_skills,
)
from starloom.sources.scratch import materialize


def _skill_mentions(
    spark: SparkSession, source_dir: str, *extra_columns: str
) -> DataFrame:
    """Return one row per original posting and ``skill_key``. Postings without skills get one row with a null key.

    ``is_first`` flags one row per posting, so postings and mentions can be counted in a single pass.
    ``weight`` is 1 divided by the posting's number of skills.
    """
    raw_postings = read_raw_postings(spark, source_dir)
    postings = with_skills(
        get_original_postings(raw_postings, *extra_columns),
        catalogued_skill_sets(spark, source_dir),
        raw_postings,
    )
    mentions = postings.withColumn("weight", 1 / size("skills")).select(
        "*", posexplode_outer("skills").alias("place", "skill_key")
    )
    return mentions.withColumn("is_first", coalesce("place", lit(0)) == 0)


def top_skills_by_role(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` skills per role, with the share of the role's postings that mention each one."""
    demand = (
        _skill_mentions(spark, source_dir, "job_title_short")
        .groupBy("job_title_short", "skill_key")
        .agg(count("*").alias("postings"), count_if("is_first").alias("opened"))
        .withColumn(
            "share",
            col("postings")
            / F.sum("opened").over(Window.partitionBy("job_title_short")),
        )
        .filter(isnotnull("skill_key"))
    )
    ranked = top_n_per_group(
        demand, ["job_title_short"], [desc("postings"), "skill_key"], n, "skill_rank"
    )
    ranked_with_names = ranked.join(skill_dimension(spark, source_dir), "skill_key")
    return ranked_with_names.select(
        "job_title_short", "skill_rank", "skill_key", "skill_name", "postings", "share"
    )


def skill_salary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute posting counts and the mean and median annual salary for each skill."""
    salary = col("salary_year_avg")
    row_count = col("row_count")
    mentions = _skill_mentions(spark, source_dir, "salary_year_avg")
    histogram = materialize(value_counts(mentions, ["skill_key", "salary_year_avg"]))
    salaried_count = sum_or_zero(when(salary.isNotNull(), row_count))
    totals = histogram.groupBy("skill_key").agg(
        F.sum(row_count).alias("postings"),
        salaried_count.alias("salaried_postings"),
        try_divide(F.sum(salary * row_count).cast("double"), salaried_count).alias(
            "avg_year_salary"
        ),
    )
    medians = exact_percentiles(
        histogram, "salary_year_avg", {"median": 0.5}, ["skill_key"], weight="row_count"
    )
    return (
        skill_dimension(spark, source_dir)
        .join(totals, "skill_key", "left")
        .join(medians, "skill_key", "left")
        .fillna(0, ["postings", "salaried_postings"])
        .withColumn("median_year_salary", col("median").cast("double"))
        .select(
            "skill_key",
            "skill_name",
            "postings",
            "salaried_postings",
            "avg_year_salary",
            "median_year_salary",
        )
    )


def skill_monthly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute month-over-month demand per skill, including weighted counts where each posting's weights sum to one."""
    monthly_counts = (
        _skill_mentions(spark, source_dir)
        .groupBy("skill_key", month("date_posted").alias("month"))
        .agg(
            count("*").alias("postings"),
            F.sum("weight").alias("weight"),
            count_if("is_first").alias("opened"),
        )
    )
    months = explode(sequence(lit(1), lit(12))).alias("month")
    skill_month_spine = skill_dimension(spark, source_dir).select("skill_key", months)
    share = try_divide("postings", F.sum("opened").over(Window.partitionBy("month")))
    return (
        monthly_counts.join(skill_month_spine, ["skill_key", "month"], "full")
        .withColumn("share", share)
        .filter(isnotnull("skill_key"))
        .fillna(0)
        .select(
            "skill_key",
            "month",
            "postings",
            col("weight").alias("weighted_postings"),
            "share",
        )
        .withColumn(
            "previous_share",
            lag("share").over(Window.partitionBy("skill_key").orderBy("month")),
        )
    )


def skill_pair_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the lift of each skill pair: its observed co-occurrence relative to that expected by chance."""
    baskets = materialize(catalogued_skill_sets(spark, source_dir).select("skills"))
    pair_counts = materialize(count_item_pairs(baskets, "skills"))
    skill_counts = pair_counts.filter("a = b").select("a", "baskets")
    lift = col("jobs_both") / col("jobs_a") * baskets.count() / col("jobs_b")
    return (
        pair_counts.filter("a < b")
        .toDF("skill_a", "skill_b", "jobs_both")
        .join(skill_counts.toDF("skill_a", "jobs_a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "jobs_b"), "skill_b")
        .select(
            "skill_a", "skill_b", "jobs_both", "jobs_a", "jobs_b", lift.alias("lift")
        )
    )


def frequent_skill_sets(
    spark: SparkSession,
    source_dir: str,
    min_support: Fraction = Fraction(1, 200),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` skills with support of at least ``min_support``."""
    itemsets = mine_frequent_itemsets(
        catalogued_skill_sets(spark, source_dir), "skills", min_support, max_size
    )
    return itemsets.select(
        col("items").alias("skill_keys"),
        size("items").alias("set_size"),
        col("baskets").alias("jobs"),
        "support",
    )
