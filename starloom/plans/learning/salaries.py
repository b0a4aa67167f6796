"""Estimate annual salaries with a model trained on the few postings that list one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    lower,
    when,
)

from starloom.functions.text import words
from starloom.operators.quantiles import exact_percentiles
from starloom.operators.regression import fit_ridge, sum_term_weights
from starloom.plans.learning.evaluation import (
    FIRST_TEST_DAY,
    TEST,
    TRAIN,
    UNLABELLED,
    report_scores,
)
from starloom.plans.postings import (
    FINGERPRINT_COLUMNS,
    FLAG_COLUMNS,
    get_original_postings,
    read_raw_postings,
    skill_sets,
    with_skills,
)
from starloom.sources.parquet import read_table
from starloom.sources.raw import JOB_SKILLS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

CATEGORICAL_FEATURES = (
    "job_country",
    "job_title_short",
    "job_schedule_type",
    *FLAG_COLUMNS,
)
# Ridge penalty, expressed as the number of postings at which a term's coefficient is shrunk by half.
RIDGE_PENALTY = 3.0
# Log salaries more than this many interquartile ranges outside the quartiles are outliers, assumed to be unit errors.
IQR_MULTIPLIER = 1.5


def _terms() -> Column:
    """Build a posting's features as a string array: categorical values, title words and skill ids."""
    categories = array(
        *[concat_ws("=", lit(name), name) for name in CATEGORICAL_FEATURES]
    )
    skills = coalesce(col("skills").cast("array<string>"), array())
    return concat(categories, array_distinct(words(lower("job_title"))), skills)


def estimate_salaries(postings: DataFrame) -> DataFrame:
    """Replace ``terms`` with the model's ``estimate`` and a ``median_estimate`` baseline.

    Both are fitted on training rows only. The model is a ridge regression on log salary, so each term,
    however rare, has a multiplicative effect on the salary.
    """
    train = postings.filter(col("split") == TRAIN)
    passthrough_cols = postings.drop("terms").columns
    quartiles = exact_percentiles(
        train, "salary_year_avg", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    n_rows, median, q1, q3 = quartiles.select(
        "value_count", "median", ln("q1"), ln("q3")
    ).first()
    baseline = lit(median).cast("double").alias("median_estimate")
    if not n_rows or q1 == q3:
        return postings.select(*passthrough_cols, baseline.alias("estimate"), baseline)

    lower_bound = q1 - IQR_MULTIPLIER * (q3 - q1)
    upper_bound = q3 + IQR_MULTIPLIER * (q3 - q1)
    labelled = train.select(
        *FINGERPRINT_COLUMNS, "terms", ln("salary_year_avg").alias("label")
    )
    weights, intercept = fit_ridge(
        materialize(labelled.filter(col("label").between(lower_bound, upper_bound))),
        FINGERPRINT_COLUMNS,
        RIDGE_PENALTY,
    )
    estimate = exp(
        least(greatest(col("total") + intercept, lit(lower_bound)), lit(upper_bound))
    )
    return sum_term_weights(postings, passthrough_cols, weights).select(
        *passthrough_cols, estimate.alias("estimate"), baseline
    )


def salary_estimate_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the annual salary of every original posting, and report the error on a time-based test split."""
    salary = col("salary_year_avg")
    date_split = when(col("date_posted") < lit(FIRST_TEST_DAY), TRAIN).otherwise(TEST)
    split = when(salary > 0, date_split).otherwise(UNLABELLED).alias("split")
    raw_postings = read_raw_postings(spark, source_dir)
    postings = get_original_postings(
        raw_postings, "salary_year_avg", "job_title", *CATEGORICAL_FEATURES
    ).select("*", split)
    enriched = with_skills(
        postings, skill_sets(read_table(spark, source_dir, JOB_SKILLS)), raw_postings
    )
    output_cols = ["job_id", "date_posted", "salary_year_avg", "split"]
    estimates = estimate_salaries(
        materialize(
            enriched.select(*FINGERPRINT_COLUMNS, *output_cols, _terms().alias("terms"))
        )
    )

    errors = estimates.filter(col("split") == TEST).agg(
        count("*").alias("test_rows"),
        avg(F.abs(ln("estimate") - ln(salary))).alias("log_error"),
        avg(F.abs(ln("median_estimate") - ln(salary))).alias("log_error_of_median"),
    )
    report_scores(Warehouse(spark, warehouse_dir), "salary_estimate", errors)
    return estimates.select(*output_cols, "estimate")
