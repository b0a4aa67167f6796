"""Predict the short title from the free-text title with a naive Bayes classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    ln,
    lower,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from starloom.functions.dates import start_of_day
from starloom.functions.numbers import sum_or_zero
from starloom.functions.rows import fingerprint
from starloom.functions.text import UNKNOWN, coalesce_unknown, words
from starloom.operators.joins import lookup
from starloom.operators.profiling import value_counts
from starloom.plans.learning.evaluation import (
    FIRST_TEST_DAY,
    TEST,
    TRAIN,
    UNLABELLED,
    report_scores,
)
from starloom.plans.postings import read_raw_postings
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

# The columns that hold the fingerprint of a title's set of words.
WORDING_KEY = ("wording_high", "wording_low")


def _log(value: Column) -> Column:
    """Return the natural log times 1e6 as a bigint. Integer sums are order-independent, so ties are deterministic."""
    return F.round(1e6 * ln(value)).cast("bigint")


def fit_naive_bayes(examples: DataFrame) -> DataFrame:
    """Fit naive Bayes on ``words, role, row_count`` and return one row per observed (word, role) pair.

    A role's score is its ``prior``, plus the ``evidence`` of each matching word, minus its ``cost`` per known word.
    ``share`` sums to 1 over the rows of a word, so summing it counts the in-vocabulary words.
    """
    occurrences = examples.withColumn("word", explode("words"))
    word_counts = materialize(
        value_counts(occurrences, ["word", "role"], "uses", weight="row_count")
    )
    vocabulary = materialize(
        word_counts.groupBy("word").agg((1 / count("*")).alias("share"))
    )
    smoothed_length = F.sum(col("row_count") * size("words")) + vocabulary.count()
    role_stats = examples.groupBy("role").agg(
        _log(F.sum("row_count")).alias("prior"), _log(smoothed_length).alias("cost")
    )
    model = lookup(
        lookup(word_counts, materialize(role_stats), ["role"]), vocabulary, ["word"]
    )
    return materialize(model.withColumn("evidence", _log(col("uses") + 1)))


def predict_roles(word_sets: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted`` role per word set with a known word, considering only roles seen with one of its words."""
    matched = lookup(
        word_sets.select(*WORDING_KEY, explode("words").alias("word")),
        model,
        ["word"],
        "inner",
    )
    candidates = matched.groupBy(*WORDING_KEY, "role", "prior", "cost").agg(
        F.sum("evidence").alias("evidence"), F.sum("share").alias("share")
    )
    known_word_count = F.round(F.sum("share").over(Window.partitionBy(*WORDING_KEY)))
    scored = candidates.withColumn(
        "loss", known_word_count * col("cost") - col("prior") - col("evidence")
    )
    return scored.groupBy(*WORDING_KEY).agg(
        F.min(struct("loss", "role"))["role"].alias("predicted")
    )


def short_title_classifier(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the short title of every raw posting that has a title, and report accuracy on a time-based test split.

    The model covers every role and word in the training set. Titles with no known word get the most frequent role.
    """
    split = (
        when(coalesce_unknown("job_title_short") == UNKNOWN, UNLABELLED)
        .when(col("job_posted_date") < start_of_day(FIRST_TEST_DAY), TRAIN)
        .otherwise(TEST)
        .alias("split")
    )
    postings = read_raw_postings(spark, source_dir).filter(isnotnull("job_title"))
    title_words = sort_array(array_distinct(words(lower("job_title")))).alias("words")
    titles = postings.select(
        "job_id", "job_title", "job_title_short", split, title_words
    )
    titles = titles.withColumns(fingerprint(["words"], into=WORDING_KEY))
    group_cols = ["split", "role", "words", *WORDING_KEY]
    examples = materialize(
        value_counts(titles.withColumnRenamed("job_title_short", "role"), group_cols)
    )
    train = examples.filter(col("split") == TRAIN)
    predictions = materialize(
        predict_roles(
            examples.select("words", *WORDING_KEY).distinct(), fit_naive_bayes(train)
        )
    )
    role_counts = value_counts(train, ["role"], weight="row_count").orderBy(
        desc("row_count"), "role"
    )
    most_frequent_role, _ = role_counts.first() or (None, 0)

    def add_predictions(df: DataFrame) -> DataFrame:
        return lookup(df, predictions, WORDING_KEY).withColumn(
            "predicted", coalesce("predicted", lit(most_frequent_role))
        )

    correct_count = when(col("predicted") == col("role"), col("row_count"))
    accuracy = add_predictions(examples.filter(col("split") == TEST)).agg(
        sum_or_zero("row_count").alias("test_rows"),
        try_divide(sum_or_zero(correct_count), sum_or_zero("row_count")).alias(
            "accuracy"
        ),
    )
    report_scores(Warehouse(spark, warehouse_dir), "short_title", accuracy)
    return add_predictions(titles).drop("words", *WORDING_KEY)
