"""Ridge regression on term sets. Weights stay in a DataFrame, so the vocabulary is never capped or collected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    zeroifnull,
)

from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize


def sum_term_weights(
    df: DataFrame, key: Sequence[str], weights: DataFrame
) -> DataFrame:
    """Return the ``terms`` and their ``total`` weight per ``key``. ``weights`` has columns ``term, weight``."""
    weighted = lookup(
        df.select(*key, explode_outer("terms").alias("term")), weights, ["term"]
    )
    total = zeroifnull(F.sum("weight")).alias("total")
    return weighted.groupBy(*key).agg(collect_list("term").alias("terms"), total)


def fit_ridge(
    examples: DataFrame,
    key: Sequence[str],
    shrinkage: float,
    tolerance: float = 0.02,
    max_iter: int = 30,
) -> tuple[DataFrame, float]:
    """Fit a ridge regression and return the ``term, weight`` DataFrame and the intercept.

    Each example must have a unique ``key``, distinct ``terms`` and a ``label``.

    Solves the centred normal equations by Jacobi-preconditioned conjugate gradient until the relative residual
    reaches ``tolerance``. Each iteration joins the examples to the term table and aggregates by term; only five sums
    are collected to the driver. ``shrinkage`` is the L2 penalty: the number of examples a term needs to receive half
    of its unregularised weight.
    """
    n, label_mean = examples.agg(count("*"), avg("label")).first()
    # Conjugate gradient notation: ap is the system matrix A times the search direction p.
    freq, residual, direction, ap = map(col, ("uses", "residual", "direction", "pull"))
    diagonal = freq * (1 - freq / n) + shrinkage
    occurrences = examples.select(
        explode("terms").alias("term"), (col("label") - label_mean).alias("residual")
    )
    terms = materialize(
        occurrences.groupBy("term").agg(
            count("*").alias("uses"), F.sum(residual).alias("residual")
        )
    )
    terms = terms.withColumns({"weight": lit(0.0), "direction": residual / diagonal})
    error, mean_projection = terms.agg(
        F.sum(residual * direction), F.sum(freq * direction) / n
    ).first()
    intercept = label_mean
    target_error = tolerance**2 * (error or 0) + 1e-18

    for _ in range(max_iter):
        if not error or error <= target_error:
            break
        projected = sum_term_weights(
            examples, key, terms.select("term", direction.alias("weight"))
        )
        term_sums = (
            projected.withColumn("term", explode("terms"))
            .groupBy("term")
            .agg(F.sum("total").alias("echo"))
        )
        with_ap = terms.join(term_sums, "term").withColumn(
            "pull", col("echo") - freq * mean_projection + shrinkage * direction
        )
        terms = materialize(with_ap.drop("echo"))
        scaled_dots = [
            F.sum(a * b / diagonal)
            for a, b in [(residual, ap), (ap, ap), (freq, residual), (freq, ap)]
        ]
        dot_products = terms.agg(F.sum(direction * ap), *scaled_dots).first()
        curvature, residual_dot_ap, ap_dot_ap, freq_dot_residual, freq_dot_ap = (
            dot_products
        )

        alpha = error / curvature
        next_error = error - 2 * alpha * residual_dot_ap + alpha**2 * ap_dot_ap
        beta, error = next_error / error, next_error
        intercept -= alpha * mean_projection
        mean_projection = (
            freq_dot_residual - alpha * freq_dot_ap
        ) / n + beta * mean_projection
        terms = terms.withColumns(
            {
                "weight": col("weight") + alpha * direction,
                "residual": residual - alpha * ap,
                "direction": (residual - alpha * ap) / diagonal + beta * direction,
            }
        )
    return terms.select("term", "weight"), intercept
