"""Cluster jobs into segments by skill similarity."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    greatest,
    lit,
    size,
    unwrap_udt,
)

from starloom.plans.postings import catalogued_skill_sets
from starloom.sources.scratch import materialize

NUM_SEGMENTS = 12
MAX_ITERATIONS = 8
SEED = 7
# K-means caches about 300 bytes per job, versus about 10 on disk, and scans the cache on every iteration.
JOBS_PER_TASK = 200_000


def _squared_distance(centroids: list[list[float]]) -> Column:
    """Compute the squared distance from binary ``features`` to the ``prediction`` centroid, visiting only nonzeros."""
    centroid = from_json(lit(json.dumps(centroids)), "array<array<double>>")[
        col("prediction")
    ]
    squared_norm = lit([float(sum(x * x for x in vector)) for vector in centroids])[
        col("prediction")
    ]
    skill_indices = unwrap_udt("features")["indices"]
    return greatest(
        aggregate(
            skill_indices, squared_norm, lambda acc, i: acc + 1 - 2 * centroid[i]
        ),
        lit(0.0),
    )


def cluster_jobs_by_skills(jobs: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster ``job_id, skills`` rows by k-means on their binary skill vectors.

    Distances use centroids recomputed from the final assignments, which the fitted centres only approximate. The
    model stores one value per segment and skill, so its size is independent of the number of jobs.
    """
    jobs = materialize(jobs, JOBS_PER_TASK).select(
        "job_id", col("skills").cast("array<string>")
    )
    segment, distance = lit(1), lit(0.0)
    if n_skills := jobs.select(explode("skills")).distinct().count():
        vectors = (
            CountVectorizer(inputCol="skills", outputCol="features", vocabSize=n_skills)
            .fit(jobs)
            .transform(jobs)
        )
        jobs = (
            KMeans(k=segments, maxIter=MAX_ITERATIONS, seed=SEED)
            .fit(vectors)
            .transform(vectors)
        )
        centroids = dict(
            jobs.groupBy("prediction").agg(Summarizer.mean(col("features"))).collect()
        )
        segment = col("prediction") + 1
        distance = _squared_distance(
            [
                centroids[i].toArray().tolist() if i in centroids else []
                for i in range(segments)
            ]
        )
    return jobs.select(
        "job_id",
        size("skills").alias("skill_count"),
        segment.alias("segment"),
        distance.alias("squared_distance"),
    )


def posting_skill_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster jobs into twelve segments by their catalogued skills, for use as an additional reporting attribute."""
    return cluster_jobs_by_skills(catalogued_skill_sets(spark, source_dir))
