"""Entity resolution for companies and postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size

from starloom.functions.rows import fingerprint
from starloom.functions.text import UNKNOWN, normalize_text
from starloom.operators.graph import connected_components, star_edges
from starloom.operators.similarity import find_lower_id_matches
from starloom.plans.postings import (
    FINGERPRINT_COLUMNS,
    CONTENT_COLUMNS,
    read_raw_postings,
    skill_sets,
    stage_postings,
)
from starloom.sources.parquet import read_table
from starloom.sources.raw import COMPANIES, JOB_SKILLS
from starloom.sources.scratch import materialize

# Placeholder names and links shared by unrelated companies, excluded from matching.
PLACEHOLDER_NAMES = ("", "unknown", "undisclosed employer")
PLACEHOLDER_LINKS = ("", UNKNOWN)

MIN_SKILLS_TO_COMPARE = 3


def company_match_edges(companies: DataFrame) -> DataFrame:
    """Return edges ``a, b`` between company ids that share a ``name`` (ignoring case and whitespace) or a ``link``."""
    with_valid_name = companies.withColumn("form", normalize_text("name")).filter(
        ~col("form").isin(*PLACEHOLDER_NAMES)
    )
    with_valid_link = companies.filter(~col("link").isin(*PLACEHOLDER_LINKS))
    return star_edges(with_valid_name, "company_id", ["form"]).union(
        star_edges(with_valid_link, "company_id", ["link"])
    )


def company_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster company ids by employer, matching transitively on normalized name or website."""
    companies = read_table(spark, source_dir, COMPANIES)
    edges = company_match_edges(companies)
    return connected_components(
        companies.select("company_id"), edges, "master_company_id", "cluster_size"
    )


def vacancy_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster job ids into vacancies, transitively linking reposts and same-day duplicates on other channels."""
    is_identifiable = isnotnull("company_id") & (col("job_title") != UNKNOWN)
    opening_hash_columns = ("opening_high", "opening_low")
    match_keys = materialize(
        stage_postings(read_raw_postings(spark, source_dir))
        .withColumns(fingerprint(CONTENT_COLUMNS, into=FINGERPRINT_COLUMNS))
        .withColumns(
            fingerprint(
                ["company_id", "date_posted", "job_location", "job_title"],
                into=opening_hash_columns,
            )
        )
        .select(
            "job_id",
            *FINGERPRINT_COLUMNS,
            *opening_hash_columns,
            is_identifiable.alias("is_identifiable"),
        )
    )
    content_edges = star_edges(match_keys, "job_id", FINGERPRINT_COLUMNS)
    opening_edges = star_edges(
        match_keys.filter("is_identifiable"), "job_id", opening_hash_columns
    )
    job_ids = match_keys.select("job_id").distinct()
    return connected_components(
        job_ids, content_edges.union(opening_edges), "family_id", "family_size"
    )


def similar_posting_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each job to a lower job id with the same company, location and role and at least 80% skill overlap."""
    blocking_keys = ["company_id", "job_location", "job_title_short"]
    candidate_jobs = (
        read_raw_postings(spark, source_dir).select("job_id", *blocking_keys).dropna()
    )
    skills = skill_sets(read_table(spark, source_dir, JOB_SKILLS)).filter(
        size("skills") >= MIN_SKILLS_TO_COMPARE
    )
    return find_lower_id_matches(candidate_jobs, skills).withColumnsRenamed(
        {"id": "job_id", "match_id": "match_job_id"}
    )
