"""Registry of jobs that run on a folder of raw tables, with their equivalent SQL where available."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from starloom.plans.auditing.audit import warehouse_quality_audit
from starloom.plans.auditing.duplicates import (
    cross_channel_postings,
    duplicate_span_summary,
    duplicate_spans,
    repost_intervals,
    same_day_duplicate_groups,
)
from starloom.plans.auditing.findings import warehouse_findings_review
from starloom.plans.auditing.integrity import (
    bridge_orphans,
    company_density,
    densest_company_countries,
    densest_company_postings,
    dimension_member_usage,
    duplicate_business_keys,
    foreign_key_orphans,
    primary_key_violations,
)
from starloom.plans.auditing.reconciliation import warehouse_source_reconciliation
from starloom.plans.auditing.salaries import (
    salary_completeness,
    salary_completeness_by_country,
    salary_outlier_postings,
    salary_ranges_by_country,
    salary_trimmed_ranges,
)
from starloom.plans.auditing.volume import (
    collection_outage_runs,
    daily_outlier_directions,
    daily_volume,
    daily_volume_outliers,
    monthly_posting_counts,
    volume_drop_channels,
    weekly_posting_counts,
)
from starloom.plans.exploration.design import dimension_design_suggestions
from starloom.plans.exploration.estimates import (
    approx_cardinality_profile,
    approx_company_rollup,
    approx_dense_values,
    approx_salary_percentiles,
)
from starloom.plans.exploration.profile import (
    attribute_dependency_profile,
    load_window_reconciliation,
    profile_combinations,
    short_title_counts,
    source_duplicate_ids,
    source_duplicate_rows,
    source_preview,
    source_profile_report,
)
from starloom.plans.incremental.companies import (
    company_history_versions,
    company_overwrite_upsert,
    late_company_members,
    postings_company_as_of,
)
from starloom.plans.incremental.links import bridge_incremental_sync
from starloom.plans.incremental.merge import (
    dimension_incremental_append,
    fact_incremental_merge,
    repost_flag_refresh,
    warehouse_feed_refresh,
)
from starloom.plans.incremental.summary import monthly_summary_refresh
from starloom.plans.learning.forecast import daily_volume_forecast
from starloom.plans.learning.roles import short_title_classifier
from starloom.plans.learning.salaries import salary_estimate_model
from starloom.plans.learning.segments import posting_skill_segments
from starloom.plans.learning.suggestions import missing_skill_suggestions
from starloom.plans.loading.dimensions import (
    calendar_coverage,
    channel_dimension,
    company_dimension,
    location_dimension,
    profile_junk_dimension,
    skill_dimension,
    title_dimension,
)
from starloom.plans.loading.end_to_end import warehouse_end_to_end
from starloom.plans.loading.facts import (
    bridge_load,
    fact_load,
    fact_load_whole_year,
    ordered_surrogate_keys,
    warehouse_clustered_write,
)
from starloom.plans.loading.gate import warehouse_constraint_gate
from starloom.plans.loading.ingest import posting_csv_ingest
from starloom.plans.loading.populate import warehouse_populate
from starloom.plans.loading.rejects import warehouse_load_rejects
from starloom.plans.maintenance.consolidation import warehouse_member_consolidation
from starloom.plans.maintenance.window import warehouse_window_roll
from starloom.plans.matching.identity import (
    company_identity_clusters,
    similar_posting_matches,
    vacancy_families,
)
from starloom.plans.matching.titles import title_canonical_forms
from starloom.plans.repair.duplicates import (
    bridge_cascade_delete,
    delete_reconciliation,
    same_day_delete_list,
    warehouse_duplicate_repair,
)
from starloom.plans.repair.relocation import repost_flag_relocation
from starloom.plans.reporting.flat_view import bi_postings_view
from starloom.plans.reporting.lifecycle import posting_lifecycle_snapshot
from starloom.plans.reporting.lookups import warehouse_key_lookups
from starloom.plans.reporting.open_jobs import open_jobs_daily_snapshot
from starloom.plans.reporting.postings import (
    company_month_drill_across,
    postings_cube,
    top_companies_by_country,
)
from starloom.plans.reporting.skills import (
    frequent_skill_sets,
    skill_monthly_demand,
    skill_pair_lift,
    skill_salary_stats,
    top_skills_by_role,
)
from starloom.streaming.bridge import stream_bridge_load
from starloom.streaming.duplicates import stream_duplicate_repair
from starloom.streaming.feed import (
    stream_feed_landing,
    stream_quality_monitor,
    stream_warehouse_upsert,
)
from starloom.streaming.volume import stream_daily_volume

Job = Callable[..., DataFrame]

_ALL_JOBS = (
    source_profile_report,
    source_preview,
    short_title_counts,
    profile_combinations,
    source_duplicate_ids,
    source_duplicate_rows,
    load_window_reconciliation,
    attribute_dependency_profile,
    dimension_design_suggestions,
    approx_cardinality_profile,
    approx_dense_values,
    approx_salary_percentiles,
    approx_company_rollup,
    company_dimension,
    skill_dimension,
    title_dimension,
    location_dimension,
    profile_junk_dimension,
    channel_dimension,
    calendar_coverage,
    ordered_surrogate_keys,
    fact_load,
    bridge_load,
    fact_load_whole_year,
    warehouse_clustered_write,
    warehouse_populate,
    warehouse_constraint_gate,
    warehouse_load_rejects,
    posting_csv_ingest,
    warehouse_end_to_end,
    warehouse_quality_audit,
    warehouse_findings_review,
    same_day_duplicate_groups,
    duplicate_spans,
    duplicate_span_summary,
    repost_intervals,
    cross_channel_postings,
    primary_key_violations,
    foreign_key_orphans,
    bridge_orphans,
    duplicate_business_keys,
    dimension_member_usage,
    company_density,
    densest_company_postings,
    densest_company_countries,
    warehouse_source_reconciliation,
    salary_completeness,
    salary_completeness_by_country,
    salary_ranges_by_country,
    salary_outlier_postings,
    salary_trimmed_ranges,
    monthly_posting_counts,
    weekly_posting_counts,
    daily_volume,
    daily_volume_outliers,
    daily_outlier_directions,
    collection_outage_runs,
    volume_drop_channels,
    warehouse_duplicate_repair,
    bridge_cascade_delete,
    same_day_delete_list,
    delete_reconciliation,
    repost_flag_relocation,
    company_overwrite_upsert,
    company_history_versions,
    postings_company_as_of,
    late_company_members,
    bridge_incremental_sync,
    fact_incremental_merge,
    repost_flag_refresh,
    warehouse_feed_refresh,
    dimension_incremental_append,
    monthly_summary_refresh,
    warehouse_window_roll,
    warehouse_member_consolidation,
    bi_postings_view,
    posting_lifecycle_snapshot,
    open_jobs_daily_snapshot,
    warehouse_key_lookups,
    postings_cube,
    top_companies_by_country,
    company_month_drill_across,
    top_skills_by_role,
    skill_salary_stats,
    skill_monthly_demand,
    skill_pair_lift,
    frequent_skill_sets,
    company_identity_clusters,
    vacancy_families,
    similar_posting_matches,
    title_canonical_forms,
    daily_volume_forecast,
    short_title_classifier,
    salary_estimate_model,
    posting_skill_segments,
    missing_skill_suggestions,
    stream_bridge_load,
    stream_duplicate_repair,
    stream_feed_landing,
    stream_quality_monitor,
    stream_warehouse_upsert,
    stream_daily_volume,
)
JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}


def prepend_posting_ctes(query: str) -> str:
    """Prepend the shared posting-stage CTEs to a DuckDB query."""
    ctes = (files("starloom.plans") / "posting_stages.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def load_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the raw tables, or None if it has no SQL equivalent.

    The SQL file is named after the job and stored next to its module. It omits keys assigned in arbitrary order.
    """
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return (
        prepend_posting_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
