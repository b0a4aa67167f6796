"""Declared schemas of the raw job-postings tables."""

from starloom.model import Table

# Default salary type. Override it with spark.starloom.salaryType.
MONEY_TYPE = "decimal(18,2)"

JOB_POSTINGS = Table(
    "job_postings",
    {
        "job_id": "bigint",
        "company_id": "bigint",
        "job_title_short": "string",
        "job_title": "string",
        "job_location": "string",
        "job_via": "string",
        "job_schedule_type": "string",
        "job_work_from_home": "boolean",
        "search_location": "string",
        "job_posted_date": "timestamp_ntz",
        "job_no_degree_mention": "boolean",
        "job_health_insurance": "boolean",
        "job_country": "string",
        "salary_rate": "string",
        "salary_year_avg": MONEY_TYPE,
        "salary_hour_avg": MONEY_TYPE,
    },
)

JOB_SKILLS = Table("job_skills", {"job_id": "bigint", "skill_id": "bigint"})

COMPANIES = Table(
    "companies",
    {
        "company_id": "bigint",
        "name": "string",
        "link": "string",
        "link_google": "string",
        "thumbnail": "string",
    },
)

SKILL_CATALOG = Table(
    "skill_catalog", {"skill_id": "bigint", "skills": "string", "type": "string"}
)

# Posting change feed: one row per change, holding the full new state or a withdrawal.
POSTING_FEED = Table(
    "posting_feed",
    {
        "delivery_id": "bigint",
        "received_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **JOB_POSTINGS.columns,
    },
)

# The full skill list for each delivery.
FEED_SKILLS = Table("feed_skills", {"delivery_id": "bigint", "skill_id": "bigint"})

# Company change feed: one row per change, holding the full new state.
COMPANY_CHANGES = Table(
    "company_changes",
    {"change_id": "bigint", "changed_at": "timestamp_ntz", **COMPANIES.columns},
)

# One row per line of a CSV export of postings.
POSTING_LINES = Table(
    "posting_lines", {"line_id": "bigint", "file_name": "string", "csv_line": "string"}
)
