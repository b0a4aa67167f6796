"""Star schema definition: one fact table at posting grain, seven dimensions, and a bridge table to skills."""

from datetime import date

from starloom.model import (
    Dimension,
    FlagLabel,
    TableLayout,
    LoadWindow,
    Table,
    id_range_layout,
)
from starloom.operators.duplicates import DedupColumns
from starloom.sources.raw import MONEY_TYPE

LOAD_YEAR = LoadWindow(date(2023, 1, 1), date(2023, 12, 31))
MAX_SHORT_TITLE_LENGTH = 255

COMPANY_DIM = Table(
    "company_dim",
    {
        "company_key": "bigint",
        "company_name": "string",
        "company_link": "string",
        "company_link_google": "string",
        "company_thumbnail": "string",
    },
    primary_key="company_key",
    layout=id_range_layout("company_key"),
)

SKILLS_DIM = Table(
    "skills_dim",
    {"skill_key": "bigint", "skill_name": "string", "skill_type": "string"},
    primary_key="skill_key",
)

JOB_TITLE_DIM = Table(
    "job_title_dim",
    {"job_title_key": "bigint", "job_title": "string", "job_title_short": "string"},
    primary_key="job_title_key",
    max_lengths={"job_title_short": MAX_SHORT_TITLE_LENGTH},
)

LOCATION_DIM = Table(
    "location_dim",
    {
        "location_key": "bigint",
        "job_country": "string",
        "job_location": "string",
        "search_location": "string",
    },
    primary_key="location_key",
)

JOB_PROFILE_DIM = Table(
    "job_profile_dim",
    {
        "job_profile_key": "bigint",
        "salary_rate": "string",
        "work_from_home_flag": "boolean",
        "work_from_home_description": "string",
        "health_insurance_flag": "boolean",
        "health_insurance_description": "string",
        "no_degree_mention_flag": "boolean",
        "no_degree_mention_description": "string",
        "job_schedule_type": "string",
    },
    primary_key="job_profile_key",
)

JOB_VIA_DIM = Table(
    "job_via_dim",
    {"job_via_key": "bigint", "job_via": "string"},
    primary_key="job_via_key",
)

DATE_DIM = Table(
    "date_posted_dim",
    {
        "date_posted_key": "int",
        "date_posted": "date",
        "date_posted_year": "int",
        "date_posted_month": "int",
        "date_posted_month_name": "string",
        "date_posted_day": "int",
        "date_posted_day_of_year": "int",
        "date_posted_weekday_name": "string",
        "date_posted_calendar_week": "int",
        "date_posted_formatted_date": "string",
        "date_posted_quartal": "string",
        "date_posted_year_quartal": "string",
        "date_posted_year_month": "string",
        "date_posted_year_calendar_week": "string",
        "date_posted_weekend": "string",
        "date_posted_american_holiday": "string",
        "date_posted_period": "string",
        "date_posted_cw_start": "date",
        "date_posted_cw_end": "date",
        "date_posted_month_start": "date",
        "date_posted_month_end": "date",
    },
    primary_key="date_posted_key",
)

FACT = Table(
    "job_postings_fact",
    {
        "job_key": "bigint",
        "job_id": "bigint",
        "company_key": "bigint",
        "job_title_key": "bigint",
        "location_key": "bigint",
        "job_profile_key": "bigint",
        "job_via_key": "bigint",
        "date_key": "int",
        "salary_year_avg": MONEY_TYPE,
        "salary_hour_avg": MONEY_TYPE,
    },
    primary_key="job_key",
    optional=("salary_year_avg", "salary_hour_avg"),
    foreign_keys={
        "company_key": COMPANY_DIM,
        "job_title_key": JOB_TITLE_DIM,
        "location_key": LOCATION_DIM,
        "job_profile_key": JOB_PROFILE_DIM,
        "job_via_key": JOB_VIA_DIM,
        "date_key": DATE_DIM,
    },
    layout=TableLayout(
        sort_by=("date_key", "company_key", "job_key"),
        folder_name="month",
        folder_by="date_key div 100",
        looked_up_by=("job_id", "job_title_key"),
    ),
)

# The fact table after same-day duplicates are removed and reposts are flagged.
REPAIRED_FACT = FACT.with_column("original_posting", "boolean")

BRIDGE = Table(
    "skills_job_dim",
    {"skills_job_key": "bigint", "job_key": "bigint", "skill_key": "bigint"},
    primary_key="skills_job_key",
    foreign_keys={"job_key": FACT, "skill_key": SKILLS_DIM},
    # Job keys are dense and increase over time, so merging recent changes rewrites only the last partition.
    layout=TableLayout(
        sort_by=("job_key", "skill_key"),
        folder_name="job_keys",
        folder_by="job_key div 100000000",
    ),
)

# In load order: each table comes after the tables it references.
STAR_TABLES = (
    DATE_DIM,
    COMPANY_DIM,
    SKILLS_DIM,
    JOB_TITLE_DIM,
    LOCATION_DIM,
    JOB_PROFILE_DIM,
    JOB_VIA_DIM,
    FACT,
    BRIDGE,
)

TITLE = Dimension(
    JOB_TITLE_DIM, {name: name for name in ("job_title", "job_title_short")}
)
LOCATION = Dimension(
    LOCATION_DIM,
    {name: name for name in ("job_country", "job_location", "search_location")},
)
CHANNEL = Dimension(JOB_VIA_DIM, {"job_via": "job_via"})
PROFILE = Dimension(
    JOB_PROFILE_DIM,
    {
        "salary_rate": "salary_rate",
        "job_work_from_home": "work_from_home_flag",
        "job_health_insurance": "health_insurance_flag",
        "job_no_degree_mention": "no_degree_mention_flag",
        "job_schedule_type": "job_schedule_type",
    },
    # Report labels for each flag: one for when it is true and one for when it is not.
    labels={
        "work_from_home_description": FlagLabel(
            "work_from_home_flag",
            "Work from home mentioned",
            "Work from home not mentioned",
        ),
        "health_insurance_description": FlagLabel(
            "health_insurance_flag",
            "Health insurance mentioned",
            "Health insurance not mentioned",
        ),
        "no_degree_mention_description": FlagLabel(
            "no_degree_mention_flag", "No degree mention", "Degree mention or unknown"
        ),
    },
)

# Dimensions extracted from the postings, in ascending order of cardinality.
EXTRACTED_DIMENSIONS = (PROFILE, CHANNEL, LOCATION, TITLE)

# Fact rows represent the same posting if they match on every column except job_key, job_id and date_key.
FACT_DEDUP_SPEC = DedupColumns(
    content=tuple(
        name for name in FACT.columns if name not in ("job_key", "job_id", "date_key")
    ),
    day="date_key",
    row_id="job_id",
)
