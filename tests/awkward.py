"""Small synthetic source tables for edge cases. Low-cardinality values force duplicates, ties and key collisions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import links, write_sources

LOWEST, HIGHEST = -(2**63), 2**63 - 1

JOB_IDS = [LOWEST, -7, 0, *range(1, 260), 5_000_000_000, HIGHEST]
KNOWN_COMPANY_IDS = [LOWEST, -1, 0, 1, 2, 3, 64, HIGHEST]
COMPANY_IDS = [*KNOWN_COMPANY_IDS, 1, 1, 1, 500, 501, None]
CATALOG_SKILL_IDS = [LOWEST, -3, 0, 1, 2, 3, 4, 5000, HIGHEST]
TEXTS = [
    None,
    "Unknown",
    "",
    " ",
    "Café",
    "Cafe\u0301",
    "CAFÉ",
    " café  ",
    'a,"b"\\\n',
    "調査",
]
SALARIES = [
    None,
    None,
    None,
    "0",
    "-10.50",
    "100000.50",
    "100004.50",
    "70000",
    "71000.01",
    "9000000",
]
TIMESTAMPS = [
    None,
    datetime(1900, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 26, 2, 30),
    *[datetime(2023, 6, 25) + timedelta(hours=17 * step) for step in range(30)],
    *[datetime(2023, 10, 1, 0, minute) for minute in (0, 1, 2, 59)],
    datetime(2023, 12, 30, 23),
    datetime(2023, 12, 31),
    datetime(2023, 12, 31, 0, 0, 0, 1),
    datetime(2024, 1, 1),
]
VALUES_BY_COLUMN = {
    "company_id": COMPANY_IDS,
    "job_title_short": [
        None,
        "Unknown",
        "Cook",
        "Cook",
        "Pilot",
        "😀" * 255,
        "é" * 256,
    ],
    "job_country": [None, "Unknown", "Arcadia", "Arcadia", "Lemuria"],
    **dict.fromkeys(
        [
            "job_title",
            "job_location",
            "job_via",
            "job_schedule_type",
            "search_location",
        ],
        TEXTS,
    ),
    "salary_rate": [None, "Unknown", "year"],
    **dict.fromkeys(
        ["job_work_from_home", "job_no_degree_mention", "job_health_insurance"],
        [None, False, True],
    ),
    **dict.fromkeys(
        ["salary_year_avg", "salary_hour_avg"],
        [text and Decimal(text) for text in SALARIES],
    ),
}


def write_edge_case_sources(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    choice = rng.choice
    templates = [
        {name: choice(values) for name, values in VALUES_BY_COLUMN.items()}
        for _ in range(25)
    ]

    def make_posting() -> dict:
        overrides = {
            name: choice(values)
            for name, values in VALUES_BY_COLUMN.items()
            if rng.random() < 0.06
        }
        return {
            **choice(templates),
            **overrides,
            "job_id": choice(JOB_IDS),
            "job_posted_date": choice(TIMESTAMPS),
        }

    def make_delivery(delivery_id: int) -> dict:
        withdrawn = rng.random() < 0.3
        payload = {"job_id": choice(JOB_IDS)} if withdrawn else make_posting()
        received_at = choice(TIMESTAMPS[2:]) + timedelta(hours=choice([0, 168]))
        return {
            **payload,
            "delivery_id": delivery_id,
            "received_at": received_at,
            "withdrawn": withdrawn,
        }

    def make_company(company_id: int) -> dict:
        return {
            "company_id": company_id,
            "name": choice(TEXTS[:5]),
            "link": choice([None, "Unknown", "Unknown", ""]),
        }

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = [*rows, *rng.sample(rows, len(rows) // 5)]
        return rng.sample(all_rows, len(all_rows))

    def make_skill_lists(parent_ids: list[int]) -> dict[int, list[int]]:
        return {
            parent_id: rng.choices([*CATALOG_SKILL_IDS[:-1], 77], k=choice(range(7)))
            for parent_id in parent_ids
        }

    changes = [
        {
            **make_company(choice([1, 1, 1, 2, LOWEST, 500, 900])),
            "change_id": change_id,
            "changed_at": choice(TIMESTAMPS[3:]),
        }
        for change_id in range(-5, 80)
    ]
    return write_sources(
        output_dir,
        job_postings=shuffle_with_duplicates([make_posting() for _ in range(500)]),
        job_skills=links(make_skill_lists([*JOB_IDS, 999])),
        companies=map(make_company, KNOWN_COMPANY_IDS),
        skill_catalog=[
            {"skill_id": skill_id, "skills": choice(TEXTS), "type": choice(TEXTS)}
            for skill_id in CATALOG_SKILL_IDS
        ],
        posting_feed=shuffle_with_duplicates(
            [make_delivery(delivery_id) for delivery_id in range(-5, 150)]
        ),
        feed_skills=links(make_skill_lists(list(range(-9, 140))), owner="delivery_id"),
        company_changes=shuffle_with_duplicates(changes),
    )
