"""Eleven synthetic postings whose load and repair results can be verified by hand."""

from pathlib import Path

from tests.support import make_company, links, make_posting, skill, write_sources

POSTINGS = [
    # One duplicate group: two same-day duplicates, the posting kept after deduplication, and a repost three weeks later.
    make_posting(1),
    make_posting(2),
    make_posting(3, "2023-03-01 17:00", job_work_from_home=None),
    make_posting(4, "2023-03-22 09:00"),
    # A null and a literal 'Unknown' map to the same channel.
    make_posting(5, "2023-03-02 09:00", company_id=2, job_via=None, salary="100000.50"),
    make_posting(
        6, "2023-03-02 10:00", company_id=2, job_via="Unknown", salary="100004.50"
    ),
    # Load window boundary cases: only 8 and 11 fall inside the window.
    make_posting(7, "2022-12-31 23:00", company_id=2),
    make_posting(8, "2023-12-31 00:00", company_id=2, job_title="Analyst"),
    make_posting(9, "2023-12-31 10:00", company_id=2, job_title="Scientist"),
    make_posting(10, None, company_id=2, job_title=None),
    make_posting(11, "2023-01-01 12:00", company_id=2, job_country=None),
]
LINKS = links({1: [1, 2], 3: [1, 1], 4: [2], 7: [1], 99: [1]})


def write_worked_example(output_dir: Path) -> str:
    companies = [make_company(1), make_company(2, None)]
    skills = [skill(1), skill(2)]
    return write_sources(
        output_dir,
        job_postings=POSTINGS,
        job_skills=LINKS,
        companies=companies,
        skill_catalog=skills,
    )
