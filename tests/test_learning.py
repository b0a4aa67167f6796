"""Evaluate the machine learning models on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import numpy as np
import pytest

from starloom.operators.regression import fit_ridge
from starloom.plans.learning.evaluation import MODEL_SCORES
from starloom.plans.learning.forecast import daily_volume_forecast, forecast_volume
from starloom.plans.learning.roles import short_title_classifier
from starloom.plans.learning.salaries import salary_estimate_model
from starloom.plans.learning.segments import posting_skill_segments
from starloom.plans.learning.suggestions import (
    missing_skill_suggestions,
    suggest_skills,
)
from tests.support import (
    links,
    make_posting,
    query,
    collect_sorted_rows,
    skill,
    write_sources,
)

SKILL_LISTS_SQL = (
    "SELECT job_id, list(skill_id ORDER BY skill_id) FROM catalogued_links GROUP BY ALL"
)


def scores(warehouse) -> dict[str, float]:
    return dict(collect_sorted_rows(warehouse.read(MODEL_SCORES), "metric", "value"))


def test_salary_model_outperforms_median_baseline(spark, data_dir, warehouse):
    result = salary_estimate_model(spark, data_dir, warehouse.location)
    rows = collect_sorted_rows(result)
    expected = query(
        data_dir,
        """SELECT job_id, date_posted, salary_year_avg,
                  CASE WHEN coalesce(salary_year_avg, 0) <= 0 THEN 'unlabelled'
                       WHEN date_posted < '2023-10-01' THEN 'train' ELSE 'test' END
           FROM originals""",
    )
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert all(0 < estimate < math.inf for *_, estimate in rows)

    train_median = median(
        float(salary) for _, _, salary, split, _ in rows if split == "train"
    )
    test_rows = [
        (float(salary), estimate)
        for _, _, salary, split, estimate in rows
        if split == "test"
    ]
    model_error = fmean(
        abs(math.log(estimate / salary)) for salary, estimate in test_rows
    )
    baseline_error = fmean(
        abs(math.log(train_median / salary)) for salary, _ in test_rows
    )
    assert model_error <= 0.8 * baseline_error
    assert scores(warehouse) == pytest.approx(
        {
            "test_rows": len(test_rows),
            "log_error": model_error,
            "log_error_of_median": baseline_error,
        }
    )


@pytest.mark.parametrize(
    "train, estimate",
    [
        ([], None),
        (["50000"], 50000),
        (["50000", "50000", "0", "-5"], 50000),
        (["40000", "62500"], 50000),
    ],
)
def test_salary_model_fits_on_training_rows_only(spark, tmp_path, train, estimate):
    postings = [
        make_posting(job_id, salary=salary, company_id=job_id)
        for job_id, salary in enumerate(train)
    ]
    source_dir = write_sources(
        tmp_path,
        job_postings=[*postings, make_posting(99, "2023-10-01", salary="900000")],
    )
    estimates = [
        value
        for (value,) in collect_sorted_rows(
            salary_estimate_model(spark, source_dir), "estimate"
        )
    ]
    assert estimates == [pytest.approx(estimate)] * (len(train) + 1)


def test_short_title_classifier_predicts_from_title_only(spark, data_dir, warehouse):
    rows = collect_sorted_rows(
        short_title_classifier(spark, data_dir, warehouse.location)
    )
    expected = query(
        data_dir,
        """SELECT job_id, job_title, job_title_short,
                  CASE WHEN coalesce(job_title_short, 'Unknown') = 'Unknown' THEN 'unlabelled'
                       WHEN job_posted_date < '2023-10-01' THEN 'train' ELSE 'test' END
           FROM job_postings WHERE job_title IS NOT NULL""",
    )
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert {row[4] for row in rows} <= {
        role for _, _, role, split, _ in rows if split == "train"
    }
    title_predictions = {
        (title.encode().lower().strip(b" "), predicted)
        for _, title, _, _, predicted in rows
    }
    assert len(title_predictions) == len(dict(title_predictions))

    accuracy = fmean(
        role == predicted for _, _, role, split, predicted in rows if split == "test"
    )
    assert accuracy >= 0.75
    assert scores(warehouse)["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    "train, predicted", [([], None), ([make_posting(1, job_title="")], "Engineer")]
)
def test_short_title_classifier_handles_empty_or_minimal_training_data(
    spark, tmp_path, train, predicted
):
    other_postings = [
        make_posting(2, None, job_title="123", job_title_short="Cook"),
        make_posting(3, job_title=None),
    ]
    result = short_title_classifier(
        spark, write_sources(tmp_path, job_postings=[*train, *other_postings])
    )
    assert collect_sorted_rows(result.filter("job_id > 1")) == [
        (2, "123", "Cook", "test", predicted)
    ]


def test_short_title_classifier_learns_all_classes_and_full_vocabulary(spark, tmp_path):
    filler_titles = [
        " ".join(f"filler{number}" for number in range(start, start + 1000))
        for start in range(0, 17_000, 1000)
    ]
    titles = [
        *((title, "Common") for title in filler_titles * 2),
        *((f"word{n}", f"Role {n}") for n in range(400)),
    ]
    postings = [
        make_posting(job_id, day, job_title=title, job_title_short=role)
        for job_id, (title, role) in enumerate(titles)
        for day in ("2023-03-01", "2023-11-01")
    ]
    result = short_title_classifier(
        spark, write_sources(tmp_path, job_postings=postings)
    )
    assert collect_sorted_rows(
        result.groupBy(result.predicted == result.job_title_short).count()
    ) == [(True, len(postings))]


def test_salary_model_uses_rare_words_and_avoids_skill_id_collisions_mod_4096(
    spark, tmp_path
):
    common_words = " ".join(f"word{number}" for number in range(600))
    cases = [
        ("", 7, "40000"),
        ("", 7 + 4096, "80000"),
        ("rare", 7, "60000"),
        ("rare", 7 + 4096, "120000"),
    ]
    jobs = dict(enumerate(cases * 40))
    source_dir = write_sources(
        tmp_path,
        job_postings=[
            make_posting(
                job_id,
                salary=salary,
                company_id=job_id,
                job_title=f"{common_words} {word}",
            )
            for job_id, (word, _, salary) in jobs.items()
        ],
        job_skills=links(
            {job_id: [skill_id] for job_id, (_, skill_id, _) in jobs.items()}
        ),
    )
    rows = collect_sorted_rows(
        salary_estimate_model(spark, source_dir), "salary_year_avg", "estimate"
    )
    assert [estimate for _, estimate in rows] == pytest.approx(
        [float(salary) for salary, _ in rows], rel=0.05
    )


def test_ridge_weights_match_closed_form_solution(spark):
    rng = np.random.default_rng(3)
    features = rng.random((60, 5)) < 0.4
    labels = rng.normal(10, 1, 60)
    rows = [
        (i, np.flatnonzero(features[i]).astype(str).tolist(), float(labels[i]))
        for i in range(60)
    ]
    train_df = spark.createDataFrame(rows, "id int, terms array<string>, label double")
    weights, intercept = fit_ridge(train_df, ["id"], shrinkage=3, tolerance=1e-6)
    centred = features - features.mean(axis=0)
    expected_weights = np.linalg.solve(
        centred.T @ centred + 3 * np.eye(5), centred.T @ labels
    )
    assert [weight for _, weight in collect_sorted_rows(weights)] == pytest.approx(
        expected_weights, abs=1e-5
    )
    assert intercept == pytest.approx(
        labels.mean() - features.mean(axis=0) @ expected_weights
    )


def test_suggestions_include_rare_skills_regardless_of_block_size(spark):
    skill_lists = [*([2 * i, 2 * i + 1] for i in range(1200)), [2398], [0, 2, 4]]
    jobs = spark.createDataFrame(
        list(enumerate(skill_lists)), "job_id long, skills array<long>"
    )
    catalog = spark.range(2400).toDF("skill_id")
    default_rows = collect_sorted_rows(
        suggest_skills(jobs, catalog, n=2), "job_id", "suggestions"
    )
    assert default_rows[-2:] == [(1200, [2399, 0]), (1201, [1, 3])]
    assert (
        collect_sorted_rows(
            suggest_skills(jobs, catalog, 2, block_jobs=700, slice_pairs=3000),
            "job_id",
            "suggestions",
        )
        == default_rows
    )


def test_segments_reduce_within_cluster_variance_and_report_exact_distances(
    spark, data_dir
):
    skills = dict(query(data_dir, SKILL_LISTS_SQL))
    rows = collect_sorted_rows(posting_skill_segments(spark, data_dir))
    assert [(job_id, count) for job_id, count, _, _ in rows] == sorted(
        (job_id, len(skill_ids)) for job_id, skill_ids in skills.items()
    )
    assert len(
        {(tuple(skills[job_id]), segment) for job_id, _, segment, _ in rows}
    ) == len(set(map(tuple, skills.values())))

    def compute_squared_distances(job_ids: list[int]) -> dict[int, float]:
        centroid = {
            item: n / len(job_ids)
            for item, n in Counter(
                item for job_id in job_ids for item in skills[job_id]
            ).items()
        }
        return {
            job_id: sum(
                ((item in skills[job_id]) - mean) ** 2
                for item, mean in centroid.items()
            )
            for job_id in job_ids
        }

    jobs_by_segment = defaultdict(list)
    for job_id, _, segment, _ in rows:
        jobs_by_segment[segment].append(job_id)
    assert set(jobs_by_segment) <= set(range(1, 13))
    expected = {
        job_id: distance
        for job_ids in jobs_by_segment.values()
        for job_id, distance in compute_squared_distances(job_ids).items()
    }
    assert all(
        math.isclose(distance, expected[job_id], abs_tol=1e-9)
        for job_id, _, _, distance in rows
    )
    assert sum(expected.values()) <= 0.9 * sum(
        compute_squared_distances(list(skills)).values()
    )


def test_fewer_skill_sets_than_segments(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        job_skills=links({1: [1, 2], 2: [2, 1, 1], 3: [3], 4: [77]}),
        skill_catalog=map(skill, [1, 2, 3]),
    )
    result = posting_skill_segments(spark, source_dir)
    assert collect_sorted_rows(result, "job_id", "skill_count", "squared_distance") == [
        (1, 2, 0),
        (2, 2, 0),
        (3, 1, 0),
    ]


def test_suggestions_outperform_popularity_baseline(spark, data_dir, warehouse):
    skills = dict(query(data_dir, SKILL_LISTS_SQL))
    catalog = {
        item for (item,) in query(data_dir, "SELECT skill_id FROM skill_catalog")
    }
    in_test_period = dict(
        query(
            data_dir,
            "SELECT job_id, min(job_posted_date) >= '2023-10-01' FROM job_postings GROUP BY ALL",
        )
    )
    held_out = {
        job_id: skill_ids[job_id % len(skill_ids)]
        for job_id, skill_ids in skills.items()
        if len(skill_ids) >= 3 and in_test_period.get(job_id)
    }
    observed = {
        job_id: set(skill_ids) - {held_out.get(job_id)}
        for job_id, skill_ids in skills.items()
    }

    rows = collect_sorted_rows(
        missing_skill_suggestions(spark, data_dir, warehouse.location)
    )
    assert [row[:2] for row in rows] == [
        (job_id, held_out.get(job_id)) for job_id in sorted(skills)
    ]
    assert all(
        len(set(suggestions) & catalog - observed[job_id]) == len(suggestions) == 5
        for job_id, _, suggestions in rows
    )

    skill_counts = Counter(
        item for skill_ids in observed.values() for item in skill_ids
    )
    popular_skills = sorted(catalog, key=lambda item: (-skill_counts[item], item))
    baseline = {
        job_id: [item for item in popular_skills if item not in observed[job_id]][:5]
        for job_id in held_out
    }
    baseline_hits = sum(
        held_out_skill in baseline[job_id]
        for job_id, held_out_skill in held_out.items()
    )
    hits = sum(held_out_skill in suggestions for _, held_out_skill, suggestions in rows)
    assert hits >= 1.3 * baseline_hits
    assert scores(warehouse) == pytest.approx(
        {
            "test_jobs": len(held_out),
            "hit_rate": hits / len(held_out),
            "hit_rate_of_popular": baseline_hits / len(held_out),
        }
    )


def test_suggestions_are_limited_to_remaining_catalog_skills(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        job_postings=[make_posting(-4, "2023-11-01")],
        job_skills=links({-4: [1, 2, 3, 99], 5: [1, 2, 3, 4]}),
        skill_catalog=map(skill, [1, 2, 3, 4]),
    )
    rows = collect_sorted_rows(missing_skill_suggestions(spark, source_dir))
    assert [
        (job_id, held_out_skill, sorted(suggestions))
        for job_id, held_out_skill, suggestions in rows
    ] == [(-4, 3, [3, 4]), (5, None, [])]


def test_forecast_error_is_within_noise_tolerance(spark, data_dir):
    rows = collect_sorted_rows(daily_volume_forecast(spark, data_dir))
    expected = query(
        data_dir,
        """SELECT job_country, date_posted, count(job_id)
           FROM (FROM (SELECT DISTINCT job_country FROM cleaned WHERE date_posted < '2023-12-01'), load_days)
           LEFT JOIN cleaned USING (job_country, date_posted)
           WHERE date_posted BETWEEN '2023-12-01' AND '2023-12-30' GROUP BY ALL""",
    )
    assert [row[:3] for row in rows] == sorted(expected)
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    squared_error = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    assert squared_error <= sum(
        1.5 * actual + 0.015 * actual**2 for _, _, actual, _ in rows
    )


def test_forecast_ignores_outages_and_future_data(spark):
    days = [date(2023, 9, 1) + timedelta(days=n) for n in range(120)]
    volume = {day: 600 if day.weekday() >= 5 else 1000 for day in days}
    volume |= {date(2023, 11, 28): 20, date(2023, 12, 2): 90000}
    del volume[date(2023, 11, 29)]
    daily_df = spark.createDataFrame(
        [("Arcadia", day, n) for day, n in volume.items()],
        "job_country string, date_posted date, postings bigint",
    )
    friday, saturday = collect_sorted_rows(
        forecast_volume(daily_df, date(2023, 12, 1), date(2023, 12, 2))
    )
    assert (friday[2], saturday[2]) == pytest.approx((1000, 600), rel=0.01)
