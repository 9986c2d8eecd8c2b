"""Every job with a SQL statement agrees with DuckDB on the same tables."""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same, duckdb_frame

MODULES = [
    "specmart.plans.market",
    "specmart.plans.feed",
    "specmart.plans.explore",
    "specmart.plans.distributions",
    "specmart.plans.models",
    "specmart.plans.assistant",
    "specmart.plans.exports",
    "specmart.plans.quality",
    "specmart.plans.captures",
    "specmart.plans.charts",
    "specmart.streaming.feed",
]


def stated_jobs():
    jobs = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    jobs.append(pytest.param(name, job, id=job))
    return jobs


@pytest.mark.parametrize("module,job", stated_jobs())
def test_job_matches_sql_on_small_tables(spark, small_dir, module, job):
    mod = importlib.import_module(module)
    got = getattr(mod, job)(spark, small_dir).toPandas()
    want = duckdb_frame(small_dir, getattr(mod, job.upper() + "_SQL"))
    assert_same(got, want, rel=1e-9, abs_tol=1e-9)


ODD_JOBS = [
    ("specmart.plans.feed", "prepare_vehicles"),
    ("specmart.plans.feed", "numeric_parse_failures"),
    ("specmart.plans.market", "brand_stats"),
    ("specmart.plans.market", "brand_profile"),
    ("specmart.plans.distributions", "box_stats_hazen"),
    ("specmart.plans.distributions", "histogram_panel"),
    ("specmart.plans.explore", "explorer_requests_batch"),
    ("specmart.plans.explore", "explorer_dead_ends"),
    ("specmart.plans.assistant", "question_intents"),
    ("specmart.plans.assistant", "question_answer_vehicles"),
    ("specmart.plans.captures", "recapture_changes"),
    ("specmart.plans.captures", "market_trend_monthly"),
    ("specmart.plans.exports", "catalogue_upsert_latest"),
    ("specmart.plans.models", "model_alternatives"),
]


@pytest.mark.parametrize("module,job", ODD_JOBS, ids=[j for _, j in ODD_JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, module, job):
    mod = importlib.import_module(module)
    got = getattr(mod, job)(spark, odd_dir).toPandas()
    want = duckdb_frame(odd_dir, getattr(mod, job.upper() + "_SQL"))
    assert_same(got, want, rel=1e-9, abs_tol=1e-9)
