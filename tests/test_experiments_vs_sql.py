"""Experiment read-outs equal their reference SQL on the sf0.01 tables."""

import pytest

from eventmetrics.jobs import experiments as jobs
from eventmetrics.operators import experiments as ex
from tests.compare import assert_same, duck

CASES = [
    (jobs.variant_totals, ex.VARIANT_TOTALS_SQL),
    (jobs.uplift_ci, ex.UPLIFT_CI_SQL),
    (jobs.windowed_readout, ex.WINDOWED_READOUT_SQL),
    (jobs.aov_by_variant, ex.AOV_BY_VARIANT_SQL),
    (jobs.aov_guardrail, ex.AOV_GUARDRAIL_SQL),
    (jobs.daily_rate_pivot, ex.DAILY_RATE_PIVOT_SQL),
    (jobs.assign_variants, ex.ASSIGN_VARIANTS_SQL),
    (jobs.exposure_outside_window, ex.EXPOSURE_OUTSIDE_WINDOW_SQL),
    (jobs.users_in_both_arms, ex.USERS_IN_BOTH_ARMS_SQL),
    (jobs.experiment_exposure_daily, ex.EXPERIMENT_EXPOSURE_DAILY_SQL),
    (jobs.arpu_by_variant, ex.ARPU_BY_VARIANT_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_other_readouts_run(spark, sf001):
    for job in (jobs.ship_decision, jobs.cumulative_readout_by_day, jobs.experiment_decisions_all,
                jobs.sample_ratio_check):
        rows = job(spark, sf001).collect()
        assert rows
