"""Monitors, cumulative and per-experiment decisions, investigations and landing checks vs reference SQL."""

import pytest

from eventmetrics.jobs import experiments as ejobs
from eventmetrics.jobs import investigate as ijobs
from eventmetrics.jobs import loading as ljobs
from eventmetrics.jobs import monitoring as mjobs
from eventmetrics.jobs import quality as qjobs
from eventmetrics.operators import experiments as ex
from eventmetrics.operators import investigate as inv
from eventmetrics.operators import monitors as mon
from eventmetrics.operators import quality as q
from eventmetrics.jobs import plans as pjobs
from eventmetrics.plans import warehouse as wh
from eventmetrics.sources import export, landing, load
from tests.compare import assert_same, duck

CASES = [
    (mjobs.conversion_zscore, mon.CONVERSION_ZSCORE_SQL),
    (mjobs.monitor_alerts, mon.MONITOR_ALERTS_SQL),
    (ejobs.cumulative_readout_by_day, ex.CUMULATIVE_READOUT_BY_DAY_SQL),
    (ejobs.experiment_decisions_all, ex.EXPERIMENT_DECISIONS_ALL_SQL),
    (ijobs.day_over_day, inv.DAY_OVER_DAY_SQL),
    (ijobs.first_missing_hour_by_event, inv.FIRST_MISSING_HOUR_BY_EVENT_SQL),
    (ijobs.segment_deltas, inv.SEGMENT_DELTAS_SQL),
    (ljobs.validate_landing_batch, landing.VALIDATE_LANDING_BATCH_SQL),
    (ljobs.late_arrival_profile, landing.LATE_ARRIVAL_PROFILE_SQL),
    (qjobs.quality_report, q.QUALITY_REPORT_SQL),
    (qjobs.property_key_profile, q.PROPERTY_KEY_PROFILE_SQL),
    (ljobs.landing_resend_conflicts, landing.LANDING_RESEND_CONFLICTS_SQL),
    (ljobs.append_new_events, load.APPEND_NEW_EVENTS_SQL),
    (ljobs.daily_event_load, load.DAILY_EVENT_LOAD_SQL),
    (ljobs.load_with_quarantine, load.LOAD_WITH_QUARANTINE_SQL),
    (pjobs.incremental_mart_refresh, wh.INCREMENTAL_MART_REFRESH_SQL),
    (pjobs.restatement_audit, wh.RESTATEMENT_AUDIT_SQL),
    (pjobs.user_dimension_merge, wh.USER_DIMENSION_MERGE_SQL),
    (ejobs.ship_decision, ex.SHIP_DECISION_SQL),
    (pjobs.warehouse_build, wh.WAREHOUSE_BUILD_SQL),
    (ljobs.export_events_csv, export.EXPORT_EVENTS_CSV_SQL),
    (qjobs.tracking_violations, q.TRACKING_VIOLATIONS_SQL),
    (qjobs.landing_tracking_violations, q.LANDING_TRACKING_VIOLATIONS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)
