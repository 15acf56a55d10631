"""Physical plans keep the properties large runs rely on: pushed time cuts, pruned columns, no Python."""

from eventmetrics.jobs import investigate, monitoring, warehouse


def _formatted(df):
    jvm = df.sparkSession.sparkContext._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_recent_window_cut_reaches_the_scan(spark, sf001):
    plan = _formatted(investigate.hourly_event_mix(spark, sf001))
    assert "GreaterThanOrEqual(event_ts,2025-04-15 00:00:00.0)" in plan
    assert "ReadSchema: struct<event_ts:timestamp,event_name:string>" in plan


def test_window_jobs_cut_checkouts_at_the_scan(spark, sf001):
    plan = _formatted(monitoring.conversion_zscore(spark, sf001))
    assert "GreaterThanOrEqual(event_ts," in plan


def test_marts_read_only_envelope_columns_and_stay_in_the_jvm(spark, sf001):
    for job in (warehouse.conversion_daily, warehouse.activation_daily, warehouse.funnel_daily):
        plan = _formatted(job(spark, sf001))
        assert "properties" not in plan.split("ReadSchema:")[1].split("\n")[0]
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
