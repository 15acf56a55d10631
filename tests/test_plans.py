"""Warehouse build, incremental refresh equal to a full rebuild, merges and the daily run."""


from eventmetrics.jobs import loading, plans
from eventmetrics.operators import kpis, staging
from eventmetrics.plans import warehouse
from eventmetrics.runtime import new_run_dir
from eventmetrics.sources import load
from eventmetrics.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    run_dir = new_run_dir(spark, "test-incremental")
    store = loading.fresh_store(spark, sf001, run_dir)
    before = store.read()
    _, built = warehouse.warehouse_build(store, f"{run_dir}/wh", "0000")
    new = load.append_new_events(read_table(spark, sf001, "landing_events"), store)
    after_stg = staging.stage_events(store.read())
    full = {"activation_daily": kpis.activation_daily(after_stg),
            "conversion_daily": kpis.conversion_daily(after_stg),
            "retention_cohort": kpis.retention_cohort(after_stg)}
    refreshed = warehouse.refresh_marts({name: built[name] for name in warehouse.MARTS}, before, new)
    for name in warehouse.MARTS:
        assert _rows(refreshed[name].select(*full[name].columns)) == _rows(full[name]), name
    # The per-mart entry point gives the same rows.
    single = warehouse.refresh_mart(built["retention_cohort"], before, new, "retention_cohort")
    assert _rows(single) == _rows(refreshed["retention_cohort"])


def test_restatement_audit_lists_changed_days(spark, sf001):
    rows = plans.restatement_audit(spark, sf001).collect()
    assert rows
    for r in rows:
        assert (r.before_starters, r.before_converters) != (r.after_starters, r.after_converters)


def test_user_dimension_merge_equals_rebuild(spark, sf001):
    run_dir = new_run_dir(spark, "test-merge")
    store = loading.fresh_store(spark, sf001, run_dir)
    before = store.read()
    users = staging.user_dimension(staging.stage_events(before))
    new = load.append_new_events(read_table(spark, sf001, "landing_events"), store)
    merged = warehouse.merge_user_dimension(users, new)
    full = staging.user_dimension(staging.stage_events(store.read()))
    assert _rows(merged.select(*full.columns)) == _rows(full)


def test_warehouse_build_counts(spark, sf001):
    counts = {r.table_name: r.row_count for r in plans.warehouse_build(spark, sf001).collect()}
    assert counts["stage_events"] == read_table(spark, sf001, "event_store").count()
    assert set(counts) == set(warehouse.VIEWS + warehouse.FACTS + warehouse.MARTS)


def test_daily_run_aborts_on_invalid_batch(spark, sf001):
    r = plans.daily_run(spark, sf001).first()
    assert r.rows_rejected > 0 and r.rows_inserted == 0
    assert (r.build_ok, r.quality_failures, r.alerts, r.verdict, r.status) == (False, None, None, None, "FAILED")


def test_monitoring_run_writes_alert_rows(spark, sf001):
    rows = plans.monitoring_run(spark, sf001).collect()
    assert len({r.alert_id for r in rows}) == len(rows)
    for r in rows:
        assert r.details.startswith("{")


def test_refresh_ignores_malformed_properties_it_does_not_read(spark):
    import datetime as dt

    from eventmetrics.schemas import RAW_EVENT_SCHEMA
    from eventmetrics.sources.tables import EventStore

    run_dir = new_run_dir(spark, "test-refresh-malformed")
    t0 = dt.datetime(2025, 4, 20, 9, tzinfo=dt.timezone.utc)
    # Made-up events: a stored checkout, then an appended purchase whose revenue is text with a comma.
    before = spark.createDataFrame([("00000000-0000-4000-8000-000000000001", t0, "u1", "s", "checkout_started",
                                     "{}", "exp", "control")], RAW_EVENT_SCHEMA)
    before.write.parquet(f"{run_dir}/base")
    store = EventStore(spark, [f"{run_dir}/base"], f"{run_dir}/batches")
    new = store.append(spark.createDataFrame(
        [("00000000-0000-4000-8000-000000000002", t0 + dt.timedelta(hours=1), "u1", "s", "purchase_completed",
          '{"order_id":"o1","revenue":"12,50"}', "exp", "control")], RAW_EVENT_SCHEMA))
    base = store.read(exclude=tuple(p.rstrip("/").rsplit("/", 1)[-1] for p in store.batch_paths()))
    mart = kpis.conversion_daily(staging.stage_events(base))
    refreshed = warehouse.refresh_marts({"conversion_daily": mart}, base, new)["conversion_daily"]
    assert [(r.users_started_checkout, r.users_purchased_24h) for r in refreshed.collect()] == [(1, 1)]
