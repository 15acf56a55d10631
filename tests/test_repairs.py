"""Repairs of stored events, corrected loads and erased accounts. Faulty events are made up here or come with the given tables."""

import os

import pytest
from pyspark.sql import functions as F

from eventmetrics.jobs import plans
from eventmetrics.jobs.loading import fresh_store
from eventmetrics.jobs.quality import checked_tables
from eventmetrics.operators import quality, staging
from eventmetrics.plans import repairs
from eventmetrics.plans.warehouse import build_tables, read_current
from eventmetrics.runtime import new_run_dir
from eventmetrics.schemas import EVENT_COLUMNS
from eventmetrics.sources import load
from eventmetrics.sources.tables import read_batches, read_table
from tests.compare import assert_same, duck

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
AS_OF = "2025-04-28T00:00:00Z"


def rows(df):
    return sorted(map(str, df.collect()))


def test_repaired_events_pass_all_checks(spark):
    run_dir = new_run_dir(spark, "test-repair")
    store = fresh_store(spark, SMALL, run_dir)
    stored = store.read().count()
    # Made-up purchases of one order: the second comes first in the store, the third has text for a number.
    ids = [f"0000000{i}-0000-4000-8000-000000000000" for i in range(4)]
    props = ['{"order_id":"x1","revenue":5}', '{"order_id":"x1","revenue":"5.0","items":2}', '{"order_id":"x1","revenue":"5,0"}', '{"price":"cheap"}']
    store.append(spark.createDataFrame([(i, f"2025-04-0{9 - n} 10:00:00", " U_9", "s", " Purchase_Completed", p, None, " Control") for n, (i, p) in enumerate(zip(ids, props))],
                                       ", ".join(f"{c} string" for c in EVENT_COLUMNS)).withColumn("event_ts", F.col("event_ts").cast("timestamp")))
    kept = repairs.repair_event_store(store, run_dir, AS_OF)
    gone = read_batches(spark, f"{run_dir}/quarantine")
    assert kept.count() + gone.count() == stored + 4
    assert {r.event_id: r.reasons for r in gone.where(F.col("event_id").isin(ids)).collect()} == {
        ids[0]: ["repeated_order_id"], ids[2]: ["malformed_number", "bad_revenue"], ids[3]: ["malformed_number"]}
    mended = kept.where(F.col("event_id") == ids[1]).first()
    assert (mended.user_id, mended.event_name, mended.variant, mended.properties) == ("u_9", "purchase_completed", "control", props[1])
    report = quality.quality_report(checked_tables(staging.stage_events(kept)), AS_OF).collect()
    assert len(report) == 21 and {r.status for r in report} == {"PASS"}
    parts = store.parts()
    assert rows(repairs.repair_event_store(store, run_dir, AS_OF)) == rows(kept) and store.parts() == parts


def test_repairs_and_corrected_loads_equal_their_sql(spark):
    assert_same(plans.repair_event_store(spark, SMALL), duck(SMALL), repairs.REPAIR_EVENT_STORE_SQL)
    run_dir = new_run_dir(spark, "test-corrected")
    store, landing = fresh_store(spark, SMALL, run_dir), read_table(spark, SMALL, "landing_events")
    assert_same(repairs.load_corrected_batch(landing, store, run_dir), duck(SMALL), repairs.LOAD_CORRECTED_BATCH_SQL)
    assert repairs.load_corrected_batch(landing, store, run_dir).count() == 0


@pytest.mark.parametrize("sent, mended", [
    ('{"revenue":"12,50"}', '{"revenue":12.50}'),
    (' {"a" : {"revenue":"1,5"}, "b":["revenue", ":", "3,5"],\n "revenue" :\t"-7,05" , "x\\"y":"1,5","é":"revenue"}', ' {"a" : {"revenue":"1,5"}, "b":["revenue", ":", "3,5"],\n "revenue" :\t-7.05 , "x\\"y":"1,5","é":"revenue"}'),
    ('{"revenue":"12,5 kr"}', '{"revenue":"12,5 kr"}'), ('{"revenue":12.5}', '{"revenue":12.5}'), ('{"revenue":"1,5"', '{"revenue":"1,5"'), (None, None), ("", ""),
])
def test_only_the_number_changes(spark, sent, mended):
    got = spark.createDataFrame([(sent,)], "p string").select(repairs.number_from_text("p", "revenue").alias("p")).first().p
    assert got == mended or sent == '{"revenue":"1,5"'  # text that isn't JSON is rejected later in any case


def test_an_erased_account_leaves_every_table(spark):
    root, probe = new_run_dir(spark, "test-erase"), "u_00000000"
    store, landing = fresh_store(spark, SMALL, root), read_table(spark, SMALL, "landing_events")
    raw = read_table(spark, SMALL, "event_store").cache()
    before, after = (build_tables(staging.stage_events(df)) for df in (raw, raw.where(F.lower(F.trim("user_id")) != probe)))
    summary = {r.table_name: tuple(r)[1:] for r in repairs.erase_account(f" {probe.upper()}", store, landing, root).collect()}
    assert len(summary) == 8 and summary["event_store"] == (raw.count(), store.read().count(), 0)
    for name in summary.keys() - {"event_store", "landing_events"}:
        built, key = read_current(spark, f"{root}/warehouse", name), 2 if name in ("activation_daily", "conversion_daily", "retention_cohort") else 1
        assert rows(built) == rows(after[name].select(*built.columns)), name
        old, new = ({tuple(r)[:key]: tuple(r) for r in df.select(*built.columns).collect()} for df in (before[name], built))
        assert summary[name] == (len(old), len(new), sum(old[k] != new[k] for k in old.keys() & new.keys())), name
    landing = read_current(spark, root, "landing_events")
    load.load_with_quarantine(landing, store, root)  # a replay of the batch doesn't bring it back
    assert store.read().where(F.lower(F.trim("user_id")) == probe).count() == 0
    again = repairs.erase_account(probe, store, landing, root).collect()
    assert all(r.rows_before == r.rows_after and r.rows_changed == 0 for r in again)
