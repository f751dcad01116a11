"""Streaming jobs resume after a stop and end equal to their batch equivalents."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from cardlens.operators.feed import current_accounts
from cardlens.operators.ingest import ingest_accounts
from cardlens.sources.tables import read_table


def land(df, key, landing, values):
    for v in values:
        df.where(F.col(key) == F.lit(v)).drop(key).coalesce(1).write.mode("append").parquet(landing)


def alerts_in_order(rows, state=()):
    """Walk over predicted snapshots in arrival order: the alerts, by a plain loop."""
    current, alerts = {s[0]: tuple(s[1:]) for s in state}, []
    for r in sorted(rows, key=lambda r: (r.loaded_at, r.record_id)):
        order, old = (r.extracted_at, r.loaded_at, r.record_id), current.get(r.cust_id)
        if old is None or order > old[:3]:
            if r.prediction == 1 and (old is None or old[3] != 1):
                alerts.append((r.record_id, r.cust_id, r.loaded_at, r.p_default, old and old[2]))
            current[r.cust_id] = (*order, r.prediction)
    return sorted(alerts)


def test_alerts_of_a_customer_with_most_rows(spark):
    import datetime as dt
    import random
    from cardlens.streaming.alerts import new_alerts

    draw, base = random.Random(8), dt.datetime(2026, 5, 1)
    hours = lambda n: base + dt.timedelta(hours=draw.randrange(n))
    # Made up: half of the rows belong to one customer; times tie, and snapshots arrive late.
    rows = [(draw.choice([1, draw.randrange(5)]), hours(300), hours(300), i, draw.choice([0, 1, None]), 0.5) for i in range(500)]
    columns = "cust_id long, extracted_at timestamp, loaded_at timestamp, record_id long"
    arrived = spark.createDataFrame(rows, f"{columns}, prediction int, p_default double").repartition(4)
    state = [(1, hours(50), hours(2), 900, 1), (2, hours(50), hours(2), 901, 0), (8, base, base, 902, 1)]
    found = new_alerts(arrived, spark.createDataFrame(state, f"{columns}, prediction int")).collect()
    assert sorted(map(tuple, found)) == alerts_in_order(arrived.collect(), state)


def test_streamed_labels_equal_the_batch_join(spark, scratch):
    from cardlens.operators.outcomes import MODEL_FEATURES
    from cardlens.plans.feed import enrich_current_accounts
    from cardlens.plans.outcomes import latest_outcomes
    from cardlens.streaming import labels as lb

    tables = data_dir("sf0.001")
    accounts = enrich_current_accounts(spark, tables).cache()
    outcomes = read_table(spark, tables, "default_outcomes")
    for newest_first in (True, False):
        outcomes.where((F.month("recorded_at") > 6) == newest_first).write.mode("append").parquet(f"{scratch}/landing")
        stream = lb.read_outcome_stream(spark, f"{scratch}/landing", files_per_trigger=1)
        lb.start_attach_labels(stream, accounts, f"{scratch}/labels", f"{scratch}/ckpt").awaitTermination()
    found = lb.read_attached_labels(spark, f"{scratch}/labels")
    want = latest_outcomes(spark, tables).join(accounts.drop("defaulted"), "cust_id").select("cust_id", "defaulted", "recorded_at", *MODEL_FEATURES)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
