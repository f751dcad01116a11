"""Every job with reference SQL gives exactly the rows of that SQL in DuckDB."""

from __future__ import annotations

import pytest
from compare import duck, mismatches
from conftest import data_dir

from cardlens.plans import accounts, feed, models, monitoring, outcomes, reports, segments
from cardlens.plans.oracle_sql import ORACLES

JOBS = {}
for module in (accounts, feed, models, monitoring, outcomes, reports, segments):
    for name in ORACLES:
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


def test_every_oracle_has_a_job():
    assert set(JOBS) == set(ORACLES)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    expected = duck(folder).execute(ORACLES[name]).fetchall()
    actual = JOBS[name](spark, folder).collect()
    assert mismatches(actual, expected) == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarantines_hold_exactly_the_invalid_ids(spark, tables):
    from cardlens.plans.oracle_sql import ENRICHED_STEPS, FEED_QUARANTINE_IDS

    folder = data_dir(tables)
    con = duck(folder)
    feed_ids = {r[0] for r in con.execute(FEED_QUARANTINE_IDS).fetchall()}
    assert {r.record_id for r in JOBS_EXTRA["feed_quarantine"](spark, folder).collect()} == feed_ids
    bad_sql = f"WITH {ENRICHED_STEPS.strip()} SELECT line_id FROM kinds WHERE base = 'kept' AND line_id NOT IN (SELECT line_id FROM good)"
    bad_ids = {r[0] for r in con.execute(bad_sql).fetchall()}
    quarantined = JOBS_EXTRA["bad_line_quarantine"](spark, folder).collect()
    assert {r.line_id for r in quarantined} == bad_ids
    assert all(r.reason for r in quarantined)


JOBS_EXTRA = {"feed_quarantine": feed.feed_quarantine, "bad_line_quarantine": accounts.bad_line_quarantine}
