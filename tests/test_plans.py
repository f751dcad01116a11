"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir

from cardlens.plans import accounts, feed, outcomes, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_decodes_with_three_broadcast_joins_and_no_python(spark):
    text = plan_text(reports.default_rate_by_sex(spark, data_dir("sf0.01")))
    assert text.count("BroadcastHashJoin") >= 3
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_rate_reports_share_one_aggregation(spark):
    text = plan_text(reports.default_rate_reports(spark, data_dir("sf0.01")))
    assert "Expand" in text  # grouping sets: one scan and one shuffle for the three reports


def test_line_parsing_stays_in_the_jvm(spark):
    text = plan_text(accounts.ingest_account_lines(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_feed_scan_prunes_columns_and_pushes_filters(spark):
    text = plan_text(outcomes.outcome_corrections(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(defaulted)]" in text
    scan_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "outcome_id" not in scan_schema  # not needed, not read


def test_current_accounts_combine_map_side(spark):
    text = plan_text(feed.current_accounts(spark, data_dir("sf0.01")))
    # a partial aggregate before the shuffle and a final one after it
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2
    assert "Window" not in text


def test_hot_outcomes_join_a_broadcast_of_their_accounts(spark):
    text = plan_text(outcomes.attach_labels(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin LeftSemi" in text and "Union" in text
