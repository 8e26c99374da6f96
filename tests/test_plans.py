"""Physical plans: batch reports run without Python, filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from lakeshore.plans import answers, audit, billing, census, downloads, objects, players, trades

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [billing.run_billing_lines, billing.run_billing_by_month_net, billing.run_billing_by_label,
            downloads.run_downloads_count_by_time, downloads.run_downloads_first_rows, downloads.run_downloads_by_os,
            audit.run_audit_lines_rejected, trades.run_trade_lines_rejected, players.run_player_lines_rejected,
            census.run_census_key_violations, objects.run_object_inventory, objects.run_lifecycle_plan,
            answers.run_answers_by_question_owner, answers.run_answers_owner_summary]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("run", JVM_ONLY, ids=[r.__name__ for r in JVM_ONLY])
def test_reports_stay_in_the_jvm(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_nested_columns_reach_the_scan(spark, sf001):
    plan = _plan(downloads.run_downloads_by_os(spark, sf001))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "EqualTo(details.system.name,Windows)" in pushed and "IsNotNull(details.rustc_version)" in pushed
    assert "ReadSchema: struct<details:struct<system:struct<name:string>,rustc_version:string>>" in plan
    net = _plan(billing.run_billing_by_month_net(spark, sf001))
    assert "credits:array<struct<amount:double>>" in net
