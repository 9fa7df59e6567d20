"""Physical plans of the main jobs stay JVM-side and never pair rows blindly."""

from __future__ import annotations

import contextlib
import io

import pytest

from dimloom.plans import facts, history, kpis, quality_jobs, reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = {
    "fact_usage": facts.run_fact_usage,
    "fact_billing": facts.run_fact_billing,
    "usage_revenue_by_region_service": reports.run_usage_revenue_by_region_service,
    "kpi_arpu": kpis.run_kpi_arpu,
    "quality_report": quality_jobs.run_quality_report,
    "overlapping_assignments": history.run_overlapping_assignments,
    "unmatched_invoices": reports.run_unmatched_invoices,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_or_python_evaluation(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_usage_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(reports.run_hourly_network_load(spark, sf_small))
    cdr_scans = [ln for ln in plan.splitlines() if "ReadSchema" in ln and "usage_start" in ln]
    assert cdr_scans and all("usage_end" not in ln and "received_at" not in ln for ln in cdr_scans)
