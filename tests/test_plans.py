"""Physical plan checks: filters reach the scans, lookups are broadcast, no pairwise or Python steps."""

import contextlib
import io

import pytest

from fleetsnap.plans import documents, history, reports
from fleetsnap.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def assert_distributed(text: str) -> None:
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_combine_prunes_dates_and_broadcasts_the_lookup(spark, data_root):
    folder = f"{data_root}/sf0.001"
    a, c, l, i, lk = documents.load_lease_inputs(spark, folder, [documents.COMBINE_DATE])
    text = plan(documents.combine_documents(a, c, l, i, lk, documents.COMBINE_RUN_TS))
    assert text.count("EqualTo(CALC_DT,2025-04-30)") >= 4
    assert "BroadcastHashJoin Inner" in text
    assert_distributed(text)


def test_combine_groups_rows_before_they_are_documents(spark, data_root):
    inputs = documents.load_lease_inputs(spark, f"{data_root}/sf0.001", [documents.COMBINE_DATE])
    keys = [l for l in plan(documents.combine_documents(*inputs, documents.COMBINE_RUN_TS)).splitlines() if l.startswith("Keys")]
    assert keys and not any("ASSET_JSON" in l for l in keys)


@pytest.mark.parametrize("job", [documents.effective_lender, documents.mixed_key_invoices, history.vehicle_not_in,
                                 reports.lender_portfolio, reports.snapshot_changes, reports.status_intervals,
                                 reports.lender_windows],
                         ids=lambda f: f.__name__)
def test_jobs_have_no_pairwise_or_python_steps(spark, data_root, job):
    assert_distributed(plan(job(spark, f"{data_root}/sf0.001")))


def test_scans_read_only_needed_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    text = plan(reports.client_open_ar(spark, folder))
    read = [l for l in text.splitlines() if l.startswith("ReadSchema")]
    assert read and all("INVOICETOTAL" not in l and "JDE_FLAG" not in l for l in read)
    assert "INVOICETOTAL" in read_table(spark, folder, "open_invoices").columns
