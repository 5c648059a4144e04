"""Physical plans: filters reach the scan, masks stay in the JVM, per-key
limits run before the shuffle, small sides are broadcast."""

from __future__ import annotations

import contextlib
import io

from ledgerlens.plans import banking, correlate, privacy, search_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(banking.failed_by_payment_type_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(payment_type), IsNotNull(ts), EqualTo(status,failed)" in plan
    assert "GreaterThanOrEqual(ts," in plan


def test_time_bound_applied_before_latest_state(spark, sf001):
    plan = _plan(banking.hourly_volume_job(spark, sf001))
    assert "GreaterThanOrEqual(ts," in plan
    assert "WindowGroupLimit" in plan


def test_projection_pruned(spark, sf001):
    plan = _plan(search_jobs.filter_term_job(spark, sf001))
    assert "ReadSchema: struct<event_id:bigint,tx_id:bigint,currency:string>" in plan


def test_masks_have_no_python(spark, sf001):
    plan = _plan(privacy.redact_text_job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_samples_limited_before_shuffle(spark, sf001):
    plan = _plan(banking.top_error_codes_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_watchlist_broadcast(spark, sf001):
    plan = _plan(correlate.screen_watchlist_job(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
