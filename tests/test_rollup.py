"""The hourly payment summary: kept up to date hour by hour."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerlens.operators import rollup
from ledgerlens.plans import rollups
from sqlcheck import assert_same, duck

SCHEMA = "event_id long, tx_id long, ts timestamp, ingested_at timestamp, payment_type string, currency string, status string, amount decimal(18,2)"


@pytest.mark.parametrize("folder", ["odd"])
def test_after_the_last_batch_it_equals_the_summary_of_all_events(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(rollups.maintain_payment_rollup_job(spark, root), duck(root), rollups.MAINTAIN_PAYMENT_ROLLUP_SQL)


def test_a_batch_rewrites_the_hours_it_touches_and_can_be_run_again(spark):
    def event(number, payment, hour, day, status="settled", currency="EUR"):
        ts = dt.datetime(2026, 9, 1, hour, 30)
        return number, payment, ts, dt.datetime(2026, 9, day, 23), "CARD", currency, status, Decimal(10)

    first = [event(1, 1, 8, 1), event(1, 1, 8, 1), event(2, 2, 9, 1, currency=None)]
    late = [event(3, 1, 8, 3, "failed"), event(4, 3, 10, 3)]
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "hourly")
    batches = [rollup.landed(spark.createDataFrame(rows, SCHEMA)) for rows in (first, late)]
    so_far = [batches[0], batches[0].unionByName(batches[1])]

    def files() -> dict[str, set[str]]:
        return {p.name: {f.name for f in p.glob("*.parquet")} for p in Path(table).glob("hour=*")}

    rollup.apply_batch(so_far[0], ["2026090108", "2026090109"], table)
    before = files()
    rollup.apply_batch(so_far[1], ["2026090108", "2026090110"], table)
    after = files()
    assert after["hour=2026090109"] == before["hour=2026090109"] and after["hour=2026090108"] != before["hour=2026090108"]
    got = sorted((r["hour_start"].hour, r["currency"], r["events"], r["payments"], r["failed"], int(r["completed_amount"]))
                 for r in rollup.read_rollup(spark, table).collect())
    assert got == [(8, "EUR", 2, 1, 1, 10), (9, None, 1, 1, 0, 10), (10, "EUR", 1, 1, 0, 10)]
    rollup.apply_batch(so_far[1], ["2026090108", "2026090109"], table)
    assert sorted(map(tuple, rollup.read_rollup(spark, table).collect()), key=str) == sorted(
        map(tuple, rollup.with_times(rollup.summarise(so_far[1])).collect()), key=str)


def test_a_day_adds_one_row_per_hour_and_counts_a_payment_once(spark):
    def event(number, payment, day):
        return number, payment, dt.datetime(2026, 9, 1, 8, 30), dt.datetime(2026, 9, day, 23), "CARD", "EUR", "settled", Decimal(1)

    rows = [event(n, n % 50, 1) for n in range(200)] + [event(200 + n, 40 + n, 2) for n in range(20)]
    events = rollup.landed(spark.createDataFrame(rows + rows[:9], SCHEMA))
    parts = rollup.daily_parts(events)
    assert sorted((r["arrived"].day, r["events"], r["payments"], int(r["completed_amount"])) for r in parts.collect()) == [
        (1, 200, 50, 200), (2, 20, 10, 20)]
    assert [(r["events"], r["payments"]) for r in rollup.added_up(parts).collect()] == [(220, 60)]
