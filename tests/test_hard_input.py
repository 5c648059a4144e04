"""Input that is large, stored in several files or awkward.  All names and
numbers are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators.aggs import agg_nested, agg_percentiles
from ledgerlens.operators.redaction import (NAME_GATE, combine_detectors, default_detector, dictionary_detector,
                                            redact_columns, redact_entities, redact_json)
from ledgerlens.operators.search import ordered_steps, with_position
from ledgerlens.sources.layout import scan_date_partitions_job
from ledgerlens.streaming import jobs


def test_positions_with_a_wide_column_outside_the_sort_key(spark):
    rows = spark.range(2_000_000).select(
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("key"), "id", F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    found = with_position(rows, [F.col("key").asc(), F.col("id").asc()]).agg(
        F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (2_000_000, 1, 2_000_000)
    steps = ordered_steps(rows.filter("id < 200000"), "key", [F.col("id").asc()])
    worst = steps.groupBy("key").agg((F.max("step") - F.count_distinct("step")).alias("d")).agg(F.max("d"), F.min("d")).first()
    assert tuple(worst) == (0, 0)


def test_null_child_counts_in_the_parent_bucket(spark):
    data = [("card", "eur", "ok"), ("card", None, "ok"), ("card", "eur", None), (None, "eur", "ok")]
    rows = spark.createDataFrame(data, "a string, b string, c string")
    got = [tuple(r) for r in agg_nested(rows, [("a", 5), ("b", 5), ("c", 5)], ["n_a", "n_b", "n_c"])
           .select("a", "b", "c", "n_a", "n_b", "n_c").collect()]
    assert got == [("card", "eur", "ok", Counter(r[0] for r in data)["card"], 2, 1)]


def test_later_masks_leave_replaced_text_alone(spark):
    rows = spark.createDataFrame([("4111111111111111@bank.com",)], "memo string")
    got = redact_columns(rows, ["memo"]).first()
    assert got["memo"] == "************1111@bank.com" and got["redaction_count"] == 1


def test_long_json_string_is_masked(spark):
    text = json.dumps({"note": "x" * 1_000_000 + " kim.berg@post.example", "n": 1})
    got = redact_json(spark.createDataFrame([(text,)], "body string"), "body").first()
    assert got["redaction_count"] == 1 and "kim.berg" not in got["body"]


def test_names_of_any_length_and_case_and_entities_across_a_cut(spark):
    names = spark.createDataFrame([("Ada Quill",), ("Anne-Lise O'Hara Voss",), ("Zorba",)], "phrase string")
    cut = "a" * 3_690 + " " + "10.20.30.40 " + "b" * 3_000
    texts = ["paid by ada quill", "for anne-lise o'hara voss today", "zorba owes", cut]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    detector = combine_detectors(default_detector, dictionary_detector(names))
    got = {r["id"]: r for r in redact_entities(rows, "id", "text", detector, gate=NAME_GATE).collect()}
    assert [got[i]["entity_count"] for i in range(4)] == [1, 1, 1, 1]
    assert "quill" not in got[0]["text"] and "voss" not in got[1]["text"] and "10.20" not in got[3]["text"]


def test_jobs_follow_a_table_of_several_files(spark, sf0001):
    events = spark.read.parquet(os.path.join(sf0001, "payment_events.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(root, "payment_events.parquet")
    part = F.pmod(F.xxhash64("tx_id"), F.lit(4))
    events.filter(part < 2).repartition(4).write.parquet(table)
    half = jobs.upsert_payment_state_job(spark, root).count()
    assert half == events.filter(part < 2).select("tx_id").distinct().count()
    days = scan_date_partitions_job(spark, root).agg(F.sum("rows")).first()[0]
    events.filter(part >= 2).write.mode("append").parquet(table)
    # The stopped job goes on from its checkpoint; the layout follows the table.
    assert jobs.upsert_payment_state_job(spark, root).count() == events.select("tx_id").distinct().count()
    week = events.filter((F.to_date("ts") >= F.lit(dt.date(2026, 11, 24))) & (F.to_date("ts") <= F.lit(dt.date(2026, 11, 30))))
    after = scan_date_partitions_job(spark, root).agg(F.sum("rows")).first()[0]
    assert days < after == week.count()
    assert jobs.stream_redact_payments_job(spark, root).count() == events.count()


def test_percentiles_by_one_method_at_any_size(spark):
    small, large = [-4.0, -4.0, 0.5, 7.0, 1e6], [float(i % 1_009) - 3 for i in range(120_000)]
    rows = spark.createDataFrame([("small", v) for v in small] + [(None, v) for v in large] + [("none", None)], "k string, v double")
    got = {r["k"]: tuple(r)[1:] for r in agg_percentiles(
        rows, ["k"], "v", {"low": 0.1, "mid": 0.5, "high": 0.99}, {"n": F.count("v")}).collect()}
    want = {k: (len(v), *np.quantile(v, [0.1, 0.5, 0.99])) for k, v in (("small", small), (None, large))}
    assert got.pop("none") == (0, None, None, None)
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k]) for k in want)
