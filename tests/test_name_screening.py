"""Screening of typed names against every pair of names."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.names import fold_name
from ledgerlens.operators.similar_strings import similar_strings
from ledgerlens.plans.screening import screen_beneficiary_names_job


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_similar_strings_equal_all_pairs(spark, edits):
    rng = random.Random(edits)
    left, right = ([None, ""] + ["".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(150)] for _ in (0, 1))
    got = similar_strings(spark.createDataFrame([(x,) for x in left], "a string"), "a",
                          spark.createDataFrame([(x,) for x in right], "b string"), "b", edits).collect()
    want = {(a, b, d) for a in set(left) - {None} for b in set(right) - {None} if (d := distance(a, b)) <= edits}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_folded_names():
    # Made-up names.
    assert fold_name(" VOß,  Bjørn \n Łu ") == "bjorn lu voss" and fold_name("Zoë,") == "zoe"
    assert fold_name(None) is None and fold_name(" , ") is None and fold_name("A, B, C") == "b, c a"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_screening_equals_all_pairs_of_names(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    messages, entries = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("payment_messages", "watchlist"))
    listed, names = entries.collect(), {m["beneficiary_name"] for m in messages.select("beneficiary_name").distinct().collect()}
    typed = spark.createDataFrame([(n, fold_name(n)) for n in names], "beneficiary_name string, typed string")
    folded = spark.createDataFrame([(e["entry_id"], fold_name(e["name"])) for e in listed], "entry_id long, listed string")
    near = typed.crossJoin(folded).withColumn("edits", F.levenshtein("typed", "listed")).filter("edits <= 2")
    active = "listed_at <= sent_at AND (delisted_at IS NULL OR sent_at < delisted_at)"
    want = {tuple(r) for r in messages.join(near, "beneficiary_name").join(entries, "entry_id").filter(active)
            .select("message_id", "entry_id", "tx_id", "list_name", "edits").collect()}
    got = [tuple(r) for r in screen_beneficiary_names_job(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want
