"""Message templates against a comparison of all pairs of messages."""

from __future__ import annotations

import os
import random
import re

import pytest

from ledgerlens.plans.templates import log_message_templates_job, message_templates
from ledgerlens.sources.tables import read_table


def by_all_pairs(rows: list[tuple]) -> set[tuple]:
    """Rows are (log_id, service, message)."""
    split = [tuple(re.findall(r"[^ \t]+", (m or "").split("\n")[0])) for _, _, m in rows]
    kinds = sorted(set(split))
    group = {k: k for k in kinds}

    def root(k: tuple) -> tuple:
        while group[k] != k:
            k = group[k]
        return k

    for i, a in enumerate(kinds):
        for b in kinds[:i]:
            if len(a) == len(b) and 2 * sum(x == y for x, y in zip(a, b, strict=True)) > len(a):
                group[root(a)] = root(b)
    members: dict[tuple, list[int]] = {}
    for i, k in enumerate(split):
        members.setdefault(root(k), []).append(i)
    out = set()
    for at in members.values():
        places = [set(column) for column in zip(*(split[i] for i in at), strict=True)]
        out.add((min(rows[i][0] for i in at), " ".join(p.copy().pop() if len(p) == 1 else "<*>" for p in places),
                 sum(len(p) > 1 for p in places), len(at), len({rows[i][1] for i in at} - {None})))
    return out


@pytest.mark.parametrize("words", [2, 4, 9])
def test_templates_equal_all_pairs(spark, words):
    rng = random.Random(words)
    rows = [(i, rng.choice(["a", "b", None]), " ".join(rng.choice("stuvwxyz!"[:words]) + str(k // 3) for k in range(rng.randint(1, 9))))
            for i in range(150)]
    rows += [(900, "a", None), (901, "b", ""), (902, "a", " \t "), (903, "a", "\nsecond line"), (904, "a", "  user\t7  left\nnow"),
             (905, "b", "user 8 left"), (905, "b", "user 8 left"), (906, "c", "user <*> came"), (907, None, "x" * 50_000)]
    logs = spark.createDataFrame(rows, "log_id long, service string, message string")
    assert {tuple(r) for r in message_templates(logs).collect()} == by_all_pairs(rows)
    assert message_templates(logs.limit(0)).collect() == []


def test_templates_of_the_logs(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in read_table(spark, root, "app_logs").select("log_id", "service", "message").collect()]
    assert {tuple(r) for r in log_message_templates_job(spark, root).collect()} == by_all_pairs(rows)
