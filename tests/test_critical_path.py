"""Critical paths against a search from the roots down."""

from __future__ import annotations

import random
from collections import defaultdict

from ledgerlens.plans.critical_path import critical_spans, request_critical_path


def brute(spans: list[tuple]) -> set[tuple[int, int]]:
    children, known = defaultdict(list), {(t, s) for t, s, _, _ in spans}
    took = {(t, s): ms if ms > 0 else 0 for t, s, _, ms in spans}
    for trace, span, parent, _ in spans:
        children[trace, parent if (trace, parent) in known else None].append(span)
    out = set()
    for trace in {t for t, *_ in spans}:
        best, todo = None, [(0.0, (root,)) for root in children[trace, None]]
        while todo:
            length, path = todo.pop()
            length += took[trace, path[-1]]
            todo += [(length, (*path, child)) for child in children[trace, path[-1]]]
            if not children[trace, path[-1]]:
                best = min(best or (0, (1 << 60,)), (-length, path))
        out |= {(trace, span) for span in (best[1] if best else ())}
    return out


def test_critical_paths_of_deep_wide_and_broken_traces(spark):
    rng, spans, number = random.Random(5), [], 0
    for trace in range(60):
        ids = list(range(number, number + rng.randint(1, 25)))
        number += len(ids)
        rng.shuffle(ids)
        for k, span in enumerate(ids):
            parent = rng.choice([None, 10**9, *ids[:k], *ids[:k]]) if k else None
            spans.append((trace, span, parent, rng.choice([float("nan"), -1.0, 0.5, 1.0, 2.0, 2.0])))
    spans += [(100, number + k, number + k - 1 if k else None, 1.0) for k in range(300)]  # one long chain
    number += 300
    spans += [(101, number, number + 1, 1.0), (101, number + 1, number, 1.0), (101, number + 2, number, 1.0)]  # a loop
    table = spark.createDataFrame([(*s, f"s{s[1] % 3}", "op") for s in spans],
                                  "trace_id long, span_id long, parent_span_id long, duration_ms double, service string, operation string")
    want = brute(spans)
    assert {tuple(r) for r in critical_spans(table).collect()} == want
    rows = request_critical_path(table).collect()
    assert abs(sum(r["share_pct"] for r in rows) - 100) < 1e-6 and [r["rank"] for r in rows] == [1, 2, 3]
    assert {r["service"]: r["traces"] for r in rows} == {f"s{m}": len({t for t, s in want if s % 3 == m}) for m in range(3)}
