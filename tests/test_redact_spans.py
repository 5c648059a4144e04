"""Span replacement in log messages, against a plain-Python restatement."""

import os
import re

import pyarrow.parquet as pq

from ledgerlens.plans.privacy import redact_spans_job

B, E = r"(?<![A-Za-z0-9_])", r"(?![A-Za-z0-9_])"
IBAN = re.compile(B + r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}" + E)
EMAIL = re.compile(B + r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}" + E)


def _expected(text):
    spans = [(m.start(), m.end(), "BANK_ACCOUNT_NUMBER") for m in IBAN.finditer(text)]
    emails = list(EMAIL.finditer(text))
    if not spans and not emails:
        return None
    spans.sort(key=lambda s: (s[0], -s[1]))
    merged = []
    for b, e, t in spans:
        if merged and b < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], e), merged[-1][2])
        else:
            merged.append((b, e, t))
    out, pos = [], 0
    for b, e, t in merged:
        out.append(text[pos:b])
        out.append(f"[REDACTED:{t}]")
        pos = e
    out.append(text[pos:])
    return "".join(out), len(merged)


def test_redact_spans_matches_python(spark, sf001):
    root = sf001
    got = {r["log_id"]: (r["message"], r["replaced"]) for r in redact_spans_job(spark, root).collect()}
    want = {}
    for r in pq.read_table(os.path.join(root, "app_logs.parquet")).to_pylist():
        e = _expected(r["message"])
        if e is not None:
            want[r["log_id"]] = e
    assert got == want
