"""Property tests: masks against the plain-Python restatement on random
texts, chunking invariants, histogram totals and composite paging."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from masks_oracle import ORDER, mask_all
from ledgerlens.operators.redaction import redact_columns, split_chunks

# Pieces of made-up text: card-like digit groups (valid and invalid Luhn),
# IBAN-, SSN-, e-mail- and phone-like shapes, separators and non-ASCII.
PIECES = ["4111", "1111", "4111111111111111", "1234-5678-9012-3456", "4012 8888 8888 1881", "5", "0",
          "NL91ABNA0417164300", "DE89370400440532013000", "de89", "123-45-6789", "12-345-6789",
          "a.b@c.de", "x_y%z@mail.example.org", "@", "+31 6 1234 5678", "+15551234567", "+1 (743) 555-3824",
          "+", "-", ".", " ", "\t", "\n", "_", "é", "ß", "Ω", "x", "AB", "Z9", "(", ")", ",", "::"]


def _random_text(rng: random.Random) -> str:
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))


def test_masks_match_python_on_random_texts(spark):
    rng = random.Random(7)
    texts = [_random_text(rng) for _ in range(3000)] + [None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["id"]: r for r in redact_columns(df, ["text"]).collect()}
    for i, t in enumerate(texts):
        want, counts = mask_all(t)
        g = got[i]
        assert g["text"] == want, (t, g["text"], want)
        assert g["redaction_count"] == sum(counts.values())
        assert g["redacted_types"] == sorted(k for k in ORDER if counts[k])


def test_clean_text_is_untouched(spark):
    rng = random.Random(11)
    alphabet = "abcdefghij XYZ éü,;:!?()\n\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    out = redact_columns(df, ["text"]).collect()
    assert all(r["text"] == texts[r["id"]] and r["redaction_count"] == 0 for r in out)
    assert redact_columns(df, ["text"]).schema["text"] == df.schema["text"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab\né😀 ")), max_size=40), max_size=30),
       st.integers(min_value=4, max_value=60))
def test_chunks_rebuild_and_fit(lines, limit):
    text = "".join(lines)
    chunks = split_chunks(text, limit)
    assert "".join(c[2] for c in chunks) == text
    assert [c[0] for c in chunks] == list(range(len(chunks)))
    pos = 0
    for _, start, piece in chunks:
        assert start == pos and piece
        assert len(piece.encode()) <= limit
        pos += len(piece)
    # Every chunk but the last ends at a newline unless a line had to be cut.
    for i, (_, start, piece) in enumerate(chunks[:-1]):
        if not piece.endswith("\n"):
            rest = text[start:]
            nl = rest.find("\n")
            first_line = rest if nl < 0 else rest[:nl + 1]
            assert len(first_line.encode()) > limit


def test_histogram_adds_up(spark, odd):
    import os
    from pyspark.sql import functions as F
    from ledgerlens.functions.time import MICROS
    from ledgerlens.operators.aggs import agg_date_histogram, agg_date_histogram_filled
    logs = spark.read.parquet(os.path.join(odd, "app_logs.parquet"))
    h = agg_date_histogram(logs, "ts", MICROS["h"])
    f = agg_date_histogram_filled(logs, "ts", MICROS["h"])
    total = logs.count()
    assert h.agg(F.sum("doc_count")).first()[0] == total
    assert f.agg(F.sum("doc_count")).first()[0] == total


def test_composite_pages_equal_group_by(spark, odd):
    import os
    from ledgerlens.operators.aggs import agg_composite
    ev = spark.read.parquet(os.path.join(odd, "payment_events.parquet")).select(
        "payment_type", "currency", "status")
    keys = ["payment_type", "currency", "status"]
    want = sorted(tuple(r) for r in ev.dropna().groupBy(*keys).count().collect())
    got, after = [], None
    while True:
        page = [tuple(r) for r in agg_composite(ev, keys, 7, after).collect()]
        got += page
        if len(page) < 7:
            break
        after = page[-1][:3]
    assert got == want
