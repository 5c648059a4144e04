"""Pattern masks, nested masking, chunking and span replacement."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from masks_oracle import ORDER, mask_all, mask_one
from ledgerlens.operators.redaction import (pattern_spans, redact_columns, redact_json,
                                            redact_nested, redact_spans, split_chunks)
from ledgerlens.plans import privacy

# Inputs and expected outputs of single masks, including numbers that fail
# Luhn and forms a mask must leave alone.  All values are made up.
CASES = [
    ("4111-1111-1111-1111", "****-****-****-1111", 1),
    ("4111 1111 1111 1111", "**** **** **** 1111", 1),
    ("1234-5678-9012-3456", "1234-5678-9012-3456", 0),
    ("123-45-6789", "***-**-****", 1),
    ("john.doe@bank.com", "j***@bank.com", 1),
    ("NL91ABNA0417164300", "NL91****4300", 1),
    ("ACTIVE", "ACTIVE", 0),
    ("+31 6 1234 5678", "+31***78", 1),
    ("4111111111111111", "************1111", 1),
    ("4111 1111-1111 1111", "****-****-****-1111", 1),
    ("NL91ABNA041716", "NL91ABNA041716", 0),
    ("+15551234567", "+15***67", 1),
    ("+1 555-123-4567", "+1 555-123-4567", 0),
    ("+1 (743) 555-3824", "+1 (743) 555-3824", 0),
    ("", "", 0),
    ("x4111111111111111", "x4111111111111111", 0),
    ("pay 4111\t1111\t1111\t1111 now", "pay **** **** **** 1111 now", 1),
    ("Überweisung an jane@example.org, IBAN DE89370400440532013000.",
     "Überweisung an j***@example.org, IBAN DE89****3000.", 2),
]


def _one(spark, text):
    df = spark.createDataFrame([(1, text)], "id long, text string")
    return redact_columns(df, ["text"]).collect()[0]


@pytest.mark.parametrize("text,expected,count", CASES)
def test_mask_cases(spark, text, expected, count):
    row = _one(spark, text)
    assert row["text"] == expected
    assert row["redaction_count"] == count


def test_null_text_stays_null(spark):
    row = _one(spark, None)
    assert row["text"] is None and row["redaction_count"] == 0 and row["redacted_types"] == []


def test_nested_struct_array_and_scalars(spark):
    # Made-up contact data.
    df = spark.createDataFrame(
        [(1, (("jane@example.com", "987-65-4321"),), ["alice@test.com", "bob@test.com"], 42, True, None)],
        "id long, user struct<contact: struct<email: string, ssn: string>>, emails array<string>,"
        " n int, active boolean, nothing string")
    row = redact_nested(df, ["user", "emails", "n", "active", "nothing"]).collect()[0]
    assert row["user"]["contact"]["email"] == "j***@example.com"
    assert row["user"]["contact"]["ssn"] == "***-**-****"
    assert row["emails"] == ["a***@test.com", "b***@test.com"]
    assert row["n"] == 42 and row["active"] is True and row["nothing"] is None
    assert row["redaction_count"] == 4
    assert row["redacted_types"] == ["email", "ssn"]


def test_json_keys_and_numbers_untouched(spark):
    # Made-up gateway response.
    doc = {"hits": [{"email": "jane@example.com", "n": 5, "ok": True, "x": None,
                     "memo": "card 4111111111111111\nline"}],
           "jane@example.com": "key is not masked", "esc": "quote \" and \\ back"}
    df = spark.createDataFrame([(1, json.dumps(doc)), (2, None)], "id long, response string")
    rows = {r["id"]: r for r in redact_json(df, "response").collect()}
    got = json.loads(rows[1]["response"])
    assert got["hits"][0]["email"] == "j***@example.com"
    assert got["hits"][0]["memo"] == "card ************1111\nline"
    assert got["hits"][0]["n"] == 5 and got["hits"][0]["ok"] is True and got["hits"][0]["x"] is None
    assert got["jane@example.com"] == "key is not masked"
    assert got["esc"] == "quote \" and \\ back"
    assert rows[1]["redaction_count"] == 2
    assert rows[1]["redacted_types"] == ["credit_card", "email"]
    assert rows[2]["response"] is None and rows[2]["redaction_count"] == 0


def _oracle_json(value):
    counts = {k: 0 for k in ORDER}

    def walk(v):
        if isinstance(v, str):
            t, c = mask_all(v)
            for k in ORDER:
                counts[k] += c[k]
            return t
        if isinstance(v, list):
            return [walk(x) for x in v]
        if isinstance(v, dict):
            return {k: walk(x) for k, x in v.items()}
        return v
    return walk(value), counts


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_redact_text_matches_oracle(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["event_id"]: r for r in privacy.redact_text_job(spark, root).collect()}
    seen = set()
    for row in _table(root, "payment_events"):
        if row["event_id"] in seen:
            continue
        seen.add(row["event_id"])
        memo, c1 = mask_all(row["memo"])
        err, c2 = mask_all(row["error_message"])
        g = got[row["event_id"]]
        assert g["memo"] == memo and g["error_message"] == err
        assert g["redaction_count"] == sum(c1.values()) + sum(c2.values())
        assert g["redacted_types"] == sorted(k for k in ORDER if c1[k] + c2[k] > 0)
    assert len(got) == len(seen)


@pytest.mark.parametrize("job,table,key,col,kind,keep_nulls", [
    (privacy.redact_credit_card_job, "payment_events", "event_id", "memo", "credit_card", False),
    (privacy.redact_iban_job, "payment_events", "event_id", "iban", "iban", False),
    (privacy.redact_ssn_job, "accounts", "account_id", "ssn", "ssn", False),
    (privacy.redact_email_job, "accounts", "account_id", "email", "email", True),
    (privacy.redact_phone_job, "accounts", "account_id", "phone", "phone", True),
])
def test_single_masks_match_oracle(spark, sf001, job, table, key, col, kind, keep_nulls):
    got = {r[key]: (r[col], r["redaction_count"]) for r in job(spark, sf001).collect()}
    want = {}
    for row in _table(sf001, table):
        v = row[col]
        if v is None and not keep_nulls:
            continue
        want[row[key]] = (None, 0) if v is None else mask_one(kind, v)
    assert got == want


def test_redact_nested_job_matches_oracle(spark, sf001):
    got = {r["call_id"]: r for r in privacy.redact_nested_job(spark, sf001).collect()}
    for row in _table(sf001, "tool_calls"):
        g = got[row["call_id"]]
        if row["response"] is None:
            assert g["response"] is None and g["redaction_count"] == 0
            continue
        want, counts = _oracle_json(json.loads(row["response"]))
        assert json.loads(g["response"]) == want
        assert g["redaction_count"] == sum(counts.values())
        assert g["redacted_types"] == sorted(k for k in ORDER if counts[k] > 0)


def test_split_chunks_rules():
    assert split_chunks("Hello, world!") == [(0, 0, "Hello, world!")]
    text = "\n".join(["a" * 100] * 46)
    chunks = split_chunks(text, 4500)
    assert "".join(c[2] for c in chunks) == text
    assert [len(c[2].encode()) <= 4500 for c in chunks] == [True] * len(chunks)
    assert len(chunks) == 2 and chunks[0][2].count("\n") == 44
    # A long line after other text: the short line is its own chunk, then
    # the long one is cut on character boundaries.
    text = "short\n" + "é" * 3000 + "\ntail"
    chunks = split_chunks(text, 4500)
    assert chunks[0][2] == "short\n"
    assert "".join(c[2] for c in chunks) == text
    assert all(len(c[2].encode()) <= 4500 for c in chunks)
    assert [c[1] for c in chunks] == [sum(len(x[2]) for x in chunks[:i]) for i in range(len(chunks))]


def test_chunk_job_rebuilds_memos(spark, sf001):
    rows = privacy.chunk_text_job(spark, sf001).collect()
    by_event: dict[int, list] = {}
    for r in rows:
        by_event.setdefault(r["event_id"], []).append(r)
    memos = {}
    for row in _table(sf001, "payment_events"):
        if row["memo"]:
            memos[row["event_id"]] = row["memo"]
    assert set(by_event) == set(memos)
    for eid, parts in by_event.items():
        parts.sort(key=lambda r: r["chunk_no"])
        assert [p["chunk_no"] for p in parts] == list(range(len(parts)))
        assert "".join(p["text"] for p in parts) == memos[eid]
        assert parts == [p for p in parts if len(p["text"].encode()) <= 4500]
        assert [(p["chunk_no"], p["start"], p["text"]) for p in parts] == split_chunks(memos[eid])


def test_span_replacement(spark):
    # Made-up texts; spans are found by searching for the words they cover.
    cases = {1: ("refund owed to Mira Holt since May", [("NAME", "Mira Holt")]),
             2: ("Tov Lind moved: 9 Reed Lane, flat 2", [("NAME", "Tov Lind"), ("ADDRESS", "9 Reed Lane")]),
             3: ("paid with 5500005555555559", [("CREDIT_DEBIT_NUMBER", "5500005555555559")]),
             4: ("uvwxyz", [("NAME", "vwx"), ("ADDRESS", "xy")])}
    texts = spark.createDataFrame([(i, t) for i, (t, _) in cases.items()], "id long, text string")
    spans = spark.createDataFrame([(i, kind, t.index(w), t.index(w) + len(w)) for i, (t, found) in cases.items() for kind, w in found],
                                  "id long, type string, begin int, end int")
    got = {r["id"]: (r["text"], r["replaced"]) for r in redact_spans(texts, spans, "id", "text").collect()}
    assert got == {1: ("refund owed to [REDACTED:NAME] since May", 1),
                   2: ("[REDACTED:NAME] moved: [REDACTED:ADDRESS], flat 2", 2),
                   3: (cases[3][0], 0),
                   4: ("u[REDACTED:NAME]z", 1)}


def test_pattern_spans_offsets_are_code_points(spark):
    df = spark.createDataFrame([(1, "é😀 x@y.com and z@w.org")], "id long, text string")
    rows = sorted(pattern_spans(df, "id", "text", {"EMAIL": r"[a-z]@[a-z]\.[a-z]+"}).collect(),
                  key=lambda r: r["begin"])
    assert [(r["begin"], r["end"]) for r in rows] == [(3, 10), (15, 22)]


def test_extended_phone_is_opt_in(spark):
    from ledgerlens.functions.masks import MASK_ORDER
    # Made-up numbers in the forms the default rule leaves alone.
    df = spark.createDataFrame([(1, "call +1 555-123-4567 or +1 (743) 555-3824, +31 6 1234 5678")],
                               "id long, text string")
    kinds = tuple("phone_extended" if k == "phone" else k for k in MASK_ORDER)
    row = redact_columns(df, ["text"], kinds=kinds).collect()[0]
    assert row["text"] == "call +15***67 or +17***24, +31***78"
    assert row["redaction_count"] == 3 and row["redacted_types"] == ["phone"]
    row = redact_columns(df, ["text"]).collect()[0]
    assert row["text"] == "call +1 555-123-4567 or +1 (743) 555-3824, +31***78"


def test_dictionary_detector_finds_names(spark):
    from ledgerlens.operators.redaction import combine_detectors, default_detector, dictionary_detector, redact_entities
    # Made-up names and texts.
    names = spark.createDataFrame([("Mira Holt",), ("Jörg  Åström",), ("Ana Maria Lopez",), ("Solo",)], "phrase string")
    texts = spark.createDataFrame([
        (1, "sent to MIRA holt again"),
        (2, "paid by jörg åström from 10.0.0.7"),
        (3, "Ana Maria Lopez and Mirata Holt"),
        (4, "nothing here"),
        (5, None)], "id long, text string")
    det = combine_detectors(default_detector, dictionary_detector(names))
    got = {r["id"]: (r["text"], r["entity_count"], r["entity_types"])
           for r in redact_entities(texts, "id", "text", det, gate=None).collect()}
    assert got[1] == ("sent to [REDACTED:NAME] again", 1, ["NAME"])
    assert got[2] == ("paid by [REDACTED:NAME] from [REDACTED:IP_ADDRESS]", 2, ["IP_ADDRESS", "NAME"])
    assert got[3] == ("[REDACTED:NAME] and Mirata Holt", 1, ["NAME"])
    assert got[4] == ("nothing here", 0, [])
    assert got[5] == (None, 0, [])


def test_span_offsets_on_long_and_random_texts(spark):
    import random
    import re
    from ledgerlens.operators.redaction import prefix_sums
    from pyspark.sql import functions as F
    rng = random.Random(3)
    words = ["ab", "é", "x", "Σσ", "😀q", "zz9"]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in (0, 1, 2, 3, 17, 1000, 5000)]
    texts += ["".join(rng.choice(["a", " ", "b", "😀", ",", "é"]) for _ in range(rng.randint(0, 80)))
              for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {}
    for r in pattern_spans(df, "id", "text", {"W": r"[a-z]+"}).collect():
        got.setdefault(r["id"], []).append((r["begin"], r["end"]))
    for i, t in enumerate(texts):
        want = [(m.start(), m.end()) for m in re.finditer(r"[a-z]+", t)]
        assert sorted(got.get(i, [])) == want
    arr = spark.createDataFrame([(list(range(1, 3001)),)], "a array<int>")
    sums = arr.select(prefix_sums(F.col("a"))).first()[0]
    assert sums == [k * (k + 1) // 2 for k in range(1, 3001)]
