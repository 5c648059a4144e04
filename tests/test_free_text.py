"""Phrases in free text against a search by regular expression."""

from __future__ import annotations

import os
import random

import pytest
import regex

from ledgerlens.operators import phrases
from ledgerlens.plans import free_text


def brute(text: str | None, phrase: str | None) -> list[tuple[int, int]]:
    """Every place of a phrase, by a regular expression made for it."""
    parts = [regex.escape(part) for part in (phrase or "").split()]
    if not text or not regex.search(r"[\p{L}\p{Nd}]", phrase or ""):
        return []
    pattern = r"(?<![\p{L}\p{M}\p{Nd}])" + r"\s+".join(parts) + r"(?![\p{L}\p{M}\p{Nd}])"
    return [m.span() for m in regex.finditer(pattern, text, regex.I, overlapped=True)]


def test_phrases_of_any_form_are_found_as_whole_words(spark, monkeypatch):
    # Made-up names and texts.
    names = ["Ada Quill", "Anne-Lise O'Hara  Voss", "Zorba", " Łukasz Żak ", "+49 30 123", "(a b)", "quill", "Ada", "!?", "", None,
             "é", "Ada Quill Ada", "kai.roe@post.example", "a a"]
    rng = random.Random(1)
    pieces = [n for n in names if n] + ["x", "1", " ", "\n", " ", "  ", ",", "́", "ADA", "quill", "-", "+", "(", "a", "b)"]
    texts = [None, "", "paid by ADA \n quill.", "xAda Quill", "Ada Quill2", "a+49 30 123", "++49  30 123!"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    table = spark.createDataFrame(list(enumerate(names)), "number long, name string")
    want = {(i, k, *span) for i, text in enumerate(texts) for k, name in enumerate(names) for span in brute(text, name)}
    for bits in (1 << 26, 1 << 17):
        monkeypatch.setattr(phrases, "BITS", bits)
        got = [(r["id"], r["number"], r["begin"], r["end"]) for r in phrases.find_phrases(rows, "id", "text", table, "name").collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_overlapping_spans_become_one(spark):
    spans = [(1, 0, 5), (1, 3, 9), (1, 4, 6), (1, 9, 12), (1, 20, 21), (2, 0, 5), (2, 0, 5)]
    got = phrases.merge_spans(spark.createDataFrame(spans, "id long, begin int, end int"), ["id"]).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 9), (1, 9, 12), (1, 20, 21), (2, 0, 5)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_traces_equal_a_search_for_every_identifier(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = [(r["place"], r["text"]) for r in free_text.free_texts(spark, root, free_text.ALL_TEXTS).collect()]
    closed = [r.asDict() for r in free_text.read_table(spark, root, "accounts").filter("closed_at IS NOT NULL").collect()]
    want = set()
    for account in closed:
        for kind, column in free_text.IDENTIFIERS.items():
            first = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", account[column] or "")[:1]
            for place, text in texts:
                if first and first[0].lower() in text.lower() and brute(text, account[column]):
                    want.add((account["account_id"], kind, f"{place['table']}.{place['column']}", place["record_id"]))
    got = [tuple(r) for r in free_text.gdpr_text_traces_job(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
