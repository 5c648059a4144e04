"""Full-text tokens.

A token is a maximal run of Unicode letters and decimal digits, lower-cased
with full Unicode case mapping after it is cut, so case-mapping that yields
several characters never splits a token.
"""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one token: letters (any script) and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

_PY_TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")


def tokens(text: Column) -> Column:
    """ARRAY<STRING> of lower-cased tokens; NULL text gives NULL."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def query_tokens(query: str) -> list[str]:
    """Distinct tokens of a query string, in first-seen order."""
    return list(dict.fromkeys(t.lower() for t in _PY_TOKEN.findall(query)))
