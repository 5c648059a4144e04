"""Pattern masks for personal data, as Spark Columns.

Five masks run in a fixed order, each on the previous one's output:

* ``credit_card``: four groups of four digits, separated by nothing or one
  space, tab or dash; masked only when the 16 digits pass the Luhn check.
  Becomes three ``****`` groups and the last four digits, joined by ``-`` if
  the number had a dash, else by a space if it had a space or tab, else by
  nothing.
* ``iban``: two capitals, two digits, then 11 to 30 capitals or digits.
  Keeps the first and last four characters around ``****``.  No checksum.
* ``ssn``: dashed 3-2-4 digits, masked completely as ``***-**-****``.
* ``email``: keeps the first character of the local part and the domain.
* ``phone``: ``+`` then digit groups of 1-3, 1, 3-4 and 3-4 digits with an
  optional space, tab, dot or dash between groups.  Keeps ``+``, the first
  two and the last two digits around ``***``.  The opt-in kind
  ``phone_extended`` also takes a 3-3-4 number after the country code, with
  the area code optionally in parentheses; it reports as ``phone``.

All but ``phone`` must not touch an ASCII letter, digit or underscore on
either side; ``phone`` is only checked on its right.  Matching is
leftmost-longest and non-overlapping, on Java regexes that stay in the JVM.

Masks whose replacement depends on the match (card and phone) use a weave:
``split`` gives the text between matches, ``regexp_extract_all`` the
matches, ``transform`` masks them and ``zip_with`` puts the text back
together.  Each mask is skipped by a cheap test when it cannot apply.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mask names in the order they are applied.
MASK_ORDER = ("credit_card", "iban", "ssn", "email", "phone")
# The same names sorted, the order of ``redacted_types``.
MASK_NAMES_SORTED = tuple(sorted(MASK_ORDER))
# Mask kinds that report under another type name.
TYPE_OF = {"phone_extended": "phone"}


def type_of(kind: str) -> str:
    """The type name a mask kind reports."""
    return TYPE_OF.get(kind, kind)


_B = r"(?<![A-Za-z0-9_])"
_E = r"(?![A-Za-z0-9_])"

# Match patterns (Java regex syntax).
CREDIT_CARD_RE = _B + r"[0-9]{4}[ \t-]?[0-9]{4}[ \t-]?[0-9]{4}[ \t-]?[0-9]{4}" + _E
IBAN_RE = _B + r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}" + _E
SSN_RE = _B + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _E
EMAIL_RE = _B + r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}" + _E
PHONE_RE = r"\+[0-9]{1,3}[ \t.-]?[0-9][ \t.-]?[0-9]{3,4}[ \t.-]?[0-9]{3,4}" + _E
# Opt-in wider phone rule: also a country code followed by a 3-3-4 number,
# the area code optionally in parentheses (+1 555-123-4567, +1 (743) 555-3824).
PHONE_EXTENDED_RE = (r"\+[0-9]{1,3}(?:[ \t.-]?[0-9][ \t.-]?[0-9]{3,4}[ \t.-]?[0-9]{3,4}"
                     r"|[ \t.-]?(?:\([0-9]{3}\)|[0-9]{3})[ \t.-]?[0-9]{3}[ \t.-]?[0-9]{4})" + _E)

# Grouped forms of the same languages, for single-pass regexp_replace.
_IBAN_GROUPED = _B + r"([A-Z]{2}[0-9]{2})[A-Z0-9]{7,26}([A-Z0-9]{4})" + _E
_EMAIL_GROUPED = _B + r"([A-Za-z0-9._%+-])[A-Za-z0-9._%+-]*@([A-Za-z0-9.-]+\.[A-Za-z]{2,})" + _E

PATTERNS = {
    "credit_card": CREDIT_CARD_RE,
    "iban": IBAN_RE,
    "ssn": SSN_RE,
    "email": EMAIL_RE,
    "phone": PHONE_RE,
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a variable, so a
    large expression is not copied into every place that reads it."""
    return F.transform(F.array(value), body)[0]


# Marks around replaced text, so that later masks match only what is between
# earlier replacements.  Both are code points that no text may contain.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"


def _sealed(c: Column) -> Column:
    return F.concat(F.lit(_OPEN), c, F.lit(_CLOSE))


def unsealed(text: Column) -> Column:
    """Text after its last mask, without the marks of replacements."""
    return F.when(text.contains(_OPEN), F.translate(text, _OPEN + _CLOSE, "")).otherwise(text)


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card_mask(m: Column) -> Column:
    last4 = F.substring(_digits(m), 13, 4)
    return (F.when(m.contains("-"), F.concat(F.lit("****-****-****-"), last4))
             .when(m.rlike(r"[ \t]"), F.concat(F.lit("**** **** **** "), last4))
             .otherwise(F.concat(F.lit("************"), last4)))


def _phone_mask(m: Column) -> Column:
    d = _digits(m)
    return F.concat(F.lit("+"), F.substring(d, 1, 2), F.lit("***"),
                    F.substring(d, -2, 2))


def weave(text: Column, pattern: str, fn: Callable[[Column], Column]) -> Column:
    """Replace every match of ``pattern`` in ``text`` by ``fn(match)``."""
    gaps = F.split(text, pattern, -1)
    masked = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), fn)
    pieces = F.zip_with(gaps, F.concat(masked, F.array(F.lit(""))),
                        lambda g, m: F.concat(g, m))
    return F.array_join(pieces, "")


def mask_step(kind: str, text: Column) -> tuple[Column, Column]:
    """(masked text, number of masked matches) for one mask.  ``text``
    should be a column or variable reference: it is read several times.
    Replaced text stays marked until :func:`unsealed`."""
    zero = F.lit(0)
    if kind == "credit_card":
        hits = F.regexp_extract_all(text, F.lit(CREDIT_CARD_RE), 0)
        gate = text.rlike(CREDIT_CARD_RE)
        count = F.when(gate, F.size(F.filter(hits, lambda m: _luhn(_digits(m))))).otherwise(zero)
        masked = F.when(gate, weave(text, CREDIT_CARD_RE,
                                    lambda m: F.when(_luhn(_digits(m)), _sealed(_card_mask(m))).otherwise(m))
                        ).otherwise(text)
        return masked, count.cast("int")
    if kind == "iban":
        gate = text.rlike(IBAN_RE)
        return (F.when(gate, F.regexp_replace(text, _IBAN_GROUPED, f"{_OPEN}$1****$2{_CLOSE}")).otherwise(text),
                F.when(gate, F.regexp_count(text, F.lit(IBAN_RE))).otherwise(zero).cast("int"))
    if kind == "ssn":
        gate = text.contains("-")
        return (F.when(gate, F.regexp_replace(text, SSN_RE, f"{_OPEN}***-**-****{_CLOSE}")).otherwise(text),
                F.when(gate, F.regexp_count(text, F.lit(SSN_RE))).otherwise(zero).cast("int"))
    if kind == "email":
        gate = text.contains("@")
        return (F.when(gate, F.regexp_replace(text, _EMAIL_GROUPED, f"{_OPEN}$1***@$2{_CLOSE}")).otherwise(text),
                F.when(gate, F.regexp_count(text, F.lit(EMAIL_RE))).otherwise(zero).cast("int"))
    if kind in ("phone", "phone_extended"):
        pattern = PHONE_RE if kind == "phone" else PHONE_EXTENDED_RE
        gate = text.contains("+")
        return (F.when(gate, weave(text, pattern, lambda m: _sealed(_phone_mask(m)))).otherwise(text),
                F.when(gate, F.regexp_count(text, F.lit(pattern))).otherwise(zero).cast("int"))
    raise ValueError(f"unknown mask {kind!r}")


def mask_text(text: Column, kinds=MASK_ORDER) -> Column:
    """All masks in order on one string, as
    ``STRUCT<text STRING, counts ARRAY<INT>>`` with one count per mask in
    ``kinds`` order.  Each stage's output is bound once (see :func:`let`), so
    the expression stays linear in the number of masks; usable inside
    higher-order functions.  NULL text gives NULL text and zero counts."""
    kinds = tuple(kinds)

    def stage(i: int, current: Column, counts: list[Column]) -> Column:
        if i == len(kinds):
            return F.struct(unsealed(current).alias("text"), F.array(*counts).alias("counts"))
        masked, n = mask_step(kinds[i], current)
        pair = F.struct(masked.alias("t"), n.alias("n"))
        return let(pair, lambda p: stage(i + 1, p["t"], counts + [F.coalesce(p["n"], F.lit(0))]))

    return stage(0, text, [])


def types_from_counts(counts_by_kind: dict[str, Column]) -> Column:
    """Sorted type names of the masks with a positive count."""
    by_type: dict[str, Column] = {}
    for kind, n in counts_by_kind.items():
        t = type_of(kind)
        by_type[t] = n if t not in by_type else by_type[t] + n
    return F.array_compact(F.array(*[
        F.when(by_type[t] > 0, F.lit(t)) for t in sorted(by_type)
    ]))
