"""Bank identifier checks as Columns: IBAN format and mod-97 check digits,
BIC format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IBAN_FORMAT = r"\A[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\z"
BIC_FORMAT = r"\A[A-Z]{4}[A-Z]{2}[A-Z0-9]{2}(?:[A-Z0-9]{3})?\z"


def iban_mod97(iban: Column) -> Column:
    """Remainder mod 97 of the IBAN's number: the first four characters moved
    to the end, letters replaced by 10..35.  Computed over nine-digit
    pieces, so it never overflows; meant for values that passed the format
    check."""
    moved = F.concat(iban.substr(F.lit(5), F.length(iban)), iban.substr(F.lit(1), F.lit(4)))
    chars = F.regexp_extract_all(moved, F.lit("[A-Z0-9]"), 0)
    digits = F.array_join(F.transform(chars, lambda c: F.when(
        c.rlike("[A-Z]"), (F.ascii(c) - F.lit(55)).cast("string")).otherwise(c)), "")
    pieces = F.regexp_extract_all(digits, F.lit("[0-9]{1,9}"), 0)
    return F.aggregate(pieces, F.lit(0).cast("bigint"), lambda acc, p: F.pmod(
        acc * F.pow(F.lit(10), F.length(p)).cast("bigint") + p.cast("bigint"), F.lit(97)))


def iban_problem(iban: Column) -> Column:
    """'format', 'checksum' or NULL when the IBAN is valid."""
    fmt = iban.rlike(IBAN_FORMAT)
    return (F.when(~fmt, F.lit("format"))
             .when(iban_mod97(iban) != 1, F.lit("checksum")))


def bic_problem(bic: Column) -> Column:
    """'format' or NULL when the BIC is valid."""
    return F.when(~bic.rlike(BIC_FORMAT), F.lit("format"))
