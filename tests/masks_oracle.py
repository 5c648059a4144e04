"""A plain-Python restatement of the pattern masks, used as the expected
result for the Spark jobs."""

from __future__ import annotations

import re

_B = r"(?<![A-Za-z0-9_])"
_E = r"(?![A-Za-z0-9_])"
CC = re.compile(_B + r"[0-9]{4}[ \t-]?[0-9]{4}[ \t-]?[0-9]{4}[ \t-]?[0-9]{4}" + _E)
IBAN = re.compile(_B + r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}" + _E)
SSN = re.compile(_B + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _E)
EMAIL = re.compile(_B + r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}" + _E)
PHONE = re.compile(r"\+[0-9]{1,3}[ \t.-]?[0-9][ \t.-]?[0-9]{3,4}[ \t.-]?[0-9]{3,4}" + _E)


def luhn(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2 == 1:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return total % 10 == 0


def mask_one(kind: str, text: str) -> tuple[str, int]:
    count = 0

    def card(m):
        nonlocal count
        s = m.group(0)
        digits = re.sub(r"[^0-9]", "", s)
        if not luhn(digits):
            return s
        count += 1
        sep = "-" if "-" in s else (" " if (" " in s or "\t" in s) else "")
        return sep.join(["****", "****", "****", digits[-4:]])

    def iban(m):
        nonlocal count
        count += 1
        s = m.group(0)
        return s[:4] + "****" + s[-4:]

    def ssn(m):
        nonlocal count
        count += 1
        return "***-**-****"

    def email(m):
        nonlocal count
        count += 1
        s = m.group(0)
        return s[0] + "***@" + s.split("@", 1)[1]

    def phone(m):
        nonlocal count
        count += 1
        d = re.sub(r"[^0-9]", "", m.group(0))
        return "+" + d[:2] + "***" + d[-2:]

    fn = {"credit_card": (CC, card), "iban": (IBAN, iban), "ssn": (SSN, ssn),
          "email": (EMAIL, email), "phone": (PHONE, phone)}[kind]
    return fn[0].sub(fn[1], text), count


PATTERNS = {"credit_card": CC, "iban": IBAN, "ssn": SSN, "email": EMAIL, "phone": PHONE}
ORDER = ("credit_card", "iban", "ssn", "email", "phone")


def mask_all(text: str | None) -> tuple[str | None, dict[str, int]]:
    counts = {k: 0 for k in ORDER}
    if text is None:
        return None, counts
    # Replaced parts are out of reach of later masks.
    parts = [(text, False)]
    for k in ORDER:
        after = []
        for part, replaced in parts:
            if replaced:
                after.append((part, True))
                continue
            last = 0
            for m in PATTERNS[k].finditer(part):
                masked, n = mask_one(k, m.group(0))
                if n:
                    after += [(part[last:m.start()], False), (masked, True)]
                    last = m.end()
                    counts[k] += 1
            after.append((part[last:], False))
        parts = after
    return "".join(part for part, _ in parts), counts
