"""Person-name keys for matching names written in different forms.

``Given Family`` and ``FAMILY, Given`` give the same key: the part after the
comma is moved to the front, case is folded, Latin accents are removed and
everything but letters becomes single spaces.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters whose plain form is not their decomposition's base letter.
_SPECIAL_FOLDS = {"ø": "o", "ł": "l", "đ": "d", "ħ": "h", "ı": "i", "ŧ": "t"}
# Letters that fold to two letters.
_DOUBLE_FOLDS = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}


def _single_folds() -> tuple[str, str]:
    """Lower-case Latin-1 and Latin Extended-A letters and their plain
    ASCII letter, by Unicode decomposition (the rule the table follows)."""
    src, dst = [], []
    for code in range(0xC0, 0x180):
        ch = chr(code).lower()
        if len(ch) != 1 or not ch.isalpha() or ch.isascii() or ch in src:
            continue
        if ch in _SPECIAL_FOLDS:
            src.append(ch)
            dst.append(_SPECIAL_FOLDS[ch])
            continue
        base = unicodedata.normalize("NFKD", ch)[0]
        if base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FROM, _TO = _single_folds()


def name_key(name: Column) -> Column:
    """Matching key of a person's name; NULL stays NULL."""
    n = F.trim(name)
    swapped = F.when(n.contains(","), F.concat_ws(" ", F.trim(F.substring_index(n, ",", -1)),
                                                   F.trim(F.substring_index(n, ",", 1)))).otherwise(n)
    folded = F.translate(F.lower(swapped), _FROM, _TO)
    for ch, repl in _DOUBLE_FOLDS.items():
        folded = F.replace(folded, F.lit(ch), F.lit(repl))
    return F.array_join(F.regexp_extract_all(folded, F.lit("[a-z]+"), 0), " ")


def name_key_py(name: str | None) -> str | None:
    """The same key computed in plain Python, for checks."""
    if name is None:
        return None
    import re
    n = name.strip()
    if "," in n:
        family, given = n.split(",", 1)[0], n.rsplit(",", 1)[1]
        n = " ".join(p for p in (given.strip(), family.strip()) if p)
    n = n.lower().translate(str.maketrans(_FROM, _TO))
    for ch, repl in _DOUBLE_FOLDS.items():
        n = n.replace(ch, repl)
    return " ".join(re.findall(r"[a-z]+", n))


def fold_name(name: str | None) -> str | None:
    """A name as it is compared in screening: given name first, lower case,
    without accents, single blanks.  None if nothing is left."""
    if name is None:
        return None
    family, comma, given = name.partition(",")
    text = (f"{given} {family}" if comma else name).lower()
    for letter, plain in (("ß", "ss"), ("ø", "o"), ("ł", "l")):
        text = text.replace(letter, plain)
    text = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join(text.split()) or None
