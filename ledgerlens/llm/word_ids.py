"""Ids of a tokenizer whose words end in a mark of their own.

Such a vocabulary tells "in" at the end of a word from "in" within one.  Written
behind each word as one more byte, the mark turns it into a plain byte-pair
vocabulary, for which there is a much faster encoder.  Texts with characters whose
lower case or composition could depend on the library are left to the library.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

MARK = "\x01"
WORD_END = "</w>"

# Printable ASCII and white space, letters of European languages that are one
# character in every form, dashes, quotation marks and the euro sign.
_UNCLEAR = re.compile("[^\t-\r\x20-\x7e¡-±´-¸º»¿-įı-ſЀ-џ‐-‧€]|<\\|")
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.cache
def word_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Text to ids, equal to the library's without added tokens."""
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as lines:
        model = json.load(lines)["model"]
    letters, ids, ranks = byte_letters(), [], {}

    def add(token: str) -> None:
        word = token.removesuffix(WORD_END)
        data = bytes(letters[c] for c in word) + (MARK.encode() if word != token else b"")
        ranks[data] = len(ids)
        ids.append(model["vocab"][token])

    for letter in letters:  # a word's last byte takes its mark before anything is merged
        add(letter + WORD_END)
    for left, right in model["merges"]:
        add(left + right)
    for letter in letters:
        add(letter)
    table = np.array(ids, np.uint32)
    encode = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def of_text(text: str) -> np.ndarray:
        if _UNCLEAR.search(text):
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)
        words = _WORDS.findall(text.lower())
        return table[encode(MARK.join([*words, ""]))] if words else table[:0]

    return of_text
