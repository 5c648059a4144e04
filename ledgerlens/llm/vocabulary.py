"""Byte-level BPE vocabularies and the cutting of texts into cacheable parts.

The vocabulary's own pattern splits a text into pieces that are encoded
independently.  A single space always opens a piece, so a text can first be cut
at its spaces: the parts repeat across texts far more than lines do and are
worth remembering.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import regex
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts without runs of white space, where no lookahead is needed.
PLAIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
END_OF_TEXT = "<|endoftext|>"

_SPACE_RUN = re.compile(r"\s\s(?!\S)")
_SPACE_IN_RUN = re.compile(r"\s (?!\S)")
# Parts remembered by one worker before it starts afresh, and the longest ones.
CACHE_SIZE, CACHED_LENGTH = 600_000, 48


def rank_file(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder`` or in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def split_pieces() -> Callable[[str], list[str]]:
    return regex.compile(PATTERN).findall


@functools.cache
def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=load_ranks(path), special_tokens={})


def encoder(path: str) -> Callable[[str], list[int]]:
    """Text to ids by the library, special strings being ordinary text."""
    plain, full = _encoding(path, PLAIN_PATTERN).encode_ordinary, _encoding(path, PATTERN).encode_ordinary
    return lambda text: full(text) if _SPACE_RUN.search(text) else plain(text)


class PartCache(dict):
    """What ``make`` gives for each part of a text, remembered for short parts.

    Texts without spaces are parts of their own: they are not kept."""

    def __init__(self, make: Callable[[str], object], size: int = CACHE_SIZE):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, part: str) -> object:
        if len(part) > CACHED_LENGTH:
            return self.make(part)
        if len(self) >= self.size:
            self.clear()
        value = self[part] = self.make(part)
        return value

    def of(self, text: str) -> list:
        """The values of the parts of ``text``, in order.

        A part begins at each space unless white space stands on both sides
        of it: there a piece could span the space."""
        if _SPACE_IN_RUN.search(text):
            return [self[text]] if len(text) < 64 else [self.make(text)]
        first, *rest = text.split(" ")
        return [self[first], *map(self.__getitem__, [" " + part for part in rest])]
