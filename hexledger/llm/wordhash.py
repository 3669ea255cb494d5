"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from hexledger.functions.shipping import ship_by_value

#: Bytes worked on at once. Longer texts are cut between words.
BLOCK = 1 << 20

#: The word that ends every text; this byte is in no UTF-8 text.
END = b"\xff"

BASE = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, *range(9, 14)]] = True
NEXT_BLANK = re.compile(rb"[\x20\x09-\x0D]")


@dataclass
class Words:
    """The words of a block in order, with the text and the part of a text that each belongs to."""

    blob: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    part: np.ndarray  #: number of the part within the block
    owner: np.ndarray  #: text number of each part


def word_blocks(texts: Iterable[str | None], size: int = BLOCK) -> Iterator[Words]:
    """All words of the texts, ASCII capitals lowered, with one ``END`` word after each text."""
    parts: list[bytes] = []
    owners: list[int] = []
    held = 0
    powers = _powers(2 * size)
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").lower() + b" " + END
        at = 0
        while at < len(data):
            cut = NEXT_BLANK.search(data, at + size)
            to = cut.start() if cut else len(data)
            if held and held + to - at > size:
                yield _words(parts, owners, powers)
                parts, owners, held = [], [], 0
            parts.append(data[at:to])
            owners.append(number)
            held += to - at
            at = to
    if parts:
        yield _words(parts, owners, powers)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 1, 2, ..."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return np.cumprod(np.full(size, BASE)), np.cumprod(np.full(size, inverse))


def _words(parts: list[bytes], owners: list[int], powers: tuple[np.ndarray, np.ndarray]) -> Words:
    """Hash all words together.

    With running sums of byte * BASE^position, the sum over a word divided by
    BASE^start depends on the word alone. Arithmetic is modulo 2^64, where the
    odd BASE has an inverse.
    """
    blob = b" ".join(parts)
    data = np.frombuffer(blob, dtype=np.uint8)
    filled = np.concatenate([[False], ~BLANK[data], [False]])
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    start, end = edges[::2], edges[1::2]
    if len(data) > len(powers[0]):  # a single word longer than a block
        powers = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[0][:len(data)], out=sums[1:])
    hashed = (sums[end] - sums[start]) * powers[1][start]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    begins = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
    return Words(blob, start, end, hashed.view(np.int64), np.searchsorted(begins, start, side="right") - 1,
                 np.array(owners))


ship_by_value(__name__)
