"""Texts as arrays of characters, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from hexledger.functions.shipping import ship_by_value

#: Characters worked on at once. Longer texts are cut, shorter ones put together.
PIECE = 1 << 19


def pieces(texts: Iterable[str | None], overlap: int, size: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole texts as runs of code points: (characters, text numbers, starts).

    Each run begins with ``overlap`` blanks or, where a long text was cut,
    with the ``overlap`` characters before the cut, so that what looks back
    that far sees the same as in the uncut text. ``starts`` has where each run
    begins in ``characters``, that lead included. Null and empty texts have no
    run.
    """
    parts: list[str] = []
    owners: list[int] = []
    held = 0
    blank = " " * overlap
    for number, text in enumerate(texts):
        for at in range(0, len(text or ""), size):
            part = (text[at - overlap:at] if at else blank) + text[at:at + size]
            if held and held + len(part) > size + overlap:
                yield _arrays(parts, owners)
                parts, owners, held = [], [], 0
            parts.append(part)
            owners.append(number)
            held += len(part)
    if parts:
        yield _arrays(parts, owners)


def _arrays(parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    characters = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(p) for p in parts])
    return characters, np.array(owners), np.cumsum(lengths) - lengths


ship_by_value(__name__)
