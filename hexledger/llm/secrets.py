"""Secrets in texts: known forms by pattern, unknown ones by local entropy."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.shipping import ship_by_value

#: Known forms in the order in which spans at the same start are listed.
#: ``assign`` is a named value, ``access`` a cloud access key, ``hex`` a digest or key.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SHORTEST = {"assign": 6, "access": 20, "hex": 24}

#: Strings that may hold a key: long runs of the characters keys are written in.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")

#: Per character class: its characters, and the entropy in bits per character
#: from which a window looks random. A window of 20 characters reaches 4.3.
#: Of random windows of one-case letters with digits, of letters, and of both,
#: at least 99 in 100 reach the limit of their class.
CLASSES = (
    ("hex", re.compile(r"[0-9a-fA-F]{20,}"), 3.0),
    ("lower", re.compile(r"[a-z0-9]{20,}"), 3.4),
    ("upper", re.compile(r"[A-Z0-9]{20,}"), 3.4),
    ("letters", re.compile(r"[A-Za-z]{20,}"), 3.58),
    ("alphanumeric", re.compile(r"[A-Za-z0-9]{20,}"), 3.64),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.8),
)
WINDOW = 20

#: Random-looking strings that are no secrets: words in one case joined by
#: signs, plain digits, UUIDs, dotted names and paths of words.
ALLOWED = (
    re.compile(r"([A-Z]?[a-z]+|[A-Z]+)([-_./=+]+([A-Z]?[a-z]+|[A-Z]+))*[-_./=+]*"),
    re.compile(r"[0-9]+([-_./=+][0-9]*)*"),
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
)

#: Words and numbers written together, as in camelCase, and how long they are
#: on average at least, in letters alone and with digits. In random strings
#: case and digits change more often.
JOINED = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
LETTERS_EACH, MIXED_EACH = 3.5, 5

SCHEMA = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def random_runs(run: str, threshold: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Merged spans of the windows of ``run`` whose character entropy reaches ``threshold``.

    With n characters in a window, the entropy is log2(n) - sum(c log2 c) / n
    over the character counts c. Moving the window by one changes two counts,
    so each step updates the sum instead of counting again.
    """
    weigh = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        total += weigh[c + 1] - weigh[c]
        counts[char] = c + 1
        if i + 1 < window:
            continue
        if math.log2(window) - total / window >= threshold:
            if i + 1 - window > end:
                if start >= 0:
                    yield start, end
                start = i + 1 - window
            end = i + 1
        first = run[i + 1 - window]
        c = counts[first]
        total += weigh[c - 1] - weigh[c]
        counts[first] = c - 1
    if start >= 0:
        yield start, end


def _worded(span: str) -> bool:
    """Whether a span consists of words, or of words and numbers without signs, of usual length."""
    parts = JOINED.findall(span)
    digits = any(part.isdigit() for part in parts)
    if digits and not span.isalnum():
        return False
    return sum(map(len, parts)) >= (MIXED_EACH if digits else LETTERS_EACH) * len(parts)


def _known(text: str, candidates: list[tuple[int, str]]) -> Iterator[tuple[int, int, int]]:
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= SHORTEST["assign"]:
            yield m.start(), 0, m.end()
    # Access keys and hex strings of the lengths asked for lie within candidates.
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        least = SHORTEST[KINDS[kind]]
        for start, run in candidates:
            for m in pattern.finditer(run):
                if m.end() - m.start() >= least:
                    yield start + m.start(), kind, start + m.end()


def _unknown(candidates: list[tuple[int, str]], covered: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    found: set[tuple[int, int]] = set()
    for start, string in candidates:
        if any(allowed.fullmatch(string) for allowed in ALLOWED):
            continue
        for kind, pattern, threshold in CLASSES:
            for run in pattern.finditer(string):
                if any(allowed.fullmatch(run[0]) for allowed in ALLOWED):
                    continue
                for a, b in random_runs(run[0], threshold):
                    if kind == "hex" or not _worded(run[0][a:b]):
                        found.add((start + run.start() + a, start + run.start() + b))
    end, reach, at = -1, -1, 0
    for a, b in sorted(found, key=lambda span: (span[0], -span[1])):
        while at < len(covered) and covered[at][0] <= a:
            reach = max(reach, covered[at][2])
            at += 1
        if b > max(end, reach):
            yield a, 3, b
            end = b


def scan(text: str | None) -> tuple[int, int, int, str, str]:
    """Counts of the known forms, the digest of their spans, and all spans of one text."""
    text = text or ""
    candidates = [(m.start(), m[0]) for m in CANDIDATE.finditer(text)]
    known = sorted(_known(text, candidates))
    unknown = list(_unknown(candidates, known))
    listed = [",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
              for spans in (known, sorted(known + unknown))]
    counts = [sum(kind == k for _, kind, _ in known) for k in range(3)]
    return (*counts, hashlib.sha256(listed[0].encode()).hexdigest(), listed[1])


def find_secrets(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the secrets found in each whole text.

    Known forms are named values (``assign``), cloud access keys (``access``)
    and long hex strings (``hex``). Among strings long enough to be a key,
    every window of 20 characters whose Shannon entropy is high for its
    character class adds an ``entropy`` span, unless the string is of an
    allowed form (words, numbers, UUIDs) or a known span already covers it.
    Letters of one case count as a word, whatever they spell.

    Adds ``n_assign``, ``n_access``, ``n_hex``; ``spans``, all spans as
    kind:start:end in code points with the end exclusive, by start and then
    kind; and ``base_sha256``, the digest of the known forms' spans written
    the same way. Columns of those names are replaced. Null and empty texts
    hold no secrets. Rows are scanned one by one, so repeated rows agree.
    """

    @F.pandas_udf(SCHEMA)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=[c.split()[0] for c in SCHEMA.split(", ")])

    added = [c.split()[0] for c in SCHEMA.split(", ")]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    return docs.select(row.alias("row"), scanned(text).alias("found")).select("row.*", "found.*")


ship_by_value(__name__)
