"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.shipping import ship_by_value
from hexledger.llm.chars import pieces

ORDER = 4

#: Bits of a character in the code of an n-gram; ``ORDER`` of them fill 64.
BITS = 16

#: Bits a character above which a text is further from its language than any ordinary text.
MARGIN = 1.5

#: Label of texts without letters.
UNDETERMINED = "und"


@dataclass
class Level:
    """The n-grams of one length, sorted by code, with a column per language."""

    keys: np.ndarray
    log_prob: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    letter: np.ndarray  #: code point to character class; 0 is anything but a letter
    levels: list[Level]  #: from single characters to ``ORDER``
    limit: float = np.inf  #: bits a character from which a text is rejected

    def log_probs(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log probability of each n-gram's last character, per language."""
        level = self.levels[order - 1]
        at, known = _find(level.keys, codes)
        out = level.log_prob[at]
        if order > 1 and not known.all():
            rest = codes[~known]
            lower = self.log_probs(rest & _lower_bits(order - 1), order - 1)
            context, seen = _find(level.contexts, rest >> np.uint64(BITS))
            out[~known] = lower + np.where(seen[:, None], level.log_backoff[context], 0)
        return out


def _lower_bits(characters: int) -> np.uint64:
    """Selects the last characters of an n-gram's code."""
    return np.uint64((1 << BITS * characters) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _letters() -> np.ndarray:
    """Lower-case letters by code point, other characters as 0."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _codes(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams ending at each position, and the positions that count.

    A character counts if it or the one before it is a letter, so that digits,
    signs and runs of blanks say nothing about the language.
    """
    ids = classes.astype(np.uint64)
    codes = ids.copy()
    for back in range(1, ORDER):
        codes[back:] |= ids[:-back] << np.uint64(BITS * back)
    counts = ids != 0
    counts[1:] |= ids[:-1] != 0
    for lead in range(ORDER - 1):
        counts[starts + lead] = False
    where = np.flatnonzero(counts)
    return codes[where], where


def fit(docs: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
        per_language: int = 400, seed: int = 5) -> LanguageModel:
    """Learn one model per value of ``lang`` from about ``per_language`` documents of each.

    Documents are drawn by a hash of ``key``; half of them give the n-gram
    counts, the others calibrate the rejection limit. Spark counts the
    n-grams, and only their totals reach the driver. Rows without language or
    letters teach nothing. Without any labelled text the model knows no language.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_003)) / 1_000_003
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"), draw.alias("draw"))
    sizes = {r["lang"]: r["count"] for r in docs.where(F.col(lang).isNotNull())
             .groupBy(F.col(lang).cast("string").alias("lang")).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint16), [])
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, per_language / n)])[F.col("lang")]
    sample = labelled.where(F.col("draw") < share).withColumn("fits", F.col("draw") < share / 2)

    letters = sample.where("fits").select(F.explode(F.split(F.lower("text"), "")).alias("c")).where(
        F.col("c").rlike(r"^\p{L}$")).groupBy("c").count().orderBy(F.desc("count"), "c").collect()
    # Every letter seen has a number of its own; the last is for letters not seen.
    other = min(len(letters) + 1, (1 << BITS) - 1)
    folded = _letters()
    number = np.full(len(folded), other, dtype=np.uint16)
    number[0] = 0
    number[[ord(r["c"]) for r in letters[:other - 1]]] = np.arange(1, other)
    classes = number[folded]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, group in batch.groupby("lang"):
                for chars, _, starts in pieces(group["text"], ORDER - 1):
                    codes, n = np.unique(_codes(classes[chars], starts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": name, "code": codes.view(np.int64), "n": n})

    counted = (sample.where("fits").select("lang", "text").mapInPandas(count, "lang string, code long, n long")
               .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return LanguageModel([], np.zeros(0, np.uint16), [])
    model = LanguageModel(languages, classes, _kneser_ney(counted, languages, other + 1))
    own = (identify(sample.where("NOT fits").select("lang", "text"), model)
           .where("lang = lang_pred").select((F.col("bits") - _slack(F.col("n_letters"))).alias("bits")))
    high = own.agg(F.percentile("bits", F.lit(0.99)).alias("high")).first()["high"]
    if high is not None:
        model.limit = high + MARGIN
    return model


def _slack(n):
    """Bits a character by which a short text may miss its language's mean."""
    return 4 / F.sqrt(F.greatest(n, F.lit(1)))


def _kneser_ney(counted: pd.DataFrame, languages: list[str], characters: int) -> list[Level]:
    keys, row = np.unique(counted["code"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    column = np.searchsorted(languages, counted["lang"].to_numpy(str))
    counts = np.zeros((len(keys), len(languages)))
    counts[row, column] = counted["n"]
    # Below the highest order a character counts once per character seen before it.
    by_order = [(keys, counts)]
    for order in range(ORDER - 1, 0, -1):
        above, seen = by_order[0]
        keys, row = np.unique(above & _lower_bits(order), return_inverse=True)
        types = np.zeros((len(keys), len(languages)))
        np.add.at(types, row, seen > 0)
        by_order.insert(0, (keys, types))

    levels: list[Level] = []
    lower = np.full((1, len(languages)), 1 / characters)
    for order, (keys, counts) in enumerate(by_order, 1):
        once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, row = np.unique(keys >> np.uint64(BITS), return_inverse=True)
        total = np.zeros((len(contexts), len(languages)))
        types = total.copy()
        np.add.at(total, row, counts)
        np.add.at(types, row, counts > 0)
        backoff = np.where(total > 0, discount * types / np.maximum(total, 1), 1)
        below = lower if order == 1 else lower[np.searchsorted(by_order[order - 2][0],
                                                               keys & _lower_bits(order - 1))]
        prob = np.maximum(counts - discount, 0) / np.maximum(total[row], 1) + backoff[row] * below
        if order == 1:  # every class has a probability, seen or not
            missing = np.setdiff1d(np.arange(characters, dtype=np.uint64), keys)
            keys = np.concatenate([keys, missing])
            prob = np.concatenate([prob, np.repeat(backoff * lower, len(missing), 0)])[np.argsort(keys)]
            keys = np.sort(keys)
            by_order[0] = (keys, prob)
        levels.append(Level(keys, np.log(prob).astype(np.float32), contexts, np.log(backoff).astype(np.float32)))
        lower = prob
    return levels


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Add the language of each whole text.

    ``lang_pred`` is the language whose model gives the lowest cross-entropy a
    character, or ``und`` for null texts and texts without letters. ``score``
    (0 to 1) compares it with the other languages; longer texts give surer
    scores. ``bits`` is that cross-entropy, ``n_letters`` the characters it
    covers, and ``rejected`` is true for ``und`` and for texts that fit no
    language: more bits than the limit found in calibration, with slack for
    short texts. Columns of those names are replaced; repeated rows agree.
    """
    @F.pandas_udf("lang_pred string, score double, bits double, n_letters long")
    def predict(texts: pd.Series) -> pd.DataFrame:
        n = np.zeros(len(texts), dtype=np.int64)
        sums = np.zeros((len(texts), max(len(model.languages), 1)))
        for chars, owners, starts in pieces(texts, ORDER - 1) if model.languages else ():
            classes = model.letter[chars]
            codes, where = _codes(classes, starts)
            run = np.searchsorted(starts, where, side="right") - 1
            edges = np.flatnonzero(np.diff(run, prepend=-1))
            if len(edges):
                np.add.at(sums, owners[run[edges]], np.add.reduceat(model.log_probs(codes), edges, dtype=np.float64))
                np.add.at(n, owners[run[edges]], np.diff(edges, append=len(run)))
        entropy = -sums / np.maximum(n, 1)[:, None]
        best = entropy.argmin(1)
        fit = np.exp((entropy.min(1, keepdims=True) - entropy) * np.sqrt(n)[:, None])
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        return pd.DataFrame({"lang_pred": names[np.where(n > 0, best, len(names) - 1)],
                             "score": np.where(n > 0, 1 / fit.sum(1), 0.0),
                             "bits": np.where(n > 0, entropy.min(1) / np.log(2), 0.0), "n_letters": n})

    added = ("lang_pred", "score", "bits", "n_letters", "rejected")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    rejected = (F.col("n_letters") == 0) | (F.col("bits") - _slack(F.col("n_letters")) > float(model.limit))
    return (docs.select(row.alias("row"), predict(text).alias("found")).select("row.*", "found.*")
            .withColumn("rejected", rejected))


ship_by_value(__name__)
