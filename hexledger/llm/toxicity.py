"""Toxic documents, by a gap-tolerant string-kernel support vector machine.

Words are compared by the letter triples they share in order, where up to one
other letter may stand between two letters. Signs and digits are passed over.
An insult written with inserted characters therefore stays close to the plain one.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.shipping import ship_by_value
from hexledger.llm.chars import pieces
from hexledger.llm.words import words
from hexledger.storage import stored

#: Characters fall into this many classes: 0 blanks, 1-26 letters without
#: accents, then other letters, and last signs and digits, which are passed over.
CLASSES = 64
SIGN = CLASSES - 1

#: Distances between the letters of a triple, and what a skipped character costs.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2))
DECAY = 0.5

#: A cut text repeats this many characters, so that a word at the cut is seen whole.
OVERLAP = 64


def _classes() -> np.ndarray:
    table = np.full(0x110000, SIGN, dtype=np.uint8)
    table[[32, *range(9, 14)]] = 0
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            plain = ord(unicodedata.normalize("NFKD", char)[0].lower()[0])
            table[code] = plain - 96 if 97 <= plain <= 122 else 27 + plain % (SIGN - 27)
    return table


@dataclass
class ToxicityModel:
    classes: np.ndarray
    weight: np.ndarray  #: decision weight of each triple of classes
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0


def _triples(ids: np.ndarray):
    """For each step pattern: codes of the triples starting at each character, and which lie within a word."""
    wide = np.concatenate([ids, np.zeros(4, ids.dtype)]).astype(np.uint32)
    n = len(ids)
    blank = wide == 0
    for first, second in STEPS:
        last = first + second
        code = (wide[:n] * CLASSES + wide[first:first + n]) * CLASSES + wide[last:last + n]
        inside = ~(blank[:n] | blank[first:first + n] | blank[last:last + n])
        if last > 2:
            inside &= ~(blank[1:1 + n] | blank[last - 1:last - 1 + n])
        yield code, inside, np.float32(DECAY ** (last - 2))


def _norm(length: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector when no triple repeats."""
    squares = sum(np.maximum(length - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in STEPS)
    return np.sqrt(np.maximum(squares, 1.0))


def _word_scores(ids: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and score of each word in a run of character classes."""
    value = np.zeros(len(ids), dtype=np.float32)
    for code, inside, decay in _triples(ids):
        value += np.where(inside, weight[code], 0) * decay
    letters = ids != 0
    starts = np.flatnonzero(letters & ~np.concatenate([[False], letters[:-1]]))
    if not len(starts):
        return starts, np.zeros(0)
    length = np.add.reduceat(letters, starts, dtype=np.int64)
    return starts, np.add.reduceat(value, starts) / _norm(length)


def _features(strings: list[str], classes: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Products of words with each column of ``basis`` (triples by columns)."""
    out = np.zeros((len(strings), basis.shape[1]), dtype=np.float32)
    for at in range(0, len(strings), 2000):
        part = strings[at:at + 2000]
        ids = classes[np.frombuffer(" ".join(part).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(part)), [len(w) + 1 for w in part])[:-1]
        ids, owner = ids[ids != SIGN], owner[ids != SIGN]
        length = np.bincount(owner, ids != 0, len(part))
        for code, inside, decay in _triples(ids):
            np.add.at(out, at + owner[inside], basis[code[inside]] * decay)
        out[at:at + 2000] /= _norm(length)[:, None]
    return out


def _landmark_basis(landmarks: list[str], classes: np.ndarray) -> np.ndarray:
    """Feature vectors of the landmarks, as columns."""
    basis = np.zeros((CLASSES**3, len(landmarks)), dtype=np.float32)
    for j, word in enumerate(landmarks):
        ids = classes[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        ids = ids[ids != SIGN]
        for code, inside, decay in _triples(ids):
            np.add.at(basis[:, j], code[inside], decay)
        basis[:, j] /= _norm(np.array([len(ids)]))[0]
    return basis


def _svm(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Primal Newton steps for a linear machine with squared hinge loss; the last column is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y) * cost
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * share[active, None]
        new = np.linalg.solve(np.eye(len(w)) + x[active].T @ a, a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(docs: DataFrame, labels: DataFrame, *, text: str = "text", toxic: str = "toxic", key: str = "doc_id", most_docs: int = 3000,
        landmarks: int = 160, rounds: int = 5, seed: int = 3) -> ToxicityModel:
    """Learn from about ``most_docs`` labelled documents, half of them toxic where there are enough.

    A toxic document is known only as a whole, so the machine also finds the
    words that make it toxic: those common in toxic documents and in no clean
    one, and in each round the one it scores highest. Words of clean documents
    are the other class, and each round adds those that it mistakes most. The
    kernel is approximated through landmark words (Nyström). Other documents
    of the sample turn a document's highest word score into a probability.

    ``labels`` has the key and the label of documents; one labelled both ways
    counts as toxic. The sample is drawn from the labels alone, so that only
    its texts are moved. Rows without key, text or label teach nothing. Without both labels every
    document scores 0.
    """
    known = (labels.where(F.col(key).isNotNull() & F.col(toxic).isin(0, 1))
             .groupBy(F.col(key).alias("key")).agg(F.max(F.col(toxic).cast("int")).alias("toxic"))
             .withColumn("draw", F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.lit(1_000_003)) / 1_000_003))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    classes = _classes()
    model = ToxicityModel(classes, np.zeros(CLASSES**3, np.float32), offset=-20.0)
    if len(sizes) < 2:
        return model
    share = F.when(F.col("toxic") == 1, most_docs / 2 / sizes[1]).otherwise(most_docs / 2 / sizes[0])
    drawn = known.where(F.col("draw") < share).withColumn("fits", F.col("draw") < share * 0.7)
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    # The drawn keys are at most about ``most_docs``, whatever the size of the corpus.
    sample = stored(texts.join(F.broadcast(stored(drawn, "drawn-labels")), "key"), "labelled-sample")
    seen = sample.where("fits").select("key", "toxic", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    seen = seen.where(F.length("word").between(3, OVERLAP))
    bad = seen.where("toxic = 1").select("key", "word").toPandas()
    good = seen.where("toxic = 0").groupBy("word").count().orderBy(F.xxhash64("word")).toPandas()
    if bad.empty or good.empty:
        return model

    clean = good["word"].tolist()
    in_bad = bad.groupby("word")["key"].size()
    in_good = good.set_index("word")["count"].reindex(in_bad.index).fillna(0)
    odds = np.log(in_bad + 0.5) - np.log(in_good + 0.5)
    bad["score"] = bad["word"].map(odds)
    common = in_bad[(in_bad >= max(3, 0.05 * bad["key"].nunique())) & (in_good == 0)].index
    typical = bad.loc[bad["word"].isin(common), "word"]
    rng = np.random.default_rng(seed)
    negatives = set(rng.choice(clean, min(len(clean), 6000), replace=False).tolist())
    for _ in range(rounds):
        witness = pd.concat([typical, bad.loc[bad.groupby("key")["score"].idxmax(), "word"]])
        frequent = witness.value_counts()
        others = sorted(negatives - set(frequent.index))
        chosen = frequent.index[:landmarks // 2].tolist()
        chosen += rng.choice(others, min(len(others), landmarks - len(chosen)), replace=False).tolist()
        basis = _landmark_basis(chosen, classes)
        value, vector = np.linalg.eigh(_features(chosen, classes, basis).astype(np.float64))
        large = value > 1e-4 * value.max()
        project = vector[:, large] / np.sqrt(value[large])
        strings = witness.tolist() + others
        y = np.repeat([1.0, -1.0], [len(witness), len(others)])
        w = _svm(_features(strings, classes, basis) @ project, y, cost=1.0)
        # The machine is linear in the triples themselves, so scoring needs no landmarks.
        model.weight, model.bias = basis @ (project @ w[:-1]).astype(np.float32), float(w[-1])
        del basis  # the largest array here; the next round builds its own
        bad["score"] = _features(bad["word"].tolist(), classes, model.weight[:, None])[:, 0]
        mistaken = _features(clean, classes, model.weight[:, None])[:, 0]
        negatives |= {clean[i] for i in np.argsort(-mistaken)[:1000]}

    scored = _highest(sample.where("NOT fits").select("text", "toxic"), model).select("highest", "toxic").toPandas()
    _calibrate(model, scored["highest"].to_numpy(), scored["toxic"].to_numpy())
    return model


def _calibrate(model: ToxicityModel, highest: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression of the label on the highest word score, both labels counting alike."""
    if len(set(toxic.tolist())) < 2:
        model.slope, model.offset = 4.0, 0.0
        return
    x = np.stack([highest, np.ones(len(highest))], 1)
    share = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum()) * len(toxic)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (toxic - p)) - 0.05 * w
        w = w + np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), gradient)
    model.slope, model.offset = float(w[0]), float(w[1])


def _highest(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``highest``, the decision value of the most toxic word; -2 without words."""

    @F.pandas_udf("double")
    def highest(texts: pd.Series) -> pd.Series:
        most = np.full(len(texts), -2.0)
        for chars, owners, runs in pieces(texts, OVERLAP):
            ids = model.classes[chars]
            letters = ids != SIGN
            starts, scores = _word_scores(ids[letters], model.weight)
            run = np.searchsorted((np.cumsum(letters) - letters)[runs], starts, side="right") - 1
            edges = np.flatnonzero(np.diff(run, prepend=-1))
            if len(edges):
                np.maximum.at(most, owners[run[edges]], np.maximum.reduceat(scores, edges) + model.bias)
        return pd.Series(most)

    return docs.withColumn("highest", highest(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a whole text is toxic.

    A document is as toxic as its most toxic word. Null and empty texts score
    like texts without any toxic word. Columns named ``score`` or ``highest``
    are replaced; repeated rows agree.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("score", "highest")])
    scored = _highest(docs.select(row.alias("row"), F.col(text).alias("text")), model)
    score = 1 / (1 + F.exp(-(F.col("highest") * model.slope + model.offset)))
    return scored.select("row.*", score.alias("score"))


ship_by_value(__name__)
