"""Scoring of documents by a language model of subwords and corpus word counts."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexledger.functions.shipping import ship_by_value
from hexledger.llm.attention import STRIDE, AttentionModel, Steps, untrained
from hexledger.llm.wordhash import END, Words, word_blocks
from hexledger.storage import stored

#: At most this many frequent words are sent to all tasks (16 bytes each).
FREQUENT = 1 << 18

#: The weight of a word's corpus frequency in its probability; the rest is that of its subwords in context.
TRUST = 0.1

#: The log probability below which a word's subwords no longer count, far within a double's range.
LEAST = -600.0

#: Words whose subwords a task remembers.
REMEMBERED = 1 << 18

#: Subwords in a task's first and in its largest training step; each is a tenth larger than the one before.
STEP, LARGEST = 500, 1 << 15

#: Trained weights that the driver adds up itself; more are first added in tasks.
SUMS = 16


@dataclass
class WordCounts:
    """Counts of all words of the training texts, by hash; one end of text counts as a word."""

    table: DataFrame  #: word, n
    tokens: int
    distinct: int


def count_words(docs: DataFrame, *, text: str = "text") -> WordCounts:
    """Count the words of all texts; tasks add up their own before anything is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [np.unique(block.hash, return_counts=True) for block in word_blocks(batch["text"])]
            if parts:
                word, row = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
                n = np.bincount(row, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pd.DataFrame({"word": word, "n": n})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word long, n long")
    table = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return WordCounts(table, int(total[0]), int(total[1]))


class Subwords:
    """Subword ids of words, remembered by hash while a task runs."""

    def __init__(self, tokenizer: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
        self.end = self.pieces.eos_id()
        self.known: dict[int, np.ndarray] = {}

    def ends(self, count: np.ndarray) -> np.ndarray:
        """Which subwords are the last of their word, given how many each word has."""
        last = np.zeros(count.sum(), dtype=np.int32)
        last[np.cumsum(count) - 1] = 1
        return last

    def encode(self, block: Words) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all words in order, and how many each word has."""
        unique, first, row = np.unique(block.hash, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        hashes = unique.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self.known]
        spans = zip(block.start[first[new]].tolist(), block.end[first[new]].tolist(), strict=True)
        strings = [block.blob[a:b] for a, b in spans]
        ids = self.pieces.encode([s.decode("utf-8", "replace") for s in strings], num_threads=1)
        for i, string, found in zip(new, strings, ids, strict=True):
            self.known[hashes[i]] = [self.end] if string == END else found or [self.pieces.unk_id()]
        mine = [self.known[h] for h in hashes]
        length = np.fromiter(map(len, mine), np.int64, len(mine))
        pool = np.fromiter(chain.from_iterable(mine), np.int32, length.sum())
        count = length[row]
        begin = (np.cumsum(length) - length)[row]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return pool[np.repeat(begin, count) + within], count


def _in_context(texts: Iterable[str | None], subwords: Subwords) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of words with their subword ids, how many each word has, and what comes before the block.

    Where a long text goes on from the block before, that is its last subwords
    there. They begin where a window of the uncut text does, so that the model sees
    the same as without the cut. Otherwise it is empty.
    """
    tail, of = np.zeros(0, np.int32), -1
    for block in word_blocks(texts):
        if not len(block.hash):  # nothing but blanks
            continue
        ids, count = subwords.encode(block)
        lead = tail if block.owner[0] == of else tail[:0]
        final = int(count[block.part == len(block.owner) - 1].sum()) + (len(lead) if len(block.owner) == 1 else 0)
        before = np.concatenate([lead, ids])
        tail, of = before[len(before) - final + max(final // STRIDE - 2, 0) * STRIDE:], block.owner[-1]
        yield block, ids, count, lead


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fit_attention(docs: DataFrame, tokenizer: bytes, *, text: str = "text", key: str = "doc_id",
                  rounds: int = 4, rate: float = 0.05, seed: int = 7) -> AttentionModel:
    """Train the subword model on all texts, dealt over ``rounds`` by a hash of ``key``.

    In each round every task takes training steps of its own on its texts, from
    the weights of the round before. The driver then averages the weights of
    all tasks by the subwords they learned from ("local SGD", Stich, 2019). Its
    work depends on the number of rounds and of distinct subwords, not on the
    size of the corpus. Null texts are passed over, repeated rows count each
    time, and without any text every subword is unseen.
    """
    spark = docs.sparkSession
    subwords = Subwords(tokenizer)
    dealt = docs.where(F.col(text).isNotNull()).select(
        F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(rounds)).cast("int").alias("round"),
        F.col(text).alias("text"))
    encoded = stored(dealt.mapInPandas(_encoder(tokenizer), "tokens array<int>, round int"), "subwords", by="round")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(0, np.int64)
        for batch in batches:
            tokens = np.concatenate(batch["tokens"].to_numpy())
            more = np.bincount(tokens[tokens >= 0], minlength=len(n))
            more[:len(n)] += n
            n = more
        yield pd.DataFrame({"token": np.flatnonzero(n), "n": n[n > 0]})

    counted = encoded.select("tokens").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    counts = np.zeros(2 * subwords.pieces.vocab_size(), np.int64)
    counts[found["token"].to_numpy(np.int64)] = found["n"]
    model = untrained(*counts.reshape(-1, 2).T)
    for number in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        part = encoded.where(F.col("round") == number).select("tokens")
        slower = min(1, 2 * (1 - number / rounds))
        trained = part.mapInPandas(_train(shared, subwords.end, rate * slower), "n long, weights binary")
        if part.rdd.getNumPartitions() > SUMS:
            trained = trained.repartition(SUMS).mapInPandas(_added, trained.schema)
        for total in _added([trained.toPandas()]):
            model.set_weights(np.frombuffer(total["weights"][0], np.float32) / np.float32(total["n"][0]))
        shared.destroy()
    return model


def _encoder(tokenizer: bytes):
    """Subwords of each part of a text, with the text's round: twice the id, plus one at the end of a word.

    Where a long text was cut, the next part begins with those before the cut, as negative numbers.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = Subwords(tokenizer)
        for batch in batches:
            dealt = batch["round"].to_numpy()
            for block, ids, count, lead in _in_context(batch["text"], subwords):
                length = np.bincount(block.part, count, len(block.owner)).astype(np.int64)
                length[0] += len(lead)
                marked = np.concatenate([~(2 * lead), 2 * ids + subwords.ends(count)])
                yield pd.DataFrame({"tokens": np.split(marked, np.cumsum(length)[:-1]), "round": dealt[block.owner]})

    return encode


def _train(shared: Broadcast, end: int, rate: float):
    """Take steps on a task's texts; gives the weights times the number of subwords learned from."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, n, size = shared.value.copy(), 0, float(STEP)
        steps = Steps(model, rate)
        for batch in batches:
            length = batch["tokens"].map(len).to_numpy()
            marked = np.concatenate(batch["tokens"].to_numpy())
            own = marked >= 0
            tokens = np.where(own, marked, ~marked) // 2
            part = np.repeat(np.arange(len(batch)), length)
            at = 0
            while at < len(tokens):
                # A step looks back at what the one before has learned.
                span = slice(max(at - STRIDE, 0), at + int(size))
                learned = own[span].copy()
                learned[:at - span.start] = False
                if learned.any():
                    steps.take(model.gradient(tokens[span], part[span], end, learned), int(learned.sum()))
                at, size = span.stop, min(size * 1.1, LARGEST)
            n += int(own.sum())
        if n:
            yield pd.DataFrame({"n": [n], "weights": [(model.all_weights() * np.float32(n)).tobytes()]})

    return train


def _added(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, n = np.float32(0), 0
    for batch in batches:
        for weights in batch["weights"]:
            total = total + np.frombuffer(weights, np.float32)
        n += int(batch["n"].sum())
    if n:
        yield pd.DataFrame({"n": [n], "weights": [total.tobytes()]})


def score_texts(docs: DataFrame, counts: WordCounts, model: AttentionModel, tokenizer: bytes, *,
                text: str = "text", smoothing: float = 0.1) -> DataFrame:
    """Add log10 probabilities of whole texts.

    ``n_tokens`` counts a text's words and its end, and ``n_known`` those that
    occur in the training texts. ``base_score`` sums smoothed log frequencies
    of words. ``score`` is the model's: each word has its corpus frequency
    with weight ``TRUST`` and, with the rest, the probability of its subwords
    after those before them, from overlapping windows of causal
    self-attention, and that the word ends with the last of them. Columns of
    those names are replaced. Null and empty texts
    consist of their end. Long texts are worked on in blocks, which changes no
    probability. The text itself is left out of the result.

    Frequent words are looked up in each task. The others leave it one by one
    and meet their counts in a join, so no task holds the whole vocabulary.
    """
    added = ("n_tokens", "n_known", "base_score", "score")
    spark = docs.sparkSession
    sizes = counts.table.groupBy(F.floor(F.log2("n")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    held, least = 0, 2**63 - 1
    for row in sizes:
        held += row["count"]
        if held > FREQUENT:
            break
        least = 2 ** int(row["bits"])
    frequent = counts.table.where(F.col("n") >= least).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["n"].to_numpy()))
    total = max(counts.tokens, 1)

    @F.pandas_udf("tokens long, known long, base double, mixed double, words array<long>, own array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, numbers = shared.value
        subwords = Subwords(tokenizer)
        for texts in batches:
            sums = {name: np.zeros(len(texts)) for name in ("tokens", "known", "base", "mixed")}
            rare = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for block, ids, count, lead in _in_context(texts, subwords):
                part = np.concatenate([np.zeros(len(lead), np.int64), np.repeat(block.part, count)])
                by_token = model.log_probs(np.concatenate([lead, ids]), part, subwords.end)[len(lead):]
                by_token += model.word_ends[subwords.ends(count), ids]
                own = np.add.reduceat(by_token, np.cumsum(count) - count, dtype=np.float64)
                n = np.zeros(len(own))
                if len(words):
                    at = np.minimum(np.searchsorted(words, block.hash), len(words) - 1)
                    n = np.where(words[at] == block.hash, numbers[at], 0)
                found, owner = n > 0, block.owner[block.part]
                mixed = np.log10(TRUST * n / total + (1 - TRUST) * np.exp(np.maximum(own, LEAST)))
                for name, values in (("known", found), ("base", np.log10(n + smoothing)), ("mixed", mixed)):
                    sums[name] += np.bincount(owner, np.where(found, values, 0), len(texts))
                sums["tokens"] += np.bincount(owner, minlength=len(texts))
                rare.append((owner[~found], block.hash[~found], own[~found]))
            owner, hashes, own = (np.concatenate(column) for column in zip(*rare, strict=True))
            cuts = np.searchsorted(owner, np.arange(1, len(texts)))
            yield pd.DataFrame(sums | {"words": np.split(hashes, cuts), "own": np.split(own, cuts)}).astype(
                {"tokens": np.int64, "known": np.int64})

    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (*added, text)])
    scored = stored(docs.select(kept.alias("kept"), F.monotonically_increasing_id().alias("row"),
                                score(text).alias("found")).select("kept", "row", "found.*"), "text-scores")
    n = F.coalesce("n", F.lit(0))
    mixed = n * TRUST / total + (1 - TRUST) * F.exp(F.greatest("rare_own", F.lit(LEAST)))
    rare = (scored.select(F.col("row").alias("of"), F.inline(F.arrays_zip("words", "own")).alias("word", "rare_own"))
            .join(counts.table, "word", "left").groupBy("of")
            .agg(F.count_if(n > 0).alias("rare_known"), F.sum(F.log10(n + smoothing)).alias("rare_base"),
                 F.sum(F.log10(mixed)).alias("rare_mixed")))
    scale = float(np.log10(counts.tokens + smoothing * (counts.distinct + 1)))
    plus = lambda name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
    return (scored.drop("words", "own").join(rare, F.col("row") == F.col("of"), "left")
            .select("kept.*", F.col("tokens").alias("n_tokens"), plus("known").alias("n_known"),
                    (plus("base") - F.col("tokens") * scale).alias("base_score"), plus("mixed").alias("score")))


ship_by_value(__name__)
