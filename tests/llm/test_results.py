"""Results of the operators against brute force, exact laws or held-out labels."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hexledger.llm import (attention, decontamination, embeddings, language_id, language_model, line_dedup, mixing,
                           queries, secrets, simhash, toxicity, wordhash)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    return {r["doc_id"]: r for r in rows}


def _components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def _fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, sample_dir, texts):
    prints = {i: _fingerprint(r["text"]) for i, r in texts.items()}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    label = _components(prints, linked)
    found = queries.near_duplicate_documents(spark, sample_dir).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {
        (i, f"{p:016x}", label[i]) for i, p in prints.items()}


def test_fingerprint_tree_loses_no_link(spark, monkeypatch):
    """A dense cluster and scattered fingerprints, cut into many small leaves and blocks."""
    monkeypatch.setattr(simhash, "LEAF", 40)
    rng = np.random.default_rng(1)
    near = [0x1234567890ABCDEF ^ sum(1 << int(b) for b in rng.choice(62, 2)) for _ in range(400)]
    prints = np.unique(np.array(near + [int(x) for x in rng.integers(0, 2**63, 600)], dtype=np.int64))
    linked = [(int(a), int(b)) for a, b in itertools.combinations(prints, 2) if (int(a) ^ int(b)).bit_count() <= 2]
    edges = simhash._links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), 2).collect()
    ids = [int(p) for p in prints]
    assert _components(ids, linked) == _components(ids, [(r["u"], r["v"]) for r in edges])


def test_comparisons_do_not_grow_with_the_table(spark, monkeypatch):
    """Leaves of unrelated fingerprints hold about as many rows at every size."""
    tables = {}
    write = simhash.stored
    monkeypatch.setattr(simhash, "stored", lambda df, name: tables.setdefault((len(tables), name), write(df, name)))
    monkeypatch.setattr(simhash, "LEAF", 50)
    each = []
    for n in (4000, 64000):
        tables.clear()
        simhash._links(spark.range(n).select(F.xxhash64("id").alias("fingerprint")), 2)
        leaves = next(t for (_, name), t in tables.items() if name == "fingerprint-leaves").groupBy("leaf").count()
        each.append(leaves.agg(F.sum(F.col("count") ** 2)).first()[0] / n)
    assert each[1] < 1.5 * each[0]


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 60)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 32))
    vectors = np.concatenate([centres[rng.integers(0, 30, 500)] + 0.2 * rng.standard_normal((500, 32)),
                              rng.standard_normal((200, 32))]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    links = np.array([r["n_links"] for r in found.orderBy("vec_id").collect()])
    assert (links <= near.sum(1)).all()
    assert links.sum() >= 0.99 * near.sum()


def test_secrets():
    # Made-up credentials for this test.
    key = "q7Zp2LxV9bTn4KfRw8Yc"
    text = f"PassWord = 'hunter22' token:abc {'AKIA' + 'Z7' * 8} {'0f' * 12} see {key}, not internationalization-of-things"
    n_assign, n_access, n_hex, _, spans = secrets.scan(text)
    assert (n_assign, n_access, n_hex) == (1, 1, 1)
    assert spans.startswith("assign:0:20,access:32:52,hex:53:77,entropy:82:")
    assert secrets.scan("abcdefghijklmnopqrstuvwxyz 123e4567-e89b-12d3-a456-426614174000")[4] == ""


def test_known_secrets_of_all_documents(spark, sample_dir, texts):
    """Counts and digest against patterns run over each whole text; the listed spans hold the known ones."""
    value = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in queries.secrets_found(spark, sample_dir).collect():
        text = texts[r["doc_id"]]["text"] or ""
        spans = [[m.span() for m in value.finditer(text) if len(m[1]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [len(own) for own in spans]
        listed = sorted((a, kind, b) for kind, own in enumerate(spans) for a, b in own)
        listed = [f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in listed]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if s and not s.startswith("entropy")] == listed


def test_random_keys_of_every_alphabet():
    """Made-up keys, and names that only look like keys."""
    rng = np.random.default_rng(6)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for alphabet in (lower + digits, upper + digits, lower + upper, lower + upper + digits):
        for length in (20, 32, 40):
            keys = ["".join(rng.choice(list(alphabet), length)) for _ in range(500)]
            assert sum("entropy:" in secrets.scan(f"see {key} there")[4] for key in keys) >= 0.95 * len(keys)
    for name in ("getCustomerNameFromDatabase", "org.example.ReportBuilder.makeMonthlySummary",
                 "Donaudampfschifffahrtsgesellschaft", "internationalization2024"):
        assert secrets.scan(name)[4] == ""


def test_entropy_windows_match_recounting():
    run = "aaaaaaaaaabcdefghij0123456789zzzzzzzzzzzzzzzzzzzzzzzzqwertyuiopasdfghjkl"
    covered = set()
    for i in range(len(run) - 19):
        counts = Counter(run[i:i + 20]).values()
        if -sum(c / 20 * math.log2(c / 20) for c in counts) >= 3.8:
            covered |= set(range(i, i + 20))
    assert covered == {i for a, b in secrets.random_runs(run, 3.8) for i in range(a, b)}


def test_mix_reaches_targets(spark, sample_dir):
    rows = queries.mixed_sources(spark, sample_dir).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
    level, weight = 0.0, {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
    capped = set()
    while True:  # raise the level until no further source stops at twice its size
        level = ((1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped))
                 / sum(w for s, w in weight.items() if s not in capped))
        more = {s for s in sizes if weight[s] * level > 2 * sizes[s]} - capped
        if not more:
            break
        capped |= more
    taken, largest = Counter(), Counter()
    for r in rows:
        assert r["target"] == pytest.approx(min(2 * sizes[r["source"]], weight[r["source"]] * level))
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    targets = {r["source"]: r["target"] for r in rows}
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in sizes)


def test_better_documents_are_taken_more(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"),
                                    F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.2).alias("quality"))
    mixed = mixing.mix_sources(docs, size=F.lit(10), quality=F.col("quality"), share=0.5)
    taken = {r["quality"]: r["n"] for r in mixed.groupBy("quality").agg(F.sum("copies").alias("n")).collect()}
    assert taken[1.0] + taken[0.2] == 2000 and taken[1.0] > 2 * taken[0.2]


def test_shards_match_the_mixture(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    per_shard = Counter(r["shard"] for r in rows)
    assert set(per_shard) == set(range(24)) and max(per_shard.values()) - min(per_shard.values()) <= 1
    by_source = Counter((r["source"], r["shard"]) for r in rows)
    for source, n in Counter(r["source"] for r in rows).items():
        assert all(abs(by_source[source, k] - n / 24) <= 2 for k in range(24))


def test_languages_of_held_out_documents(spark, sample_dir, texts):
    held = [r for r in queries.document_languages(spark, sample_dir).collect() if r["held_out"]]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in held)
    right = [r["lang_pred"] == texts[r["doc_id"]]["lang"] for r in held if texts[r["doc_id"]]["lang"]]
    assert sum(right) >= 0.95 * len(right)


def test_languages_with_many_letters(spark):
    """Invented languages of 600 letters each; the third has the letters met most often."""
    rng = np.random.default_rng(8)
    first = {"a": 0x4E00, "b": 0x5E00, "c": 0x6E00}
    write = lambda lang, n: " ".join("".join(chr(first[lang] + c) for c in rng.integers(0, 600, 4)) for _ in range(n))
    rows = [(i, lang, write(lang, 400 if lang == "c" else 100)) for i, lang in enumerate("abc" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language_id.identify(docs, language_id.fit(docs)).collect()
    assert all(r["lang"] == r["lang_pred"] and not r["rejected"] for r in found)


def test_cuts_change_no_probability(monkeypatch):
    """Long texts in blocks of 300 bytes between short ones."""
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 99, n)) for n in (3, 900, 0, 5, 250, 1)] + [None, " " * 900 + "end"]
    subwords = language_model.Subwords(open(language_model.default_tokenizer(), "rb").read())
    counts = np.zeros(subwords.pieces.vocab_size(), np.int64)
    for block in wordhash.word_blocks(texts):
        np.add.at(counts, subwords.encode(block)[0], 1)
    model = attention.untrained(counts, counts)
    model.weights["class"] = rng.standard_normal(model.weights["class"].shape).astype(np.float32)

    def scores(size):
        monkeypatch.setattr(language_model, "word_blocks", lambda texts: wordhash.word_blocks(texts, size))
        sums = np.zeros(len(texts))
        for block, ids, count, lead in language_model._in_context(texts, subwords):
            part = np.concatenate([np.zeros(len(lead), np.int64), np.repeat(block.part, count)])
            by_token = model.log_probs(np.concatenate([lead, ids]), part, subwords.end)[len(lead):]
            np.add.at(sums, block.owner[part[len(lead):]], by_token)
        return sums

    assert scores(300) == pytest.approx(scores(1 << 20), rel=1e-5)


def test_base_probabilities(spark, sample_dir, texts):
    tokens = {i: [*WORD.findall((r["text"] or "").translate(LOWER)), None] for i, r in texts.items()}
    counts = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for t in own)
    total = sum(counts.values())
    for r in queries.document_probabilities(spark, sample_dir).collect():
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert r["base_score"] == pytest.approx(base)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert -math.inf < r["score"] < 0


def test_word_order_reaches_the_score(spark):
    """Made-up texts in which each of 300 words has one successor."""
    rng = np.random.default_rng(5)
    tokenizer = open(language_model.default_tokenizer(), "rb").read()
    pieces = language_model.Subwords(tokenizer).pieces
    whole = [w for w in (pieces.id_to_piece(i) for i in range(3000, 9000)) if w[1:].isascii() and w[1:].isalpha()
             and w[0] == "\u2581" and w.islower() and len(pieces.encode(w[1:])) == 1]
    words = [w[1:] for w in whole[:300]]
    follow = lambda start, n: [words[(start + i) % 300] for i in range(n)]
    docs = spark.createDataFrame([(i, " ".join(follow(int(rng.integers(300)), 60))) for i in range(3000)],
                                 "doc_id long, text string")
    model = language_model.fit_attention(docs, tokenizer)
    tried = [(0, " ".join(follow(20, 100))), (1, " ".join(rng.permutation(follow(20, 100))))]
    scored = language_model.score_texts(spark.createDataFrame(tried, docs.schema), language_model.count_words(docs),
                                        model, tokenizer)
    right, mixed = (r["score"] / 100 for r in scored.orderBy("doc_id").collect())
    assert right > -0.5 and mixed < -2


def test_gapped_insults(spark):
    """Invented sentences: an insult is found when signs or letters are inserted."""
    rng = np.random.default_rng(4)
    syllables = ["ba", "re", "tol", "min", "su", "ka", "ven", "dor", "pli", "ost"]
    clean = [" ".join("".join(rng.choice(syllables, 3)) for _ in range(12)) for _ in range(400)]
    rows = [(i, t + " you dimwit" * (i % 2), i % 2) for i, t in enumerate(clean)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    tried = ["dimwit", "dim-wit", "d.i.m.w.i.t", "dimxwit", "Dimwít", "balance", "tolmin", ""]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tried)), "doc_id long, text string"), model)
    assert [r["score"] >= 0.5 for r in scored.orderBy("doc_id").collect()] == [True] * 5 + [False] * 3


def test_seeds_find_every_changed_stretch():
    for changed in itertools.combinations(range(12), 2):
        assert any(all(at + k not in changed for k in seed)
                   for seed in decontamination.SEEDS for at in range(12 - seed[-1]))


def test_short_benchmark_items(spark):
    """Items of 5 words match exactly, those of 6 to 8 with any one word changed; documents of 20,000 words hold them."""
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(4, 9)]
    docs = [(100 * n + k, " ".join("changed" if i == k else w for i, w in enumerate(text.split()))) for n, text in items for k in range(n + 1)]
    docs += [(1, "long " * 20000 + items[1][1] + " text" * 20000), (2, "long " * 20000)]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                                    spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 5), (505, 5)} | {(100 * n + k, n) for n in (6, 7, 8) for k in range(n + 1)}


def test_large_benchmarks_are_joined_by_shuffle(spark):
    """Nothing but the marks is sent to all tasks, and texts of 20,000 words stay out of the join."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        words = [f"w{i}" for i in range(20000)]
        docs = spark.createDataFrame([(n, " ".join(words[n:] + words[:n])) for n in range(4)], "doc_id long, text string")
        items = spark.createDataFrame([(n, " ".join(words[50 * n:50 * n + 40])) for n in range(300)], "item_id long, text string")
        found = decontamination.find_benchmark_passages(docs, items)
        assert found.select("doc_id", "item_id").distinct().count() == 1200
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_benchmark_passages_with_substitutions(spark):
    item = [f"w{i}" for i in range(20)]
    docs = []
    for n, changed in enumerate(itertools.combinations(range(4, 16), 3)):
        words = [f"x{i}" if i in changed else w for i, w in enumerate(item)]
        docs.append((n, " ".join(["before"] * (n % 7) + words + ["after"])))
    docs += [(1000, " ".join(item[:11])), (1001, " ".join(w + "y" for w in item))]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(5, " ".join(item).upper())], "item_id long, text string")).collect()
    expected = set()
    for n, text in docs:
        words = text.split()
        for start in range(-19, len(words)):
            same = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(item)]
            inside = [0 <= start + i < len(words) for i in range(20)]
            if any(sum(same[i:i + 12]) >= 10 and all(inside[i:i + 12]) for i in range(9)):
                expected.add((n, start, sum(same)))
    assert {(r["doc_id"], r["start"], r["matched"]) for r in found} == expected


def test_repeated_passages(spark, sample_dir, texts):
    seen, expected = {}, {}
    for i in sorted(texts):
        lines = (texts[i]["text"] or "").split("\n") if texts[i]["text"] is not None else []
        full = [k for k, line in enumerate(lines) if line.strip(" ")]
        spans = [full[k:k + 3] for k in range(len(full) - 2)] if len(full) >= 3 else [full] * bool(full)
        size = {k: len(WORD.findall(lines[k])) for k in full}
        spans = [(len(full) < 3, span) for span in spans]
        spans += [(False, full[k:k + n]) for n in (1, 2) for k in range(len(full) - n + 1)
                  if sum(size[x] for x in full[k:k + n]) >= 50]
        covered = set()
        for short, span in spans:
            window = (short, *(lines[k].strip(" ") for k in span))
            if seen.setdefault(window, (i, span)) != (i, span):
                covered |= set(span)
        expected[i] = (sorted(covered), "\n".join(x for k, x in enumerate(lines) if k not in covered))
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for r in line_dedup.remove_repeated_passages(docs).collect():
        assert (r["removed"], r["text"] or "") == expected[r["doc_id"]]


def test_long_lines_between_different_ones(spark):
    long = " ".join(f"w{i}" for i in range(60))
    half = [" ".join(f"{c}{i}" for i in range(30)) for c in "ab"]
    docs = [(1, f"one\n{long}\ntwo\n{half[0]}\n{half[1]}"), (2, f"three\n{long}\nfour"), (3, long),
            (4, f"five\n{half[0]}\n{half[1]}\nsix"), (5, f"seven\n{half[0]}\neight")]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r["doc_id"]: r["removed"] for r in found.collect()} == {1: [], 2: [1], 3: [0], 4: [1, 2], 5: []}
