import math
import random
from collections import Counter

import numpy as np
import pytest

from teamusage.llm.lm_score import Grams, chances, lm_scores, packed, unpacked
from teamusage.llm.ngram_trie import Trie, elias_fano, value_at


def test_elias_fano_returns_every_value():
    values = np.sort(np.random.default_rng(1).integers(0, 200_000, 5000))
    assert value_at(elias_fano(values), np.arange(5000)).tolist() == values.tolist()


def test_chances_of_all_symbols_add_up_to_one():
    stream = np.random.default_rng(2).integers(1, 9, 400).astype(np.uint64) ** 2
    sizes = np.array([150, 250])
    stream[[149, 399]] = 0  # the end of a text
    tries = []
    for level in (1, 2):
        grams = Grams(stream, sizes, level)
        tries.append(Trie(grams.contexts, grams.lasts, grams.count(np.ones(400, bool))))
    words = Counter(stream.tolist())
    for context in ([4, 9], [1, 1], [16], [], [500, 500]):
        total = 0
        for last in [*words, 7]:  # 7 stands for all unseen symbols, with a count of 1
            text = np.array([*context, last], np.uint64)
            counts = [np.array([words.get(x, 1) for x in text.tolist()]) * (text != 500)]
            for level, trie in enumerate(tries, 1):
                grams = Grams(text, np.array([len(text)]), level)
                counts.append(grams.spread(trie.count(grams.contexts, grams.lasts), len(text)))
            total += chances(counts, np.array([0]), 400)[-1]
        assert total == pytest.approx(1, abs=1e-9)


def test_ngrams_travel_in_few_bytes():
    """Contexts and last symbols of a text with common and rare words; as plain hashes they take 16 bytes."""
    stream = np.random.default_rng(5).zipf(1.3, 300_000) % 200_000 + 1
    for level in (1, 2):
        grams = Grams(stream.astype(np.uint64), np.array([200_000, 100_000]), level)
        contexts, lasts = np.diff(grams.contexts, prepend=np.uint64(0)), grams.lasts
        sent = packed(contexts, np.uint64), packed(lasts)
        assert sum(map(len, sent)) < 8 * len(lasts)
        assert np.cumsum(unpacked(sent[0], len(lasts), np.uint64), dtype=np.uint64).tolist() == grams.contexts.tolist()
        assert unpacked(sent[1], len(lasts)).tolist() == lasts.tolist()


def test_model_keeps_rare_ngrams_of_a_large_corpus(spark):
    """What two documents share is known however much other text there is."""
    rng = random.Random(4)
    said = [f"w{i}" for i in range(40)]
    shuffled = rng.sample(said, len(said))
    others = [(i, " ".join(rng.choices(["a", "b", "c", "d"], k=4000)), False) for i in range(10, 710)]
    rows = [(0, " ".join(said), False), (1, " ".join(said), False), (2, " ".join(said), True), (3, " ".join(shuffled), True)]
    docs = spark.createDataFrame(rows + others, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in lm_scores(docs).where("doc_id < 4").collect()}
    assert got[2].base_score == pytest.approx(got[3].base_score)
    assert got[2].score > got[3].score + 20


def test_scores_match_plain_counts_and_the_model_beats_them(spark):
    rng = random.Random(3)
    parts = ["an", "to", "ri", "mel", "os", "ka", "du"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    texts += [None, "", "AN an É é", "z" * 30_000]
    rows = [(i, t, i % 5 == 1, "x") for i, t in enumerate(texts)] + [(3, texts[3], False, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, words string").repartition(3)

    def tokens(text):
        return "".join(c.lower() if c.isascii() else c for c in text or "").split() + [""]

    counts = Counter(w for _, t, out, _ in rows if not out for w in tokens(t))
    n, floor = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    got = lm_scores(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - floor for w in words))
    held_out = [r for r in got if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    alike = {r.score for r in got if r.doc_id == 3}
    assert len(alike) == 1
    assert lm_scores(docs.withColumn("held_out", docs.doc_id >= 0)).count() == len(rows)
    assert lm_scores(docs.limit(0)).count() == 0
