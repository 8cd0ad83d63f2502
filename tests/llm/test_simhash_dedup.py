import random

import numpy as np
import xxhash

from teamusage.llm.links import vantage_shards
from teamusage.llm.simhash_dedup import drop_near_duplicates, simhash_groups

SCHEMA = "doc_id long, text string, bits int, root string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] is not group[j]:
                both = group[i] | group[j]
                group.update(dict.fromkeys(both, both))
    return {i: min(g) for i, g in group.items()}


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One two", "ONE  two", "É é Ü", "x " * 20_000]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(60, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_brute_force_over_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i * 3 + 1, t, 1, "a") for i, t in enumerate(texts)]
    got = {r.id: (r.bits % 2**64, r.component_id) for r in simhash_groups(
        spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {i: b for i, (b, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == plain_groups(prints)
    assert len({c for _, c in got.values()}) < len(texts) - 10


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(5, text, 1, "a"), (2, text, 1, "a"), (2, text, 1, "a"), (None, text, 1, "a"), (9, "other words", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 9, None]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_vantage_tree_meets_every_close_pair_once():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    bits = np.repeat(centres, 40) ^ (np.uint64(1) << rng.integers(0, 64, 800).astype(np.uint64))
    bits = np.concatenate([bits, rng.integers(0, 1 << 63, 400, dtype=np.uint64)])
    met, compared, leaves = np.zeros((1200, 1200), int), 0, 0
    for homes, guests in vantage_shards(bits, np.arange(1200), 4):
        met[np.ix_(homes, homes)] += 1
        met[np.ix_(homes, guests)] += 1
        met[np.ix_(guests, homes)] += 1
        compared, leaves = compared + len(homes) * (len(homes) / 2 + len(guests)), leaves + 1
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    assert near.sum() > 30_000 and (met[near] == 1).all() and met.max() == 1
    assert leaves > 4 and compared < 0.8 * 1200 * 1200 / 2
