"""Merkle manifest against a plain tree in Python. All rows are made up for the tests."""

import hashlib
import random

import pytest

from teamusage.llm import merkle_manifest as merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes, fan):
    """The root and, for each leaf, the digests before and after it on each level."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fan, len(nodes))) for i in range(0, len(nodes), fan)]
        for run in runs:
            for i in run:
                beside = ("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i))
                for leaf in spans[i]:
                    paths[leaf].append(beside)
        spans = [[leaf for i in run for leaf in spans[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def plain_check(rows, copy, fan):
    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0,
                                        plain_leaf(r)))
    langs = list(dict.fromkeys(r[2] for r in order))
    trees = [plain_tree([plain_leaf(r) for r in order if r[2] == lang], fan) for lang in langs]
    root, tops = plain_tree([t[0] for t in trees], fan)
    seen = {}
    for r in copy:
        seen[r[0]] = min(plain_leaf(r), seen.get(r[0], "g"))
    out = []
    for lang, (subroot, paths), top in zip(langs, trees, tops, strict=True):
        for row, path in zip([r for r in order if r[2] == lang], paths, strict=True):
            folded = seen.get(row[0])
            for before, after in path + top:
                folded = folded and sha(before + folded + after)
            out.append((row[0], plain_leaf(row), subroot, root, sha("".join(b + a for b, a in path + top)), folded,
                        folded == root))
    return out


def made_up_rows(sizes, seed):
    rng = random.Random(seed)
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            text = rng.choice(["same", "", None, "é" * rng.randint(1, 9), str(rng.random())])
            rows.append((len(rows) * 7 % 1009, rng.choice(["a", None]), lang, rng.choice([None, 1, 20]), text, "x"))
    rng.shuffle(rows)
    return rows


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("fan,levels,sizes", [
    (2, 10, {"en": 37, "de": 1, None: 2, "": 3, "é": 5}),
    (2, 2, {"en": 70, "de": 16, None: 17, "fr": 1, "Z": 4, "a": 5}),
    (3, 1, {"en": 29, "de": 9, "fr": 2, "es": 1}),
    (2, 3, {"en": 1}),
])
def test_matches_a_plain_tree(spark, monkeypatch, fan, levels, sizes):
    monkeypatch.setattr(merkle, "FAN", fan)
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", fan ** levels)
    rows = made_up_rows(sizes, len(sizes))
    copy = [(i, s, lang, n + 1 if n and i % 5 == 0 else n, t, x) for i, s, lang, n, t, x in rows if i % 11 != 3]
    got = merkle.verify(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(copy, SCHEMA))
    assert ordered(got.collect()) == ordered(plain_check(rows, copy, fan))


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 4)
    rows = made_up_rows({"en": 9, None: 3}, 2)
    rows += [rows[0], rows[0], (None, None, None, None, None, None), (rows[1][0], None, "en", 0, "x" * 300_000, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert ordered(merkle.verify(docs, docs).collect()) == ordered(plain_check(rows, rows, 2))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.manifest(docs).count() == 0 and merkle.verify(docs, docs).count() == 0
