"""Filter audit against filters applied one after the other. All texts are made up for the tests."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from teamusage.llm import filter_audit as audit

SPACES = " \t\n\x0b\x0c\r"


def plain_fails(docs):
    """The letters that each row fails."""
    out = []
    for doc_id, _, text in docs:
        text = text or ""
        words = [w for w in "".join(" " if c in SPACES else c for c in text).split(" ") if w]
        fails = set()
        if len(words) < 100:
            fails.add("A")
        if 100 * len(set(words)) < 80 * len(words):
            fails.add("B")
        if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text):
            fails.add("C")
        if set(text) & set("#$%&*|"):
            fails.add("D")
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in docs):
            fails.add("E")
        out.append(fails)
    return out


def plain_audit(docs, labels):
    fails, out, shapley = plain_fails(docs), {}, Counter()
    for part in {lang or "" for _, lang, _ in docs}:
        rows = [(d, f) for d, f in zip(docs, fails, strict=True) if (d[1] or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                marks = [labels.get(d[0], (0, 0)) for d, _ in gone]
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in f for _, f in rows) - len(gone),
                    sum(f == {letter} for _, f in rows), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks))
                shapley[part, letter] += len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def made_up_docs():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["LOUD", "WORDS", "#tag", "ünï\x1cx", "a b"]
    texts = [None, "", " ", "A" * 9 + "b" * 81, "A" * 10 + "b" * 90, "cost $5"]
    for _ in range(60):
        size, kinds = rng.choice([5, 99, 100, 101, 300]), rng.choice([30, 400, 405])
        texts.append(rng.choice([" ", "\n", "\t "]).join(rng.choices(words[:kinds], k=size)))
    docs = [(i, rng.choice(["en", "de", None, ""]), t) for i, t in enumerate(texts)]
    docs += [(100 + i, rng.choice(["en", "fr"]), rng.choice(texts)) for i in range(80)]
    docs += [(None, "en", texts[7]), (3, "en", texts[3]), (-5, "de", texts[8]), (2**60, "en", texts[9])]
    return docs


def test_every_order_matches_filters_in_turn(spark):
    docs = made_up_docs()
    labels = {i: (i % 2, (i % 3) // 2) for i in range(0, 150, 2)} | {1: (None, None), 3: (1, None)}
    rows = [(i, lang, text, 7) for i, lang, text in docs]
    got = audit.filter_audit(
        spark.createDataFrame(rows, "doc_id long, lang string, text string, mask int").repartition(5),
        spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}
    assert found == plain_audit(docs, labels)


def test_sketch_clears_single_texts_and_never_a_repeated_one(spark):
    rng = np.random.default_rng(1)
    single = rng.integers(-2**63, 2**63 - 1, (30_000, 2))
    twice = rng.integers(-2**63, 2**63 - 1, (3_000, 2))
    rows = spark.createDataFrame([tuple(map(int, h)) for h in np.concatenate([single, twice, twice])],
                                 "high long, low long").repartition(7)
    sketch = audit.repeat_sketch(rows)
    assert audit.hit_again(twice, sketch).all()
    assert audit.hit_again(single, sketch).mean() < 0.05


@pytest.mark.parametrize("segments", [1, 4, 1024])
def test_slots_stay_in_one_segment(segments):
    slots = audit.text_slots(np.random.default_rng(2).integers(-2**63, 2**63 - 1, (500, 2)), segments)
    assert slots.min() >= 0 and slots.max() < segments << audit.SEGMENT_BITS
    assert (np.ptp(slots >> audit.SEGMENT_BITS, axis=1) == 0).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.filter_audit(docs, labels).count() == 0
