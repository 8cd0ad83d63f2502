import random

from teamusage.llm.syncmers import SPAN, fingerprint, fingerprints, likeness, likenesses


def text(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(words))


def test_likeness_follows_the_shared_part():
    a, b = text(1, 400), text(2, 400)
    print_a = fingerprint(a)
    assert likeness(print_a, print_a) == 1 and likeness(print_a, fingerprint(b)) < 0.02
    half = fingerprint(a[:len(a) // 2] + b[:len(a) // 2])
    assert 0.4 < likeness(print_a, half) < 0.6
    assert likeness(print_a, fingerprint("one more word " + a)) > 0.95
    edited = a.split()
    edited[100] = "other"
    assert likeness(print_a, fingerprint(" ".join(edited))) > 0.95


def test_anchors_do_not_depend_on_context():
    a, before, after = text(3, 200), text(4, 30), text(5, 30)
    inside = fingerprint(a)
    assert likeness(inside, fingerprint(before + a + after)) > 0.6


def test_odd_texts_have_fingerprints(spark):
    texts = [None, "", " ", "ab", "ab", "x" * (SPAN - 1), "x" * SPAN, "x" * 100_000, "é" * 500, text(9, 20_000)]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = docs.select("doc_id", fingerprints("text").alias("own")).withColumn("same", likenesses("own", "own")).collect()
    assert [r.own for r in rows] == [fingerprint(t) for t in texts]
    assert all(r.same == 1 for r in rows) and rows[0].own == rows[1].own == "" and rows[3].own == rows[4].own
    assert rows[3].own != rows[2].own
