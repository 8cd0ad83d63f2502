import random

from teamusage.llm.quality import score_quality


def made_up(i):
    """Plain words for even numbers, junk with symbols and repeats for odd ones."""
    rng = random.Random(i)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
    return " ".join(words) if i % 2 == 0 else " ".join([f"{w}$#" for w in words[:9]] * 5)


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, made_up(i), "a", "b") for i in range(400)] + [(900, None, "a", "b"), (900, "", None, "b"), (None, "x", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stats string, score string").repartition(4)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(7, None)], "doc_id long, quality int")
    out = score_quality(docs, labels, kept=("stats",))
    assert out.columns == ["doc_id", "stats", "score"]
    got = out.collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in got if r.doc_id and 200 <= r.doc_id < 900]
    assert sum(right) / len(right) > 0.97
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
