from collections import Counter

import numpy as np
import pytest

from teamusage.llm.source_mix import Mix, permuted, shard_draws, source_targets

SCHEMA = "doc_id long, text string, source string, n_chars long, slot int, size string"


def docs_of(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(i % 37)) + "\n", None if i % 11 == 0 else f"s{i % 4}", 1, 7, "x")
            for i in range(400)]
    rows += [(3, "again twice", "s3", 1, 7, None)] * 2 + [(None, None, "s1", 1, 7, None), (5, "", "é", 1, 7, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def test_targets_stop_at_the_cap_and_deal_out_the_excess():
    assert source_targets([100, 10, 50], [3, 1, 2], 1.5, 2) == pytest.approx([132, 20, 88])
    assert source_targets([0, 0], [3, 1], 1.5, 2) == [0, 0]
    assert source_targets([], [], 1.5, 2) == []


def test_draws_add_up_and_permutations_hit_every_index():
    wanted = np.array([5000, 3, 0, 900])
    draws = shard_draws(wanted, 100, 1)
    assert draws.sum(axis=0).tolist() == wanted.tolist() and set(draws[:-1].sum(axis=1)) == {100}
    for size in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(size), size, 9).tolist()) == list(range(size))


def test_sources_meet_their_targets_and_no_document_goes_over_twice(spark):
    mix = Mix(docs_of(spark), block_words=16, shard_slots=50)
    rows = mix.taken().collect()
    assert len(rows) == 404
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source, r.target] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= 3 * 16
    assert sorted(map(str, rows)) == sorted(map(str, Mix(
        docs_of(spark).repartition(3), block_words=16, shard_slots=50).taken().collect()))


def test_texts_of_the_mix_are_the_words_that_it_counts(spark):
    docs = docs_of(spark)
    mix = Mix(docs, block_words=16, shard_slots=50)
    out = mix.texts()
    assert out.columns == ["shard", "slot", "doc_id", "text", "source", "n_chars", "size"]
    words, per_slot = Counter(), Counter()
    for r in out.collect():
        assert r.n_chars == len(r.text)
        words[r.doc_id] += len(r.text.split())
        per_slot[r.shard, r.slot] += len(r.text.split())
    counted = Counter()
    for r in mix.taken().collect():
        counted[r.doc_id] += r.taken
    assert +words == +counted and max(per_slot.values()) <= 16
    assert Mix(docs.limit(0)).texts().count() == 0 and Mix(docs.limit(0)).taken().count() == 0


@pytest.mark.parametrize("words", [[90, 5000], [300, 5000], [1, 7, 256, 9000]])
def test_small_sources_come_near_their_targets(spark, words):
    rows = [(i, "w " * n, f"s{i}", 1, 7, "x") for i, n in enumerate(words)]
    for r in Mix(spark.createDataFrame(rows, SCHEMA)).taken().collect():
        assert abs(r.taken - r.target) <= max(1, 0.3 * r.target) and r.taken > 0


def test_the_mix_does_not_depend_on_the_number_of_partitions(spark):
    got = []
    for partitions in ("8", "3"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        mix = Mix(docs_of(spark), block_words=16, shard_slots=50)
        got.append((sorted(map(str, mix.taken().collect())), sorted(map(str, mix.texts().collect()))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got[0] == got[1]
