import random
from itertools import combinations

import numpy as np
import pytest

from teamusage.llm import links
from teamusage.llm.line_dedup import (
    MIN_WORDS,
    Lines,
    drop_repeated_lines,
    edits,
    edits_in_place,
    meeting_keys,
    partners,
    words_of,
)

LONG = "the quick brown fox jumps over the lazy dog near the old stone bridge at noon today"


def test_edits_equal_the_plain_table():
    rng = random.Random(8)
    for _ in range(300):
        a, b = ([rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 90))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert edits(a, b) == row[-1]


def test_edits_in_place_are_never_too_few():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (np.array([rng.randrange(3) for _ in range(rng.randint(1, 30))]) for _ in range(2))
        assert edits_in_place(a, b) >= edits(a.tolist(), b.tolist())
    line = np.arange(40)
    assert edits_in_place(line, np.delete(line, [7, 8])) == 2
    assert edits_in_place(line, np.where(line % 10 == 0, 99, line)) == 4


def test_lines_hash_the_same_words_wherever_they_stand(monkeypatch):
    texts = ["One, two\n\nthree\tFOUR", "", "ΣΑΣ\n谢谢 you", "four\r one two", "\n", "two one\none-two"]
    for piece in (1 << 18, 3):
        monkeypatch.setattr("teamusage.llm.line_dedup.PIECE", piece)
        found = Lines(texts)
        expected = [(i, n, words_of(line)) for i, text in enumerate(texts)
                    for n, line in enumerate(text.split("\n")) if words_of(line)]
        assert list(zip(found.text, found.number, found.size, strict=True)) == [(i, n, len(w)) for i, n, w in expected]
        for values, of in ((found.line, [tuple(w) for *_, w in expected]), (found.hashes, [w for *_, ws in expected for w in ws])):
            assert len(dict(zip(of, values, strict=True))) == len(set(values.tolist())) == len(set(zip(of, values.tolist(), strict=True)))
        assert found.says.tolist() == [2, 2, 1, 2, 3, 2, 2]


def test_keys_of_unlike_lines_lead_nowhere():
    """Made-up lines that share a rare pair of words in different places need no comparison."""
    rng = np.random.default_rng(4)
    lines = rng.integers(1, 1 << 60, (200, 40)).astype(np.uint64)
    lines[::2, 2:4] = lines[1::2, 30:32]
    lines[1] = np.where(np.arange(40) % 8 == 0, lines[1], lines[0])
    sizes = np.full(len(lines), 40)
    owner, keys, before, after = meeting_keys(lines.reshape(-1), sizes, np.full(1 << 10, 8, np.uint8))
    assert np.bincount(owner).max() <= 17
    place = (before << 8 | after).astype(np.uint64)
    met = partners((keys >> np.uint64(32)).astype(np.uint32), owner.astype(np.uint64) << np.uint64(16) | place)[1]
    assert set(met.tolist()) == {0, 1}


def test_first_of_similar_lines_stays(spark):
    edited = LONG.replace("noon", "dawn")
    rows = [
        (7, f"Own line number seven has words\n{LONG}\nshort one", "x"),
        (3, f"{edited}\n\nshort one\nanother line that nobody else has written down", "x"),
        (9, f"{LONG.upper()}!!", None),
        (None, LONG, "x"), (11, None, "x"), (12, "", "x"), (12, "", "x"),
        (13, "x" * 50_000 + " a b c d e", "x"),
        (20, "\n".join(["one line said again and again"] * 3), "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4)
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "row", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()}
    assert out.count() == len(rows)
    assert got[3] == (rows[1][1], 4, 0)
    assert got[7] == ("Own line number seven has words", 3, 2)
    assert got[9] == ("", 1, 1) and got[None] == ("", 1, 1)
    assert got[11] == (None, 0, 0) and got[12] == ("", 1, 0) and got[13][2] == 0
    assert got[20] == ("one line said again and again", 3, 2)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_and_unspaced_lines(spark):
    rows = [(1, "Thanks!\n---\n\n今天下午我们去公园散步看花"), (2, "thanks\n---\n\nthank you"),
            (3, "今天下午我们去公园散步看花\n谢谢"), (4, "谢谢。\n谢谢\nthank us")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("---\n\nthank you", 1), 3: ("谢谢", 1), 4: ("谢谢。\nthank us", 1)}


def groups_by_all_pairs(lines):
    """The first line of each line's group, by comparing every line with every other."""
    words = [words_of(line) for line in lines]
    root = list(range(len(lines)))
    for i, j in combinations(root[:], 2):
        if 5 * edits(words[i], words[j]) <= max(len(words[i]), len(words[j])):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return root


def test_lines_at_the_least_similarity_are_found(spark):
    """Made-up lines of each length with as many edits as the similarity allows."""
    rng = random.Random(11)
    rows, copies = [], {}
    for size in (5, 7, 9, 10, 14, 20, 40, 150):
        for _ in range(60):
            line = [f"w{rng.randrange(100_000)}" for _ in range(size)]
            copy = line[:]
            for at in rng.sample(range(size), size // 5):
                copy[at] = rng.choice([f"new{rng.randrange(100_000)}", "", f"{copy[at]} more{rng.randrange(100_000)}"])
            copy = " ".join(copy).split()
            if len(copy) < MIN_WORDS or 5 * edits(line, copy) > max(size, len(copy)):
                continue
            copies[len(rows) + 1] = size
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(copy))]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    dropped = {r.doc_id for r in out.where("n_dropped = 1").collect()}
    assert dropped <= set(copies)
    for size in set(copies.values()):
        found = [doc_id in dropped for doc_id, n in copies.items() if n == size]
        assert len(found) > 30 and all(found), (size, sum(found), len(found))


@pytest.mark.parametrize("chunk_rows", [links.CHUNK_ROWS, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, chunk_rows):
    """Lines with the same words in another order have near fingerprints but are no copies."""
    monkeypatch.setattr(links.split_keys, "__defaults__", (chunk_rows,))
    rng = random.Random(5)
    lines = []
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(40)]
        for _ in range(4):
            order = rng.sample(base, len(base))
            for _ in range(8):
                edited = order[:]
                for _ in range(rng.randrange(4)):
                    edited[rng.randrange(len(edited))] = f"w{rng.randrange(500)}"
                lines.append(" ".join(edited))
    lines = list(dict.fromkeys(lines))
    rng.shuffle(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r.doc_id for r in drop_repeated_lines(docs).where("n_dropped = 0").collect()}
    assert kept == set(groups_by_all_pairs(lines))
    assert 24 <= len(kept) < len(lines)
