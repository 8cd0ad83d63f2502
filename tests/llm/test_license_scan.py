"""Licence scan against plain searches of the same words. All texts are made up for the tests."""

import random
import re

import pytest

from teamusage.llm.jobs import licence_digest
from teamusage.llm.license_scan import LicenseScanner, SuffixAutomaton, scan_licenses
from teamusage.llm.license_texts import NOTICES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_base(text):
    words = plain_words(text)
    places = [(i, label) for phrase, label in BASE.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            {label for _, label in places})


@pytest.mark.parametrize("seed", range(20))
def test_longest_runs_are_those_of_a_plain_search(seed):
    rng = random.Random(seed)
    sequences = [rng.choices(range(1, 4), k=rng.randint(1, 12)) for _ in range(4)]
    automaton = SuffixAutomaton(sequences)
    runs = {tuple(s[i:j]) for s in sequences for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
    text = rng.choices(range(0, 4), k=60)
    for at, (state, size) in enumerate(automaton.matches(text)):
        longest = max((n for n in range(at + 2) if n == 0 or tuple(text[at + 1 - n:at + 1]) in runs))
        assert size == longest
        run = text[at + 1 - size:at + 1]
        if size:
            assert automaton.ends[state] == {(n, i + size - 1) for n, s in enumerate(sequences)
                                             for i in range(len(s)) if s[i:i + size] == run}


def changed(notice, every):
    """The notice with every so many words replaced."""
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(notice.split()))


def test_notices_are_found_when_a_few_words_differ():
    scanner = LicenseScanner()
    for label, notice in NOTICES:
        for text in (notice, f"some words before {changed(notice, 12)} and after"):
            _, found, score = scanner.scan(text)
            spans = [f for f in found if f["kind"] == "notice" and f["label"] == label]
            assert len(spans) == 1 and score >= spans[0]["covered"] >= 0.7
            assert spans[0]["last_word"] - spans[0]["first_word"] + 1 <= len(plain_words(notice))
        assert [f for f in scanner.scan(changed(notice, 3))[1] if f["kind"] == "notice"] == []
        twice = scanner.scan(f"{notice} {'filler ' * 40} {notice}")[1]
        assert len([f for f in twice if f["kind"] == "notice" and f["label"] == label]) == 2


ODD = [None, "", " \n", "CC", "cc-by", "CC BY\nCC\tBY cc.by", "ccby cc  by", "éCC BY", "All Rights\x7fReserved",
       "GENERAL PUBLIC LICENSE general public license", "all rights all rights reserved", "K CC BY", "cc by-nc 4.0",
       "x " * 50_000 + "cc by " * 1000, "a" * 3_000_000 + " cc by", "general public " * 200_000 + "license"]


def test_base_places_are_those_of_a_plain_search(spark):
    rng = random.Random(3)
    words = " ".join(BASE).split() + ["x", "É"]
    texts = ODD + [rng.choice([" ", "-", ", "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]
    texts += ["cc by"] * 5
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "cc by", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, found string")
    got = licence_digest(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "cc by" if row.doc_id is None else texts[row.doc_id]
        n_words, n_base, first, last, labels = plain_base(text)
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n_words, n_base, first, last)
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert row.labels == ",".join(sorted(set(row.labels.split(","))))


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
