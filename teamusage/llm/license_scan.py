"""Licence wording in documents, found with a suffix automaton of licence texts.

One automaton holds every run of words of all the licence texts. A document
is streamed through it once: at each word the automaton knows the longest run
that ends there and stands in some licence text. A run that is a whole phrase
or licence name is a find as it stands. A notice is often changed a little
(another name, a word left out), so the runs that belong to one notice are
chained in order, and the chain is a find when it covers enough of the notice.

The automaton has a fixed size (it grows with the licence texts, not with the
documents) and travels with the tasks; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.license_texts import NAMES, NOTICES, PHRASES
from teamusage.llm.work import word_pieces

LEAST_RUN = 3  # words of a run that may join a chain
LARGEST_GAP = 12  # words of a document between two runs of a chain
LEAST_COVERED = 0.7  # share of a notice's words that a chain must cover to count

# ASCII letters in lower case; all ASCII bytes that are neither letter nor digit become spaces.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

FOUND = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()),
                            ("last_word", pa.int64()), ("covered", pa.float64())]))


def words_of(text: str) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, ASCII letters in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """Every run of words of several word sequences, with where in them it ends."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends: dict[int, set[tuple[int, int]]] = {}
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._grow(last, word)
                ends.setdefault(last, set()).add((number, at))
        # A run ends wherever a longer run that it closes ends.
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            ends.setdefault(self.link[state], set()).update(ends.get(state, ()))
        self.ends = ends

    def _state(self, size: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def _divided(self, state: int, word: int) -> int:
        """The state of exactly the runs of ``state`` followed by ``word``, parted from longer ones if need be."""
        target = self.next[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        part = self._state(self.size[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _grow(self, last: int, word: int) -> int:
        """Add ``word`` after the sequence read so far, which is in state ``last``."""
        if word in self.next[last]:
            return self._divided(last, word)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._divided(last, word)
        return new

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """At each word, the state and size of the longest run that ends there."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.size[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield state, size


def best_chains(runs: list[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Chains of runs of one notice: first word, last word and number of notice words covered.

    A run is (last word in the document, last word in the notice, size). In a
    chain both ascend, at most ``gap`` document words apart; where two runs
    overlap, the shared words count once. Each run is part of one chain at most.
    """
    runs = sorted(runs)
    covered, before, first = [], [], 0
    longest = max(size for _, _, size in runs)
    for i, (end, at, size) in enumerate(runs):
        best, chosen = size, -1
        while runs[first][0] < end - longest - gap:
            first += 1
        for j in range(first, i):
            other_end, other_at, _ = runs[j]
            fresh = min(size, end - other_end, at - other_at)
            if fresh > 0 and end - size - other_end <= gap and covered[j] + fresh > best:
                best, chosen = covered[j] + fresh, j
        covered.append(best)
        before.append(chosen)
    chains, used = [], set()
    for i in sorted(range(len(runs)), key=covered.__getitem__, reverse=True):
        path, at = [], i
        while at >= 0 and at not in used:
            path.append(at)
            at = before[at]
        used.update(path)
        if at < 0:
            start = min(runs[p][0] - runs[p][2] + 1 for p in path)
            chains.append((start, runs[i][0], covered[i]))
    return chains


class LicenseScanner:
    """Finds phrases, licence names and notices in texts."""

    def __init__(self, phrases: dict[str, str] = PHRASES, names: dict[str, str] = NAMES,
                 notices: Sequence[tuple[str, str]] = tuple(NOTICES)):
        whole = [("phrase", label, words_of(text)) for text, label in phrases.items()]
        whole += [("name", label, words_of(text)) for text, label in names.items()]
        known = whole + [("notice", label, words_of(text)) for label, text in notices]
        vocabulary = sorted({word for _, _, words in known for word in words})
        self.number = {word: i + 1 for i, word in enumerate(vocabulary)}
        sequences = [[self.number[w] for w in words] for _, _, words in known]
        self.texts = [(kind, label, len(words)) for kind, label, words in known]
        self.automaton = SuffixAutomaton(sequences)
        # Which words may follow each other: anything else ends every run of two words or more.
        self.pairs = np.zeros((len(vocabulary) + 1,) * 2, bool)
        for sequence in sequences:
            self.pairs[sequence[:-1], sequence[1:]] = True
        self.runs = [self._runs(state) for state in range(len(self.automaton.size))]

    def _runs(self, state: int) -> list[tuple[int, int, int]]:
        """What a match in ``state`` says of each licence text: (text, last word in it, most words of the run)."""
        best: dict[tuple[int, int], int] = {}
        automaton = self.automaton
        while state > 0:
            for place in automaton.ends[state]:
                best.setdefault(place, automaton.size[state])
            state = automaton.link[state]
        out = []
        for (text, at), size in sorted(best.items()):
            kind, _, length = self.texts[text]
            if (size >= LEAST_RUN) if kind == "notice" else (at == length - 1 and size >= length):
                out.append((text, at, size))
        return out

    def numbered(self, text: str) -> np.ndarray:
        """The number of each word of the text, 0 for words of no licence text; a bounded piece at a time."""
        data = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES)
        parts = [np.fromiter(map(self.number.get, words, repeat(0)), np.uint16, len(words))
                 for words in word_pieces(data)]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)

    def scan(self, text: str | None) -> tuple[int, list[dict], float]:
        """The number of words, the finds in order, and the largest share of a licence text that stands here."""
        numbers = self.numbered(text or "")
        linked = np.flatnonzero(self.pairs[numbers[:-1], numbers[1:]])
        if not len(linked):
            return len(numbers), [], 0.0
        found: list[dict] = []
        notice_runs: dict[int, list[tuple[int, int, int]]] = {}
        for stretch in np.split(linked, np.flatnonzero(np.diff(linked) > 1) + 1):
            start, end = int(stretch[0]), int(stretch[-1]) + 2
            going: dict[tuple[int, int], tuple[int, int, int]] = {}
            for at, (state, size) in enumerate(self.automaton.matches(numbers[start:end].tolist()), start):
                still: dict[tuple[int, int], tuple[int, int, int]] = {}
                for number, place, most in self.runs[state]:
                    kind, label, length = self.texts[number]
                    size_here = min(size, most)
                    if kind != "notice":
                        if size_here >= length:
                            found.append({"label": label, "kind": kind, "first_word": at - length + 1,
                                          "last_word": at, "covered": 1.0})
                    elif size_here >= LEAST_RUN:
                        # A run that the next word makes longer is not a run of its own.
                        going.pop((number, place - 1), None)
                        still[number, place] = (at, place, size_here)
                for (number, _), run in going.items():
                    notice_runs.setdefault(number, []).append(run)
                going = still
            for (number, _), run in going.items():
                notice_runs.setdefault(number, []).append(run)
        score = 1.0 if found else 0.0
        for number, runs in notice_runs.items():
            kind, label, length = self.texts[number]
            for first, last, covered in best_chains(runs, LARGEST_GAP):
                share = covered / length
                score = max(score, share)
                if share >= LEAST_COVERED:
                    found.append({"label": label, "kind": kind, "first_word": first, "last_word": last,
                                  "covered": share})
        found.sort(key=lambda f: (f["first_word"], f["last_word"], f["label"], f["kind"]))
        return len(numbers), found, score


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  scanner: LicenseScanner | None = None) -> DataFrame:
    """Licence wording in every whole text: one row per row of ``docs``.

    ``id`` is the document's id, ``n_words`` its number of words. ``found``
    lists each find with its label, its kind (``phrase``, ``name`` or
    ``notice``), its first and last word (from 0) and the share of the licence
    text that stands there: 1 for phrases and names, at least
    ``LEAST_COVERED`` for notices. ``score`` is the largest such share, also of
    notices that stand here in smaller part.

    A null text is an empty one, which has no words, no finds and score 0.
    Repeated rows are scanned each; null ids stay null; other columns of
    ``docs`` are not read.
    """
    scanner = scanner or LicenseScanner()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scanner.scan(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], FOUND), pa.array([r[2] for r in rows], pa.float64())],
                ["id", "n_words", "found", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        scanned, f"id {kind}, n_words long, found array<struct<label: string, kind: string, first_word: long, "
                 "last_word: long, covered: double>>, score double")
