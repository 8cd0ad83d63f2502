"""Fuzzy line dedup: of lines that repeat with small edits, one stays.

Lines are normalised (lower case, ASCII punctuation and extra space gone) and
equal ones, however short, are counted as one. In scripts without spaces each
character is a word. Among lines that are long enough for a comparison, an edit
similarity of 0.8 or more links two. Of every group that links connect, the first
occurrence stays: smallest document id, then line.

Similar lines share most of their pairs of neighbouring words, as one edit changes
two at most. So in any order of all pairs, they also share one of the first few of
each line: one more than its edits can change. Pairs of rare words come first in
that order, so few lines meet that are not similar, and those with a word that occurs
once in all texts lead nowhere and are left out. The counts only set the order; no
two similar lines are lost whatever they are. Lines of fewer than ten words, which
may differ in one, meet by their other words instead.

Most lines have no near copy, so keys travel first, as small packed numbers with the
number of words before and after the pair. Edits are at least as many as those numbers
differ by, which leaves few lines; only these are read again with their words. A
sketch of which words occur an odd number of times (an edit changes at most two of its
bits) rules out most other candidates. The rest is compared in full, lines with the
nearest SimHash first.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.links import FEW, components, hamming_links
from teamusage.llm.simhash_dedup import majority_bits
from teamusage.llm.work import mixed, stored, task_count

MIN_WORDS = 5  # shorter lines say too little to be called copies unless they are equal
CHARACTERS_A_WORD = 2  # about so many characters of a script without spaces say as much as a word
# Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
MIN_SIMILARITY = 0.8
ALL_BITS = 64  # a SimHash tells which candidates come first and rules none out
SHORT = 10  # words from which a line may have two edits
TIMES_BITS = 9
SLOTS_A_TEXT = 64  # slots for counting words; a text has about 25 words of its own
SEGMENT_BITS = 20  # slots of one segment, added up by one task at a time
MOST_SLOT_BITS = 27  # 128 MB; with more words than that, more of them share a slot and look common
MOST_LINE_BITS = 30  # 128 MB; with more lines to compare than that, more others are read with them
WORDS_A_SEGMENT = 1 << 21  # words of all texts for each group of keys that is searched at once
FAR = 255  # more words before or after a pair are not told apart
LINE_SHIFT = 16  # the last bits of a line's hash make way for the words before and after
ODD = ["odd_0", "odd_1", "odd_2", "odd_3"]  # with half the bits, unrelated lines of 160 words pass as similar
NO_PUNCTUATION = bytes.maketrans(string.punctuation.encode() + b"\t\v\f\r", b" " * (len(string.punctuation) + 4))
PIECE = 1 << 18  # characters or bytes that are hashed at once
WORD_END = re.compile(b"[ \n]")
MOST_KNOWN = 1 << 18  # compared pairs that a task remembers
NO_ID = 2**63 - 1
BASE = 0x9E3779B97F4A7C15


def plain(text: str) -> tuple[bytes, int]:
    """A text in lower case with spaces for punctuation, and around each character
    of a script without spaces; and the number of such characters."""
    single = 0
    if not text.isascii():
        text, single = UNSPACED.subn(r" \g<0> ", text)
    return text.lower().encode().translate(NO_PUNCTUATION), single


def words_of(line: str) -> list[bytes]:
    """The words of a normalised line, and each character of a script without spaces."""
    return plain(line)[0].split()


@lru_cache(2)
def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values``, the same wherever it stands."""
    n = max(PIECE * 2, 1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, n)[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), n)[starts])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in ``plain`` lines that each end in a line break, and the number of words of each line."""
    hashes, breaks, start, before = [], [], 0, 0
    while start < len(data):
        cut = WORD_END.search(data, start + PIECE)
        end = cut.end() if cut else len(data)
        piece = np.frombuffer(data, np.uint8, end - start, start)
        line_end = piece == 10
        inside = np.zeros(len(piece) + 1, bool)
        np.logical_not(line_end | (piece == 32), out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes.append(run_hashes(piece, starts, ends))
        breaks.append(before + np.searchsorted(starts, np.flatnonzero(line_end)))
        start, before = end, before + len(starts)
    return np.concatenate(hashes), np.diff(np.concatenate(breaks), prepend=0)


class Lines:
    """The lines with words of some texts: the ``text`` each is from, its ``number`` there, its
    hash ``line`` and its ``size`` in words. ``hashes`` has the words of all, end to end."""

    def __init__(self, texts: list[str], first: int = 0) -> None:
        data, singles = zip(*map(plain, texts), strict=True)
        self.hashes, sizes = word_hashes(b"\n".join(data) + b"\n")
        counts = np.array([text.count("\n") + 1 for text in texts])
        firsts, some = np.cumsum(counts) - counts, np.flatnonzero(sizes)
        self.size = sizes[some]
        self.starts = np.cumsum(self.size) - self.size
        self.line = run_hashes(self.hashes, self.starts, self.starts + self.size)
        self.text = np.repeat(np.arange(len(texts)), counts)[some]
        self.number = some - firsts[self.text]
        # Lines in a script without spaces say less than their number of words.
        single = np.zeros(len(sizes))
        for i in np.flatnonzero(singles):
            single[firsts[i]:firsts[i] + counts[i]] = [len(UNSPACED.findall(line)) for line in texts[i].split("\n")]
        self.says = self.size - single[some] * (1 - 1 / CHARACTERS_A_WORD)
        self.text += first

    def words(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word hashes and sizes of the ``chosen`` lines."""
        return self.hashes[np.repeat(chosen, self.size)], self.size[chosen]


def lines_of(column: pa.Array) -> Iterator[Lines]:
    """The lines of all texts, a bounded number of texts at a time."""
    held, length, first = [], 0, 0
    for i, text in enumerate(column):
        held.append(text.as_py() or "")
        length += len(held[-1])
        if length >= 4 * PIECE:
            yield Lines(held, first)
            held, length, first = [], 0, i + 1
    if held:
        yield Lines(held, first)


def edits(left: list, right: list) -> int:
    """Fewest insertions, deletions and replacements of words between two lines.

    Equal ends are cut off; the rest keeps a whole column of the edit table in
    the bits of two numbers (Myers' algorithm), so long lines stay cheap.
    """
    start, stop = 0, min(len(left), len(right))
    while start < stop and left[start] == right[start]:
        start += 1
    end = 0
    while end < stop - start and left[-1 - end] == right[-1 - end]:
        end += 1
    left, right = left[start:len(left) - end], right[start:len(right) - end]
    if not left or not right:
        return len(left) + len(right)
    places: dict = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    full, top, distance = (1 << len(left)) - 1, 1 << len(left) - 1, len(left)
    up, down = full, 0
    for word in right:
        same = places.get(word, 0)
        across = ((same & up) + up ^ up) | same
        more, less = down | full & ~(across | up), up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(same | down | more)) & full, more & (same | down) & full
    return distance


def edits_in_place(left: np.ndarray, right: np.ndarray) -> int:
    """Edits that are enough if words were only replaced, or put in or left out at one place."""
    shorter = min(len(left), len(right))
    front = np.cumsum(left[:shorter] != right[:shorter])
    back = np.cumsum((left[len(left) - shorter:] != right[len(right) - shorter:])[::-1])[::-1]
    return abs(len(left) - len(right)) + int((np.append(0, front) + np.append(back, 0)).min())


def odd_words(hashes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """A long for each of ``ODD`` and run of hashes: a bit is set where an odd number of them fall."""
    starts, bit = np.cumsum(sizes) - sizes, np.uint64(1) << (hashes & np.uint64(63))
    part = hashes >> np.uint64(6) & np.uint64(len(ODD) - 1)
    if not len(sizes):
        return [np.zeros(0, np.int64)] * len(ODD)
    return [np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), starts).view(np.int64)
            for i in range(len(ODD))]


def word_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How common words are, in one byte for each slot of their hashes: 0 if the
    words of a slot occur once at most, else eight times the binary logarithm.
    Also the number of all words."""
    bits = min(MOST_SLOT_BITS, max(SEGMENT_BITS, (docs.count() * SLOTS_A_TEXT).bit_length()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(some.hashes & np.uint64((1 << bits) - 1)).astype(np.uint32) for some in lines_of(batch.column("text"))]
            slots, times = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]), return_counts=True)
            cuts = np.searchsorted(slots, np.arange(0, (1 << bits) + 1, 1 << SEGMENT_BITS))
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), *(
                pa.array([a[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())
                for a in (slots, times.astype(np.uint32)))], ["segment", "slots", "times"])

    def added(part: pa.Table) -> pa.Table:
        total = np.zeros(1 << SEGMENT_BITS, np.int64)
        for slots, times in zip(part["slots"], part["times"], strict=True):
            inside = np.frombuffer(slots.as_buffer(), np.uint32) & np.uint32((1 << SEGMENT_BITS) - 1)
            total[inside] += np.frombuffer(times.as_buffer(), np.uint32)
        common = np.minimum(8 * np.log2(np.maximum(total, 1)), 255).astype(np.uint8)
        return pa.table({"segment": part["segment"].slice(0, 1), "common": pa.array([common.tobytes()], pa.binary()),
                         "words": pa.array([total.sum()])})

    segments = docs.select("text").mapInArrow(counted, "segment long, slots binary, times binary").groupBy(
        "segment").applyInArrow(added, "segment long, common binary, words long")
    out, words = np.zeros((1 << bits - SEGMENT_BITS, 1 << SEGMENT_BITS), np.uint8), 0
    for row in segments.toLocalIterator():
        out[row.segment] = np.frombuffer(row.common, np.uint8)
        words += row.words
    return out.reshape(-1), words


def meeting_keys(hashes: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys for runs of word hashes, of which all similar lines share one: the run
    of each, the key, and the number of words before and after its place.

    A line of fewer than ``SHORT`` words gives its words as a whole and with each
    one left out, so a line with one edit always shares a key. A longer one gives
    its first pairs of neighbouring words, those with the rarest words by
    ``word_counts``: one more than a similar line may lack.
    """
    line, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    short = np.flatnonzero(sizes < SHORT)
    one_out = np.flatnonzero(sizes[line] < SHORT)
    spread = mixed(hashes[one_out])
    whole = np.zeros(len(sizes), np.uint64)
    np.add.at(whole, line[one_out], spread)

    # Lines a little below the limit can be similar to ones above it.
    at = np.flatnonzero((line[1:] == line[:-1]) & (sizes[line[1:]] >= MIN_SIMILARITY * SHORT))
    owner, pairs = line[at], mixed(hashes[at] * np.uint64(3) + hashes[at + 1])
    times = common[(hashes & np.uint64(len(common) - 1)).astype(np.int64)].astype(np.uint64)
    twice = (times[at] > 0) & (times[at + 1] > 0)
    # Ordered by line, how common the words are, and the hash of both.
    line_bits = len(sizes).bit_length()
    order = (owner.astype(np.uint64) << np.uint64(64 - line_bits)
             | np.where(twice, times[at] + times[at + 1], np.uint64(0)) << np.uint64(64 - line_bits - TIMES_BITS)
             | pairs >> np.uint64(line_bits + TIMES_BITS))
    edited, longer = (np.floor((1 - MIN_SIMILARITY) * n + 1e-9).astype(int) for n in (sizes, sizes + 1))
    # The other line may be longer and so have one edit more, but then it has more pairs as well.
    most = np.maximum(2 * edited, 2 * longer - 1)
    ends = np.cumsum(np.bincount(owner, minlength=len(sizes)))
    last = np.sort(order)[np.minimum(np.append(0, ends[:-1]) + most, ends - 1)] if len(order) else order
    taken = np.flatnonzero(twice & (order <= last[owner])) if len(order) else at
    owner, before = owner[taken], at[taken] - starts[owner[taken]]
    none = np.zeros(len(short) + len(one_out), int)
    return (np.concatenate([short, line[one_out], owner]),
            np.concatenate([whole[short], whole[line[one_out]] - spread, pairs[taken]]),
            np.concatenate([none, before]), np.concatenate([none, sizes[owner] - before]))


def partners(keys: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that share their key with another line and may be similar to it.

    ``lines`` holds the first bits of a line's hash, then the words before and
    after the key. Returns a hash of all lines that share the key, so that keys
    of the same lines become one, and the line.
    """
    order = np.lexsort((lines, keys))
    keys, lines = keys[order], lines[order]
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1]))
    keys, lines = keys[fresh], lines[fresh]
    before, after = ((lines >> np.uint64(bits) & np.uint64(FAR)).astype(int) for bits in (8, 0))
    size = np.where((before == FAR) | (after == FAR), np.inf, before + after)
    lines = lines >> np.uint64(LINE_SHIFT)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    live, ends = np.repeat(sizes > FEW, sizes), np.repeat(starts + sizes, sizes)
    left = np.flatnonzero(~live)
    for step in range(1, FEW):
        left = left[ends[left] - left > step]
        other = left + step
        moved = np.abs(before[left] - before[other]) + np.abs(after[left] - after[other])
        near = (lines[left] != lines[other]) & (
            (before[left] + after[left] == 0) | (moved <= (1 - MIN_SIMILARITY) * np.maximum(size[left], size[other]) + 1e-9))
        live[left[near]] = live[other[near]] = True
    keys, lines = keys[live], lines[live]
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1]))[:len(keys)]
    keys, lines = keys[fresh], lines[fresh]
    if not len(keys):
        return keys.astype(np.uint64), lines
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    same = mixed(np.add.reduceat(mixed(lines + np.uint64(1)), starts))
    kept = np.zeros(len(starts), bool)
    kept[np.unique(same, return_index=True)[1]] = True
    kept = np.repeat(kept & (sizes > 1), sizes)
    return np.repeat(same, sizes)[kept], lines[kept]


def lines_to_compare(docs: DataFrame, min_words: int) -> DataFrame:
    """``key`` and ``short`` (the first bits of a line's hash) of the lines that may have a similar one."""
    common, words = word_counts(docs)
    common = docs.sparkSession.sparkContext.broadcast(common)
    segment_bits = max(4, (words // WORDS_A_SEGMENT).bit_length())

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, keys, lines = np.zeros(0, np.uint64), [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for some in lines_of(batch.column("text")):
                chosen = np.zeros(len(some.line), bool)
                chosen[np.unique(some.line, return_index=True)[1]] = True
                chosen &= (some.says >= min_words) & ~np.isin(some.line, seen)
                seen = np.append(seen, some.line[chosen])
                owner, key, before, after = meeting_keys(*some.words(chosen), common.value)
                place = np.minimum(before, FAR) << 8 | np.minimum(after, FAR)
                keys.append(key)
                lines.append(some.line[chosen][owner] >> np.uint64(LINE_SHIFT) << np.uint64(LINE_SHIFT) | place.astype(np.uint64))
            key, line = np.concatenate(keys), np.concatenate(lines)
            segment = (key >> np.uint64(64 - segment_bits)).astype(np.uint16 if segment_bits <= 16 else np.uint32)
            order = np.argsort(segment, kind="stable")
            found, cuts = np.unique(segment[order], return_index=True)
            cuts = np.append(cuts, len(order))
            # The segment tells the first bits of a key; the next 32 tell it from others.
            low = (key[order] >> np.uint64(32 - segment_bits)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *(
                pa.array([a[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
                for a in (low, line[order]))], ["segment", "keys", "lines"])

    def met(part: pa.Table) -> pa.Table:
        keys, lines = (np.concatenate([np.frombuffer(one.as_buffer(), kind) for one in part[name]])
                       for name, kind in (("keys", np.uint32), ("lines", np.uint64)))
        same, line = partners(keys, lines)
        return pa.table({"key": same.view(np.int64), "short": line.view(np.int64)})

    return docs.select("text").mapInArrow(keyed, "segment long, keys binary, lines binary").groupBy("segment").applyInArrow(
        met, "key long, short long").distinct()


def line_slots(lines: DataFrame) -> np.ndarray:
    """One bit for each slot of the first bits of a line's hash: whether ``lines`` has one there."""
    bits = min(MOST_LINE_BITS, max(15, (lines.count() * 16).bit_length()))
    slot = F.shiftright("short", 64 - LINE_SHIFT - bits) + 1
    parts = lines.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    out = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        out[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def line_places(docs: DataFrame, shared: DataFrame, min_words: int) -> DataFrame:
    """``row``, ``doc_id``, ``line_no`` and ``line`` (hash of the normalised line) of
    every line with a word. Those to compare also have their ``size`` in words,
    ``bits`` (SimHash), ``ODD`` (``odd_words``) and ``words`` (a number each), at
    least once among the places of a line; elsewhere these are null."""
    slots = docs.sparkSession.sparkContext.broadcast(line_slots(shared.select("short").distinct()))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in lines_of(batch.column("text")):
                slot = some.line >> np.uint64(64 - 3 - (len(slots.value) - 1).bit_length())
                chosen = np.zeros(len(some.line), bool)
                chosen[np.unique(some.line, return_index=True)[1]] = True
                chosen &= (slots.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0) & (
                    some.says >= min_words)
                hashes, sizes = some.words(chosen)
                ends = np.cumsum(sizes)
                numbers = (hashes >> np.uint64(32)).astype(np.uint32)
                words = [numbers[i:j].tobytes() for i, j in zip(ends - sizes, ends, strict=True)]
                place = pa.array(np.cumsum(chosen) - 1, mask=~chosen)
                about = [majority_bits(hashes, sizes).view(np.int64), *odd_words(hashes, sizes), sizes]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["row", "doc_id"]).take(pa.array(some.text)).columns, pa.array(some.number, pa.int32()),
                     pa.array(some.line.view(np.int64)), *(pa.array(a).take(place) for a in about),
                     pa.array(words, pa.binary()).take(place)],
                    ["row", "doc_id", "line_no", "line", "bits", *ODD, "size", "words"])

    return docs.select("row", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        placed, "row long, doc_id long, line_no int, line long, bits long, odd_0 long, odd_1 long, odd_2 long, odd_3 long, "
                "size long, words binary")


def lines_that_meet(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` (``line``, ``key``) through which different lines meet.

    Near copies share many keys. Of the keys that exactly the same lines have, one is kept.
    """
    keys, of_line = keys.repartition(task_count(keys), "key"), F.xxhash64("line")
    several = keys.groupBy("key").agg(F.min("line").alias("least"), F.max("line").alias("most"), F.count("*").alias("n"),
                                      F.sum(F.shiftright(of_line, 32)).alias("sum"), F.bit_xor(of_line).alias("xor"))
    one_each = several.where("least < most").groupBy(F.xxhash64("least", "most", "n", "sum", "xor")).agg(
        F.min("key").alias("key"))
    return keys.join(one_each.select("key"), "key").select("line", "key").distinct()


def similar_lines(shared: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that connect what all candidates with the edit
    similarity connect: 1 - edits / words of the longer line. The keys are
    made for a similarity of ``MIN_SIMILARITY`` or more."""
    def most_edits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (1 - similarity) * np.maximum(left["size"], right["size"]) + 1e-9

    def likely(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        changed = sum(np.bitwise_count((left[c] ^ right[c]).view(np.uint64)).astype(int) for c in ODD)
        return np.maximum(changed / 2, np.abs(left["size"] - right["size"])) <= most_edits(left, right)

    known: dict[tuple[int, int], bool] = {}  # near copies meet through many keys

    def sure(left: np.void, right: np.void) -> bool:
        pair = left["node"], right["node"]
        if pair not in known:
            if len(known) >= MOST_KNOWN:
                known.clear()
            one, other = (np.frombuffer(line["words"], np.uint32) for line in (left, right))
            most = most_edits(left, right)
            known[pair] = known[pair[::-1]] = edits_in_place(one, other) <= most or (
                # Each word that the other line lacks takes an edit, which is quick to see.
                len(set(one.tolist()).difference(other.tolist())) <= most and edits(one.tolist(), other.tolist()) <= most)
        return known[pair]

    about = ["bits", *ODD, "size"]
    read = places.where("size is not null")
    sketches = read.select("line", *about).dropDuplicates(["line"]).withColumn(
        "short", F.shiftrightunsigned("line", LINE_SHIFT))
    met = stored(shared.join(sketches, "short").select("key", F.col("line").alias("node"), *about), "lines-that-meet")
    maybe = hamming_links(met, ALL_BITS, likely)
    maybe = stored(maybe.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "lines-to-compare")
    words = read.select("line", "words").join(maybe, "line").dropDuplicates(["line"])
    shared = lines_that_meet(met.select(F.col("node").alias("line"), "key").join(maybe, "line"))
    compared = shared.join(met.select(F.col("node").alias("line"), *about).dropDuplicates(["line"]), "line").join(words, "line")
    return hamming_links(compared.select("key", F.col("line").alias("node"), *about, "words"), ALL_BITS, likely, sure)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and
    ``n_dropped``, the lines before and those taken out.

    Every row stays, also one that loses all lines (its text is then empty).
    Null texts stay null with no lines. Lines without a word stay; those of
    fewer than ``min_words`` words go only if they equal an earlier one. Rows equal in ``doc_id`` and ``text`` are one document, and
    all keep the same lines. Columns of the new names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    own = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"),
                      F.struct(*[F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(columns) if c != "text"]).alias("own"))
    shared = stored(lines_to_compare(own, min_words), "shared-keys")
    signed = stored(line_places(own, shared, min_words), "lines")
    place = F.struct("doc_id", "row", "line_no")
    lines = signed.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("places"))
    groups = components(similar_lines(shared, signed, similarity))

    repeated = (lines.join(groups.withColumnRenamed("node", "line"), "line", "left")
                .where((F.col("root").isNotNull()) | (F.col("places") > 1))
                .select("line", "first", F.coalesce("root", "line").alias("root")))
    kept = repeated.groupBy("root").agg(F.min("first").alias("kept"))
    dropped = (signed.join(repeated.join(kept, "root").select("line", "kept"), "line").where(place != F.col("kept"))
               .groupBy("row").agg(F.collect_set("line_no").alias("dropped")))
    dropped = stored(dropped, "dropped-lines")

    all_lines = F.split("text", "\n")
    left = F.array_join(F.filter(all_lines, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    at = {c: F.col(f"own.own_{i}") for i, c in enumerate(columns)} | {
        "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left)}
    return own.join(dropped, "row", "left").select(
        *[at[c].alias(c) for c in columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
