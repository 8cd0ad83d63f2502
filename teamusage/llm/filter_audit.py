"""How document filters interact: what each removes, alone and after the others.

Each filter sets a bit in a document's mask, and documents are counted per
mask. Any order of the filters is then a sum of a few of these counts, so the
documents are never filtered again for it.

One filter removes repeated texts, which needs a comparison with all other
texts. A counting Bloom filter goes ahead of it: every task counts the slots of
its texts' hashes, the counts are merged, and a text with a slot that was hit
once occurs only once. Only the others are shuffled, as whole texts, to find
the least id of each text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.work import stored, word_pieces

LEAST_WORDS = 100
LEAST_DISTINCT = 80  # per cent of the words
MOST_CAPITALS = 10  # per cent of the characters
LETTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTED, SYMBOLS, REPEATED = (1 << i for i in range(len(LETTERS)))

SLOTS_A_TEXT = 8
SEGMENT_BITS = 20  # slots of one segment, merged by one task at a time
# Most segments of the sketch (128 MB at one bit a slot). With more than about 130 million
# texts its slots fill up: it clears fewer texts and more are compared as a whole.
MOST_SEGMENTS = 1 << 10

_NO_CAPITALS = bytes(b for b in range(256) if not 0x41 <= b <= 0x5A)
_SYMBOLS = re.compile(rb"[#$%&*|]")


def text_mask(text: str, data: bytes) -> int:
    """The filters that a text fails by itself; ``data`` is its UTF-8 form."""
    words, distinct = 0, set()
    for piece in word_pieces(data):
        words += len(piece)
        distinct.update(piece)
    capitals = len(data.translate(None, _NO_CAPITALS))
    return (SHORT * (words < LEAST_WORDS)
            | REPETITIVE * (100 * len(distinct) < LEAST_DISTINCT * words)
            | SHOUTED * (100 * capitals > MOST_CAPITALS * len(text))
            | SYMBOLS * bool(_SYMBOLS.search(data)))


def _hashes(texts: list[bytes]) -> np.ndarray:
    """Two signed 64-bit halves of a 128-bit hash of each text."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), "<i8").reshape(-1, 2)


def masked(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask, high, low``: the language, the filters failed so far and a hash of each whole text."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            data = [t.encode("utf-8", "surrogatepass") for t in texts]
            halves = _hashes(data)
            masks = pa.array([text_mask(t, d) for t, d in zip(texts, data, strict=True)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), masks, pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["doc_id", "part", "mask", "high", "low"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(
        marked, "doc_id long, part string, mask int, high long, low long")


def text_slots(halves: np.ndarray, segments: int) -> np.ndarray:
    """The four slots of each hash, all in one segment of the sketch."""
    high, low = halves[:, 0].astype(np.uint64), halves[:, 1].astype(np.uint64)
    fields = [high, low, low >> np.uint64(SEGMENT_BITS), low >> np.uint64(2 * SEGMENT_BITS)]
    inside = np.stack(fields, axis=1) & np.uint64((1 << SEGMENT_BITS) - 1)
    segment = (high >> np.uint64(32)) % np.uint64(segments)
    return ((segment << np.uint64(SEGMENT_BITS))[:, None] | inside).astype(np.int64)


def repeat_sketch(marked: DataFrame) -> np.ndarray:
    """One bit a slot: whether the texts of ``marked`` hit it more than once.

    The counts are merged segment by segment in tasks; what reaches the
    driver is the merged sketch, of at most ``MOST_SEGMENTS`` segments.
    """
    texts = marked.count()
    segments = min(MOST_SEGMENTS, 1 << max(0, (texts * SLOTS_A_TEXT - 1 >> SEGMENT_BITS).bit_length()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            slots, hits = np.unique(text_slots(halves, segments), return_counts=True)
            starts = np.flatnonzero(np.diff(slots >> SEGMENT_BITS, prepend=-1))
            inside = (slots & (1 << SEGMENT_BITS) - 1).astype(np.uint32)
            hits = np.minimum(hits, 2).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array((slots[starts] >> SEGMENT_BITS).astype(np.int32)),
                 pa.array([p.tobytes() for p in np.split(inside, starts[1:])], pa.binary()),
                 pa.array([p.tobytes() for p in np.split(hits, starts[1:])], pa.binary())],
                ["segment", "slots", "hits"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, np.zeros(1 << SEGMENT_BITS, np.uint8)

        def row() -> pa.RecordBatch:
            bits = np.packbits(sums > 1, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([bits], pa.binary())],
                                              ["segment", "bits"])

        for batch in batches:
            for segment, slots, hits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if segment != current:
                    if current is not None:
                        yield row()
                    current, sums = segment, np.zeros(1 << SEGMENT_BITS, np.uint8)
                places = np.frombuffer(slots, np.uint32)
                sums[places] = np.minimum(sums[places] + np.frombuffer(hits, np.uint8), 2)
        if current is not None:
            yield row()

    parts = marked.select("high", "low").mapInArrow(counted, "segment int, slots binary, hits binary").repartition(
        "segment").sortWithinPartitions("segment").mapInArrow(merged, "segment int, bits binary")
    sketch = np.zeros((segments, 1 << SEGMENT_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        sketch[row.segment] = np.frombuffer(row.bits, np.uint8)
    return sketch.reshape(-1)


def hit_again(halves: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether every slot of a hash was hit more than once; if not, its text occurs once."""
    slots = text_slots(halves, len(sketch) >> SEGMENT_BITS - 3)
    return (sketch[slots >> 3] >> (slots & 7) & 1).all(axis=1)


def with_repeats(marked: DataFrame, docs: DataFrame) -> DataFrame:
    """``marked`` with the ``REPEATED`` bit for each text that a smaller id has too."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(marked))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            halves = _hashes([t.encode("utf-8", "surrogatepass") for t in texts.to_pylist()])
            kept = pa.array(hit_again(halves, sketch.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), texts, pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["doc_id", "text", "high", "low"]).filter(kept)

    def doubted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.stack([batch.column("high").to_numpy(), batch.column("low").to_numpy()], axis=1)
            yield batch.append_column("doubted", pa.array(hit_again(halves, sketch.value)))

    firsts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        possible, "doc_id long, text string, high long, low long").groupBy("text", "high", "low").agg(
        F.min("doc_id").alias("doc_id")).select("doc_id", "high", "low", F.lit(True).alias("is_first"))
    tested = stored(marked.mapInArrow(doubted, "doc_id long, part string, mask int, high long, low long, "
                                               "doubted boolean"), "filter-audit-tested")
    repeated = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    checked = tested.where("doubted").join(firsts, ["doc_id", "high", "low"], "left").select(
        "doc_id", "part", F.when(repeated, F.col("mask") + REPEATED).otherwise(F.col("mask")).alias("mask"))
    return tested.where("not doubted").select("doc_id", "part", "mask").unionByName(checked)


def mask_counts(flagged: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part and mask."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return flagged.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def interactions(counts: DataFrame, letters: str = LETTERS) -> DataFrame:
    """What each step of each order of the filters does, from documents per mask.

    One row per part, order and step. ``counts`` has ``part, mask, docs, good,
    toxic``, where bit ``i`` of the mask is the filter of ``letters[i]``.
    """
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    steps = [("".join(order), step, bit[letter], sum(bit[x] for x in order[:step - 1]))
             for order in permutations(letters) for step, letter in enumerate(order, 1)]
    cases = sorted({(own, before) for _, _, own, before in steps})
    # The counts are few: a part has at most one row per mask.
    case = F.explode(F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before"))
                               for own, before in cases]))
    fails, gone = F.expr("(mask & own) > 0"), F.expr("(mask & before) > 0")

    def total(column: str, condition) -> F.Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")

    each = counts.select("*", case.alias("case")).select("part", "mask", "docs", "good", "toxic", "case.*").groupBy(
        "part", "own", "before").agg(
        total("docs", ~fails & ~gone).alias("kept"), total("docs", fails & ~gone).alias("removed"),
        total("docs", fails & gone).alias("redundant"), total("docs", F.col("mask") == F.col("own")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"))
    plan = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    weights = plan.groupBy("own", "before").agg(F.count("*").alias("orders"))
    shares = each.join(F.broadcast(weights), ["own", "before"]).groupBy("part", "own").agg(
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return each.join(shares, ["part", "own"]).join(F.broadcast(plan), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five filters interact over ``docs``, per language and for every order of them.

    A document fails filter A with under ``LEAST_WORDS`` words, B when under
    ``LEAST_DISTINCT`` per cent of its words are distinct, C when over
    ``MOST_CAPITALS`` per cent of its characters are capitals A-Z, D when it
    holds any of ``#$%&*|``, and E when a smaller id has the same text.

    ``kept`` documents are left after a step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier. ``unique_fails`` fail
    no other filter. ``good_lost`` and ``toxic_lost`` are the removed ones that
    ``labels`` marks so. ``shapley`` sums what the filter removes over all
    orders; divided by their number it is the filter's fair share.

    A null text is an empty one and a null language the part ``""``. A document
    without id repeats nothing and has no labels; rows that share id and text
    both stay where the id is the least. No documents give no rows.
    """
    documents = docs.select("doc_id", "lang", "text")
    marked = stored(masked(documents), "filter-audit-masks")
    counts = stored(mask_counts(with_repeats(marked, documents), labels), "filter-audit-counts")
    return interactions(counts)
