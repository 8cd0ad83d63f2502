"""Mixing sources to target weights.

The words of each source are laid end to end and packed into blocks of fixed
length. The mix is a row of shards with a fixed number of slots. How many
slots of a shard each source gets is a multinomial draw by what its target
still lacks, so the totals come out exactly. A source's n-th slot takes its
block number ``permutation(n)``: a keyed pseudorandom permutation of the
source's block numbers, computed from n alone, so no source is ever shuffled
or held whole. Slots and blocks then meet in a join on source and number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from teamusage.llm.work import task_count

WORD = r"[^\x20\x09-\x0D]+"
FIND_WORD = re.compile(WORD)
WEIGHTS = (3.0, 1.0, 2.0)  # by source in code-point order, repeating
SHARE = 1.5  # words of the mix, by words of all documents
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 16_384
BUCKET_WORDS = 1 << 20  # words, of all sources, in one bucket: the rows that are put in order together
PART_BYTES = 8 << 20


def source_targets(sizes: list[int], weights: list[float], share: float, repeats: int) -> list[float]:
    """Words that the mix takes from each source: ``share`` of all words, dealt
    by weight; none above ``repeats`` times its size, the excess dealt again."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = share * sum(sizes)
    while free and left > 0:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total >= repeats * sizes[i]} if total else set()
        for i in full or free:
            targets[i] = float(repeats * sizes[i]) if full else (left * weights[i] / total if total else 0.0)
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def shard_draws(blocks: np.ndarray, slots: int, seed: int) -> np.ndarray:
    """Slots of each source (column) in each shard (row): a multinomial draw by
    what is still to be placed. Columns sum to ``blocks``."""
    rng, left, rows = np.random.default_rng(seed), blocks.astype(np.int64).copy(), []
    while left.sum() > slots:
        draw = np.minimum(rng.multinomial(slots, left / left.sum()), left)
        while (short := slots - draw.sum()) > 0:  # a source ran out: the others fill its place
            more = left - draw
            draw += np.minimum(rng.multinomial(short, more / more.sum()), more)
        rows.append(draw)
        left -= draw
    return np.array([*rows, left])


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed pseudorandom permutation of 0..size-1 at ``index``: a Feistel
    network over the next power of four, walked until it falls inside."""
    half = max(1, (max(2, size) - 1).bit_length() + 1 >> 1)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> np.uint64(half), out[outside] & mask
        for step in range(4):
            mixed = (right + np.uint64((key * 4 + step) % 2**32 + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[outside] = left << np.uint64(half) | right
        outside = out >= size
    return out.astype(np.int64)


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with the word count of each text as ``size`` (null text: 0)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def text_parts(text: str, size: int, start: int, block_words: int) -> list[str]:
    """A text of ``size`` words, cut into the parts that lie in each block when ``start`` words lie before it.

    Cuts are at the starts of words, so that the parts add up to the text.
    """
    inner = range(block_words - start % block_words, size, block_words)
    if not inner:
        return [text]
    starts = np.fromiter((m.start() for m in FIND_WORD.finditer(text)), np.int64, size)
    cuts = [0, *starts[inner].tolist(), len(text)]
    return [text[a:b] for a, b in pairwise(cuts)]


class Mix:
    """The plan of a mix over ``docs``, which need ``doc_id``, ``text`` and ``source``.

    Only one number per source and shard is held on the driver. Null sources
    are a source of their own, the last in order. Texts with no words are in no
    block. Repeated rows count each. Equal input gives an equal mix.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS,
                 shard_slots: int = SHARD_SLOTS, seed: int = 17):
        self.docs, self.block_words, self.seed = docs, block_words, seed
        totals = sized(docs.select("text", "source")).groupBy("source").agg(F.sum("size").alias("size")).collect()
        totals.sort(key=lambda r: (r.source is None, r.source))  # Python sorts text by code point
        self.sources = [r.source for r in totals]
        self.sizes = [r["size"] for r in totals]
        self.targets = source_targets(self.sizes, [weights[i % len(weights)] for i in range(len(totals))],
                                      share, repeats)
        self.blocks = [-(-n // block_words) for n in self.sizes]
        # In blocks of the source's own mean length: its last one is shorter, which tells in a small source.
        wanted = [min(max(1, round(t * b / n)), repeats * b) if t else 0
                  for t, b, n in zip(self.targets, self.blocks, self.sizes, strict=True)]
        self.draws = shard_draws(np.array(wanted, np.int64), shard_slots, seed)

    def numbered(self, docs: DataFrame, *columns: str) -> DataFrame:
        """The given columns of ``docs`` with ``source_no``, ``size`` and
        ``start``, the words of the same source that lie before the document.
        Each source is cut into buckets, so none is ordered in a single task."""
        names = docs.sparkSession.createDataFrame(
            [(i, s, n, t) for i, (s, n, t) in enumerate(zip(self.sources, self.sizes, self.targets, strict=True))],
            "source_no int, source_name string, source_size long, target double")
        order = F.xxhash64("doc_id", "text")
        rows = (sized(docs).withColumn("bucket", F.pmod(order, F.lit(1 + sum(self.sizes) // BUCKET_WORDS)))
                .withColumn("order", order)
                .join(F.broadcast(names), F.col("source").eqNullSafe(F.col("source_name")))
                .select(*columns, "source_no", "source_size", "target", "size", "bucket", "order"))
        before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        starts = (rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
                  .select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start")))
        inside = (Window.partitionBy("source_no", "bucket").orderBy("order")
                  .rowsBetween(Window.unboundedPreceding, -1))
        return (rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
                .join(starts, ["source_no", "bucket"])
                .withColumn("start", F.col("bucket_start") + F.col("within"))
                .select(*columns, "source_no", "source_size", "target", "size", "start"))

    def slots(self) -> DataFrame:
        """One row per slot: ``shard``, ``slot``, ``source_no`` and the ``block`` it takes."""
        first = np.cumsum(self.draws, axis=0) - self.draws
        rows = [(i, self.draws[i].tolist(), first[i].tolist()) for i in range(len(self.draws))]
        blocks, seed = self.blocks, self.seed

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, counts, firsts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    source = np.repeat(np.arange(len(counts)), counts)
                    taken = [permuted(np.arange(f, f + n) % blocks[s], blocks[s], seed + s)
                             for s, (n, f) in enumerate(zip(counts, firsts, strict=True)) if n]
                    slot = np.random.default_rng((seed, shard)).permutation(len(source))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(slot), shard)), pa.array(slot), pa.array(source.astype(np.int32)),
                         pa.array(np.concatenate([np.zeros(0, np.int64), *taken]))],
                        ["shard", "slot", "source_no", "block"])

        spark = self.docs.sparkSession
        shards = spark.createDataFrame(rows, "shard long, counts array<long>, firsts array<long>")
        return (shards.repartition(min(len(rows), task_count(self.docs))).mapInArrow(
            placed, "shard long, slot long, source_no int, block long"))

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Each document once for every ``block`` that it reaches into, with the
        range of its words there: ``from_word`` to before ``to_word``."""
        n, start, end = F.lit(self.block_words), F.col("start"), F.col("start") + F.col("size")
        block = F.explode(F.sequence(F.floor(start / n), F.floor((end - 1) / n)))
        return (docs.where("size > 0").withColumn("block", block)
                .withColumn("from_word", F.greatest(F.col("block") * n - start, F.lit(0)))
                .withColumn("to_word", F.least((F.col("block") + 1) * n - start, F.col("size"))))

    def taken(self) -> DataFrame:
        """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words that
        the mix takes, repeats counted) and ``source`` of every document."""
        docs = self.numbered(self.docs, "doc_id", "source")
        times = self.slots().groupBy("source_no", "block").agg(F.count("*").alias("times"))
        words = (F.col("to_word") - F.col("from_word")) * F.coalesce("times", F.lit(0))
        columns = ["doc_id", "size", "source_size", "target"]
        some = (self.pieces(docs).join(times, ["source_no", "block"], "left")
                .groupBy("source", "start", *columns).agg(F.sum(words).cast("long").alias("taken")))
        none = docs.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
        return some.select(*columns, "taken", "source").union(none.select(*columns, "taken", "source"))

    def texts(self) -> DataFrame:
        """The mix itself: ``shard``, ``slot`` and the columns of the documents,
        with the part of the text that lies in the slot's block and its length
        in ``n_chars`` if there is such a column."""
        kept = [c for c in self.docs.columns if c.lower() not in ("shard", "slot")]
        inner = {c: f"own_{i}" for i, c in enumerate(kept)}  # a document's columns may have any name
        packed = self.docs.select("doc_id", "text", "source", F.struct(
            *[F.col(f"`{c}`").alias(inner[c]) for c in kept if c != "text"]).alias("own"))
        numbered = self.numbered(packed, "own", "text").where("size > 0").select(
            "source_no", "start", "size", "text", "own")
        block_words = self.block_words

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                source, own = batch.column("source_no"), batch.column("own")
                rows, blocks, parts, length = [], [], [], 0
                ranges = zip(batch.column("start").to_pylist(), batch.column("size").to_pylist(), strict=True)
                for row, (start, size) in enumerate(ranges):
                    text = batch.column("text")[row].as_py()
                    found = text_parts(text, size, start, block_words)
                    rows += [row] * len(found)
                    blocks += range(start // block_words, start // block_words + len(found))
                    parts += found
                    length += len(text)
                    if length >= PART_BYTES or row == batch.num_rows - 1:
                        at = pa.array(rows, pa.int64())
                        yield pa.RecordBatch.from_arrays(
                            [source.take(at), pa.array(blocks, pa.int64()), pa.array(parts, pa.string()), own.take(at)],
                            ["source_no", "block", "part", "own"])
                        rows, blocks, parts, length = [], [], [], 0

        slim = numbered.mapInArrow(cut, StructType([
            StructField("source_no", IntegerType()), StructField("block", LongType()), StructField("part", StringType()),
            StructField("own", packed.schema["own"].dataType)]))
        mixed = slim.join(self.slots(), ["source_no", "block"])
        columns = {c: F.col(f"own.{inner[c]}") for c in kept if c != "text"} | {"text": F.col("part")}
        if "n_chars" in columns:
            columns["n_chars"] = F.length("part").cast(self.docs.schema["n_chars"].dataType)
        return mixed.select("shard", "slot", *[columns[c].alias(c) for c in kept])
