"""Language-model scores of documents.

Texts are scored twice: by word frequencies alone, and by an n-gram model in
which each word depends on the two before it. In the model every word that
occurs at least twice has a symbol of its own and all others share one; the
share of those is left half to words that occur once and half to words never seen.

Words are counted over the whole corpus. Each task turns a batch of documents
into its distinct words and a stream of numbers into them. A batch sends the
hashes of its words to the tasks of their hash ranges, which answer with counts
and symbols. N-grams do the same: a batch sends its distinct ones to their
ranges, each of which builds the trie of its range and answers with counts. All
n-grams are kept, and there are as many ranges as the corpus needs, so the model
grows with the corpus while no task holds more than its range.

What travels is most of the work's disk space. So it goes as sorted columns of
small numbers, which compress well: common words have small symbols, and the
n-grams of a batch are in the order of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.ngram_trie import Trie
from teamusage.llm.work import mixed, stored, task_count

LEVELS = 3
LEAST_SEEN = 2  # what occurs once tells of what is yet unseen
RANGE_TOKENS = 2_000_000  # tokens of the corpus for each hash range of n-grams
CAUTION = (0, 300, 30)  # a context counts as if it had also seen so many words that the next shorter one expects
BATCH_TOKENS = 2_000_000
RARE = 0  # the symbol of all other words
HALF = np.uint64(32)  # bits of a symbol; two make a context


def packed(values: np.ndarray, kind: type = np.uint32) -> bytes:
    """Numbers in few bytes: first the lowest byte of all, then the next one."""
    planes = np.ascontiguousarray(values, kind).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, length: int, kind: type = np.uint32) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, length * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, length).T).view(kind).reshape(length)


def ranges_of(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts hashes by their range, and where each range begins and ends in it."""
    own = ((hashes >> HALF) * np.uint64(ranges) >> HALF).astype(np.uint16 if ranges < 1 << 16 else np.uint32)
    return np.argsort(own, kind="stable"), np.append(0, np.cumsum(np.bincount(own, minlength=ranges)))


def batches_of_words(docs: DataFrame) -> DataFrame:
    """One row per batch of documents: ``batch``, ``ids``, ``held_out``, ``sizes``
    (tokens of each), ``stream`` (packed numbers of its words), ``n_words``,
    ``words`` (hashes of the distinct ones, that of the empty word for the end of
    a text) and ``seen`` (their packed counts in documents that are not held out)."""
    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, tokens, number, parts = 0, 0, {b"": 0}, []
            for i, text in enumerate(batch.column("text"), 1):
                words = (text.as_py() or "").encode().lower().split()
                parts.append(np.array([*(number.setdefault(w, len(number)) for w in words), 0], np.uint32))
                tokens += len(parts[-1])
                if tokens < BATCH_TOKENS and i < batch.num_rows:
                    continue
                some, stream, sizes = batch.slice(start, i - start), np.concatenate(parts), np.array(list(map(len, parts)))
                learn = np.repeat(~np.array(some["held_out"].to_pylist(), bool), sizes)
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
                yield pa.RecordBatch.from_arrays([
                    some["key"].slice(0, 1), *(pa.array([some[c].to_pylist()], pa.list_(kind)) for c, kind in (
                        ("doc_id", pa.int64()), ("held_out", pa.bool_()))),
                    pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([packed(stream)], pa.binary()),
                    pa.array([len(number)], pa.int64()), pa.array([hashes.tobytes()], pa.binary()),
                    pa.array([packed(np.bincount(stream[learn], minlength=len(number)))], pa.binary())],
                    ["batch", "ids", "held_out", "sizes", "stream", "n_words", "words", "seen"])
                start, tokens, number, parts = i, 0, {b"": 0}, []

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text",
                       F.monotonically_increasing_id().alias("key"))
    return slim.mapInArrow(batched, "batch long, ids array<long>, held_out array<boolean>, sizes array<long>, "
                                    "stream binary, n_words long, words binary, seen binary")


def word_counts(batches: DataFrame, ranges: int) -> DataFrame:
    """``batch``, ``range``, ``n``, ``at``, ``counts`` and ``symbols``: what all
    documents to learn from say about the words of a batch in a range.

    The first row of each range also has its ``tokens``, ``distinct`` words and
    those that occur ``once``; the others have 0.
    """
    def sent(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (part.slice(i, 1).to_pylist()[0] for part in rows for i in range(part.num_rows)):
            hashes, seen = np.frombuffer(row["words"], np.uint64), unpacked(row["seen"], row["n_words"])
            order, cuts = ranges_of(hashes, ranges)
            full = np.flatnonzero(np.diff(cuts))
            own = [order[cuts[r]:cuts[r + 1]] for r in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["batch"]] * len(full), pa.int64()), pa.array(full, pa.int64()),
                 pa.array(list(map(len, own)), pa.int64()), pa.array([packed(np.diff(at, prepend=0)) for at in own], pa.binary()),
                 pa.array([hashes[at].tobytes() for at in own], pa.binary()), pa.array([packed(seen[at]) for at in own], pa.binary())],
                ["batch", "range", "n", "at", "words", "seen"])

    def counted(part: pa.Table) -> pa.Table:
        sizes = part["n"].to_pylist()
        words = np.frombuffer(b"".join(part["words"].to_pylist()), np.uint64)
        seen = np.concatenate([unpacked(x, n) for x, n in zip(part["seen"].to_pylist(), sizes, strict=True)])
        distinct, place = np.unique(words, return_inverse=True)
        counts = np.bincount(place, seen, len(distinct)).astype(np.int64)
        # The most common word of each range comes first, then the second of each.
        symbols = np.empty(len(counts), np.int64)
        symbols[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) * ranges + part["range"][0].as_py() + 1
        symbols[counts < LEAST_SEEN] = RARE
        cuts = np.cumsum(sizes)[:-1]
        out = part.select(["batch", "range", "n", "at"])
        for name, values in (("counts", counts), ("symbols", symbols)):
            kind = np.uint64 if name == "counts" else np.uint32
            out = out.append_column(name, pa.array([packed(x, kind) for x in np.split(values[place], cuts)], pa.binary()))
        for name, total in (("tokens", counts.sum()), ("distinct", (counts > 0).sum()), ("once", (counts == 1).sum())):
            out = out.append_column(name, pa.array([int(total)] + [0] * (len(sizes) - 1), pa.int64()))
        return out

    return batches.select("batch", "n_words", "words", "seen").mapInArrow(
        sent, "batch long, range long, n long, at binary, words binary, seen binary").groupBy("range").applyInArrow(
        counted, "batch long, range long, n long, at binary, counts binary, symbols binary, tokens long, distinct long, once long")


class Grams:
    """The distinct runs of ``level`` + 1 symbols in a stream of texts, in the
    order of their symbols: ``contexts`` (one or two symbols) and ``lasts``.
    ``shorter`` are the runs of one symbol less, if known."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, level: int, shorter: Grams | None = None):
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.at = np.flatnonzero(place >= level)  # where a whole run ends
        if level > 1:
            shorter = shorter or Grams(symbols, sizes, level - 1)
            before = shorter.spread(np.arange(len(shorter.lasts)), len(symbols)).astype(np.uint64)
        else:
            before = symbols
        keys = before[self.at - 1] << HALF | symbols[self.at]
        self.order = np.argsort(keys)
        keys = keys[self.order]
        self.new = np.ones(len(keys), bool)
        self.new[1:] = keys[1:] != keys[:-1]
        keys = keys[self.new]
        self.contexts, self.lasts = keys >> HALF, keys & np.uint64(0xFFFFFFFF)
        if level > 1:
            self.contexts = (shorter.contexts << HALF | shorter.lasts)[self.contexts.astype(np.int64)]

    def count(self, learn: np.ndarray) -> np.ndarray:
        """How often each run ends where ``learn`` is true."""
        if not len(self.lasts):
            return np.zeros(0, np.int64)
        return np.add.reduceat(learn[self.at[self.order]].astype(np.int64), np.flatnonzero(self.new))

    def spread(self, values: np.ndarray, length: int) -> np.ndarray:
        """The value of each run at the place where it ends, 0 where none does."""
        out = np.zeros(length, np.int64)
        out[self.at[self.order]] = values[np.cumsum(self.new) - 1]
        return out

    def by_range(self, ranges: int) -> tuple[np.ndarray, np.ndarray]:
        """``ranges_of`` the runs; a common context is spread over all."""
        return ranges_of(mixed(mixed(self.contexts) + self.lasts), ranges)


def chances(counts: list[np.ndarray], starts: np.ndarray, tokens: int) -> np.ndarray:
    """Probability of each symbol of a stream after the ones before it in its
    text, from the ``counts`` of the runs of 1, 2 and 3 symbols that end there;
    ``starts`` says where texts begin.

    Each context adds to its own counts what the next shorter one expects. A
    run's context is the shorter run that ends one place before.
    """
    chance = counts[0] / (tokens + 1)
    for level in range(1, len(counts)):
        context = np.append(0, counts[level - 1][:-1])
        context[starts] = 0  # nothing comes before a text
        chance = (counts[level] + CAUTION[level] * chance) / (context + CAUTION[level])
    return chance


def symbols_of(row: dict, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The count and the symbol of each word of a batch, from the answers of all ranges."""
    counts, symbols = np.zeros(row["n_words"], np.int64), np.zeros(row["n_words"], np.uint64)
    for answer in found.to_pylist():
        at = np.cumsum(unpacked(answer["at"], answer["n"]), dtype=np.int64)
        counts[at] = unpacked(answer["counts"], answer["n"], np.uint64)
        symbols[at] = unpacked(answer["symbols"], answer["n"])
    return counts, symbols


def ngram_counts(batches: DataFrame, words: DataFrame, ranges: int) -> DataFrame:
    """``batch``, ``level``, ``range``, ``n`` and ``counts``: how often the documents to
    learn from hold the n-grams that a batch has in a range, in ``Grams`` order."""
    def sent(batch: pa.Table, found: pa.Table) -> pa.Table:
        row = batch.to_pylist()[0]
        sizes = np.array(row["sizes"])
        learn = np.repeat(~np.array(row["held_out"], bool), sizes)
        symbols, grams, out = symbols_of(row, found)[1][unpacked(row["stream"], sizes.sum())], None, []
        for level in range(1, LEVELS):
            grams = Grams(symbols, sizes, level, grams)
            seen = grams.count(learn)
            order, cuts = grams.by_range(ranges)
            for r in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[r]:cuts[r + 1]]
                out.append({"batch": row["batch"], "level": level, "range": r, "n": len(own),
                            "contexts": packed(np.diff(grams.contexts[own], prepend=np.uint64(0)), np.uint64),
                            "lasts": packed(grams.lasts[own]), "seen": packed(seen[own])})
        return pa.Table.from_pylist(out, pa.schema([
            *((c, pa.int64()) for c in ("batch", "level", "range", "n")), *((c, pa.binary()) for c in ("contexts", "lasts", "seen"))]))

    def counted(part: pa.Table) -> pa.Table:
        sizes = part["n"].to_pylist()
        contexts = np.concatenate([np.cumsum(unpacked(x, n, np.uint64), dtype=np.uint64)
                                   for x, n in zip(part["contexts"].to_pylist(), sizes, strict=True)])
        lasts, seen = (np.concatenate([unpacked(x, n) for x, n in zip(part[c].to_pylist(), sizes, strict=True)])
                       for c in ("lasts", "seen"))
        learned = seen > 0
        found = Trie(contexts[learned], lasts[learned], seen[learned]).count(contexts, lasts)
        return part.select(["batch", "level", "range", "n"]).append_column(
            "counts", pa.array([packed(x, np.uint64) for x in np.split(found, np.cumsum(sizes)[:-1])], pa.binary()))

    grams = batches.groupBy("batch").cogroup(words.groupBy("batch")).applyInArrow(
        sent, "batch long, level long, range long, n long, contexts binary, lasts binary, seen binary")
    return grams.groupBy("level", "range").applyInArrow(counted, "batch long, level long, range long, n long, counts binary")


def lm_scores(docs: DataFrame) -> DataFrame:
    """Scores of every document in ``docs`` (``doc_id``, ``text``, ``held_out``);
    the model learns from those that are not held out.

    Tokens are the words of a text, A-Z in lower case, and one end. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word
    counts plus a half) and ``score`` (by the model). Null texts count
    as empty. With nothing to learn from, all words are equally unknown.
    """
    batches = stored(batches_of_words(docs), "word-batches")
    all_tokens = batches.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = max(task_count(docs), all_tokens // RANGE_TOKENS + 1)
    words = stored(word_counts(batches, ranges), "word-counts")
    n, distinct, once = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "once")]).first()
    floor = np.log10(n + 0.5 * (distinct + 1))

    def summed(batch: pa.Table, answers: pa.Table) -> pa.Table:
        row = batch.to_pylist()[0]
        level = answers["level"].to_numpy()
        seen, own = symbols_of(row, answers.filter(pa.array(level == 0)))
        sizes = np.array(row["sizes"])
        stream = unpacked(row["stream"], sizes.sum())
        runs, grams = [np.where(own == RARE, once + 1, seen)[stream]], None
        for n_before in range(1, LEVELS):
            grams = Grams(own[stream], sizes, n_before, grams)
            found = answers.filter(pa.array(level == n_before)).sort_by("range").select(["n", "counts"]).to_pylist()
            values = np.zeros(len(grams.lasts), np.int64)
            if found:
                values[grams.by_range(ranges)[0]] = np.concatenate([unpacked(x["counts"], x["n"], np.uint64) for x in found])
            runs.append(grams.spread(values, len(stream)))
        starts = np.cumsum(sizes) - sizes
        model = np.log10(chances(runs, starts, n))
        model += np.where(own == RARE, np.log10(0.5 / np.where(seen > 0, max(1, once), 1)), 0)[stream]
        sums = [np.add.reduceat(x, starts) for x in (
            (seen > 0).astype(np.int64)[stream], (np.log10(seen + 0.5) - floor)[stream], model)]
        return pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "held_out": row["held_out"], "n_tokens": sizes,
                         "n_known": sums[0], "train_tokens": np.full(len(sizes), n), "base_score": sums[1], "score": sums[2]})

    streams = batches.select("batch", "ids", "held_out", "sizes", "stream", "n_words")
    words = words.select("batch", F.lit(0).cast("long").alias("level"), "range", "n", "counts", "at", "symbols")
    answers = words.unionByName(ngram_counts(streams, words, ranges), allowMissingColumns=True)
    return streams.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        summed, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
