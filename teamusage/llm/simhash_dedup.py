"""Near-duplicate documents by SimHash, searched with a vantage-point tree.

Each text becomes a 64-bit fingerprint: a bit is set where more than half of
the text's word shingles have it set in their hash. Texts whose fingerprints
differ in few bits are near copies.

The search is exact. Fingerprints are cut into two blocks more than the bits
that may differ, so near ones agree in at least two blocks, and those that
agree in any two meet. Where many meet, a vantage-point tree parts them by
Hamming distance and compares only shards that can hold near pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.links import components, hamming_links
from teamusage.llm.work import stored

HASH_SEED = 42
HASHES_AT_ONCE = 100_000

# For each byte, its eight bits in eight byte lanes, so that up to 255 of them can be added at once.
MOST_LANE = 255
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, ASCII letters in lower case. A
    shorter text is one shingle; a text with no words has none."""
    found = (text or "").encode().lower().split()
    if not found:
        return []
    joined, sizes = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    k, digest = min(words, len(found)), xxhash.xxh64_intdigest
    return [digest(joined[s:e], HASH_SEED) for s, e in
            zip(starts[:len(found) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``sizes`` hashes, the bits that over half of them have; 0 for an empty run."""
    out, some = np.zeros(len(sizes), np.uint64), sizes > 0
    if some.any():
        sizes = sizes[some]
        starts, parts = np.cumsum(sizes) - sizes, -(-sizes // MOST_LANE)
        first = np.cumsum(parts) - parts
        cuts = np.repeat(starts, parts) + MOST_LANE * (np.arange(parts.sum()) - np.repeat(first, parts))
        sums = np.add.reduceat(LANES[hashes.view(np.uint8).reshape(-1, 8)], cuts, axis=0).view(np.uint8)
        counts = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def flat_runs(runs: Iterable[list[int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lists of hashes laid end to end, and their sizes, a bounded number of hashes at a time."""
    held, sizes = [], []
    for run in runs:
        held += run
        sizes.append(len(run))
        if len(held) >= HASHES_AT_ONCE:
            yield np.array(held, np.uint64), np.array(sizes)
            held, sizes = [], []
    yield np.array(held, np.uint64), np.array(sizes, np.int64)


def simhashes(runs: Iterable[list[int]]) -> np.ndarray:
    """The signed 64-bit SimHash of each list of hashes."""
    return np.concatenate([majority_bits(*some) for some in flat_runs(runs)]).view(np.int64)


def fingerprints(docs: DataFrame, words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id`` and the signed 64-bit ``bits`` of every whole text (0 where it has no words)."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = simhashes(shingle_hashes(text.as_py(), words) for text in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["id", "bits"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        hashed, "id long, bits long")


def near_fingerprints(bits: DataFrame, most: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``bits`` at most ``most`` bits apart."""
    edges = np.linspace(0, 64, most + 3).astype(int).tolist()
    masks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    keys = [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(int(np.uint64(one | other).astype(np.int64))))
            for i, (one, other) in enumerate(combinations(masks, 2))]
    return hamming_links(bits.select(F.explode(F.array(*keys)).alias("key"), "bits", F.col("bits").alias("node")), most)


def simhash_groups(docs: DataFrame, words: int = 4, most_bits: int = 4,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per input row: ``id``, ``bits`` (signed 64-bit
    fingerprint) and ``component_id``, the smallest id among the documents
    that a chain of fingerprints at most ``most_bits`` bits apart reaches,
    itself included. Null and empty texts have fingerprint 0 and are linked
    like any other; null ids never become a ``component_id`` (it is null where
    a group has no other); repeated rows stay repeated.
    """
    prints = stored(fingerprints(docs, words, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = components(near_fingerprints(distinct, most_bits))
    members = distinct.join(groups, distinct.bits == groups.node).select("bits", "least", "root")
    named = members.join(members.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    named = distinct.join(named.select("bits", "component_id"), "bits", "left").select(
        "bits", F.when(F.col("component_id").isNull(), F.col("least")).otherwise(
            F.col("component_id")).alias("component_id"))
    return prints.join(named, "bits").select("id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group stays: the
    one with the smallest ``doc_id``. Rows with a null ``doc_id`` are kept, as
    no other row can be told from them; of repeated rows with the smallest id
    one stays."""
    groups = simhash_groups(docs, words, most_bits)
    kept = groups.where("id = component_id").select(F.col("id").alias("doc_id")).distinct()
    first_of_each = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first_of_each.select(docs.columns).union(docs.where("doc_id is null"))
