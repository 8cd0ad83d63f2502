"""Near-duplicate vectors by an inverted multi-index.

Vectors are scaled to length one and cut in two halves, each with a codebook
of its own. The two nearest codewords name the cell of a product grid where a
vector is stored. A search visits cells in the order of the summed distances
to their codewords and stops at a margin beyond the nearest; the margin is set
so that a chosen share of neighbours at the least cosine (by default all that
were tried) would still be found.
What shares a cell is then compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.links import TILE, Forest, components, split_keys
from teamusage.llm.work import stored

LEAST_COSINE = 0.93
TARGET_RECALL = 1.0
CODEWORDS = 16  # per half
SAMPLE_ROWS = 4096  # vectors that the codebooks and the margin are fitted on
ROUNDS = 12
PROBES = 4  # made-up neighbours of each sampled vector


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision; by the largest part first, so nothing overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    square = (rows * rows).sum(axis=1)[:, None] + (words * words).sum(axis=1) - 2 * rows @ words.T
    return np.sqrt(np.maximum(square, 0))


class MultiIndex:
    """Codebooks for both halves and the margin of a search."""

    def __init__(self, sample: np.ndarray, least_cosine: float, recall: float, seed: int = 5):
        rng, self.cut = np.random.default_rng(seed), sample.shape[1] // 2
        self.books = []
        for half in (sample[:, :self.cut], sample[:, self.cut:]):
            words = half[rng.permutation(len(half))[:CODEWORDS]]
            for _ in range(ROUNDS):
                own = distances(half, words).argmin(axis=1)
                words = np.stack([half[own == k].mean(axis=0) if (own == k).any() else w for k, w in enumerate(words)])
            self.books.append(words)
        # Neighbours at exactly the least cosine, in random directions: the hardest to find.
        sample = np.tile(sample, (PROBES, 1))
        away = rng.standard_normal(sample.shape)
        away -= (away * sample).sum(axis=1, keepdims=True) * sample
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        probes = least_cosine * sample + (1 - least_cosine**2) ** 0.5 * away
        beyond = self.beyond(probes)[np.arange(len(sample)), self.beyond(sample).argmin(axis=1)]
        self.margin = float(np.quantile(beyond, recall))

    def beyond(self, rows: np.ndarray) -> np.ndarray:
        """For each row and cell, how much farther its two codewords are than the nearest cell's."""
        one, two = distances(rows[:, :self.cut], self.books[0]), distances(rows[:, self.cut:], self.books[1])
        grid = one[:, :, None] + two[:, None, :]
        grid -= grid.min(axis=(1, 2), keepdims=True)
        return grid.reshape(len(rows), -1)


def cell_links(table: pa.Table, least_cosine: float) -> pa.Table:
    """Compare the rows of one cell. Gives each row's number of linked vectors
    (``b`` null) and links that connect what all links connect. Of a pair, the
    row with the smaller node is at home here, or both are."""
    node, size, side = (table[c].to_numpy() for c in ("node", "size", "side"))
    guest = table["guest"].to_numpy(zero_copy_only=False)
    vectors = scaled(table["vector"].combine_chunks().flatten().to_numpy().reshape(len(node), -1).astype(np.float64))
    left = np.flatnonzero(~guest)
    forest, links = Forest(len(node)), np.zeros(len(node), np.int64)
    for i in range(0, len(left), TILE):
        rows = left[i:i + TILE]
        for j in range(0, len(node), TILE):
            cols = np.arange(j, min(j + TILE, len(node)))
            cosine = vectors[rows] @ vectors[cols].T
            near = (cosine >= least_cosine) & (node[rows][:, None] < node[cols][None, :])
            near &= (side[rows][:, None] != side[cols][None, :]) | (side[cols][None, :] == 0)
            if near.any():
                links[rows] += near @ size[cols]
                links[cols] += size[rows] @ near
                forest.connect(rows, cols, near, 1 - cosine)
    some, pairs = np.flatnonzero(links), np.array(forest.kept, np.int64).reshape(-1, 2)
    return pa.table({"a": np.concatenate([node[some], node[pairs[:, 0]]]),
                     "b": pa.array([None] * len(some) + node[pairs[:, 1]].tolist(), pa.int64()),
                     "links": np.concatenate([links[some], np.zeros(len(pairs), np.int64)])})


def vector_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``vectors``: ``vec_id``, ``embedding`` (array of float or double) and
    ``label``. Vectors link when their labels are equal and not null and their
    cosine is at least ``least_cosine``; ``component_id`` is the smallest id that
    links reach. Null and zero vectors and those with null or non-finite parts
    link with nothing. Equal vectors are searched as one. Vectors of another
    length than the most common one link with their equals only.
    """
    x, infinite = F.col("embedding"), float("inf")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < infinite)) & F.exists(x, lambda v: v != 0)
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "node", F.when(F.coalesce(sound, F.lit(False)) & F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    classes = stored(rows.where("node is not null").groupBy("node", "label", "embedding").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("size")), "distinct-vectors")
    links = classes.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).cast("long").alias("links")).limit(0)
    common = classes.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common and common.n > 1:
        usual = classes.where(F.size("embedding") == common.n)
        sample = usual.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("embedding").collect()
        index = MultiIndex(scaled(np.array([r.embedding for r in sample], np.float64)), least_cosine, recall)

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                    found = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                    beyond = index.beyond(scaled(found.astype(np.float64)))
                    at, cell = np.nonzero(beyond <= index.margin)
                    home = beyond.argmin(axis=1)
                    yield pa.RecordBatch.from_arrays([*part.take(pa.array(at)).columns, pa.array(cell), pa.array(cell != home[at])],
                                                     [*part.schema.names, "cell", "guest"])

        slim = usual.select("node", "label", "size", F.col("embedding").cast("array<double>").alias("vector"))
        wide = slim.withColumns({"cell": F.lit(0).cast("long"), "guest": F.lit(False)}).schema
        dealt = slim.mapInArrow(visits, wide)
        dealt = split_keys(dealt.withColumn("key", F.xxhash64("label", "cell")), "node")
        links = stored(dealt.groupBy("key", "part").applyInArrow(
            lambda table: cell_links(table, least_cosine), "a long, b long, links long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    groups = components(links.where("b is not null").select("a", "b"))
    members = classes.join(groups, "node", "left").select("node", "least", "size", F.coalesce("root", "node").alias("root"))
    named = (members.join(members.groupBy("root").agg(F.min("least").alias("component_id")), "root")
             .join(counts, "node", "left")
             .select("node", "component_id", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    return rows.join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))
