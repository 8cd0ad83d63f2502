"""Links between near-equal items, and the groups that links connect.

``hamming_links`` compares the bit signatures that share a key and returns
few links that connect the same items as all links would (a spanning
forest), so a group of thousands of copies yields thousands of links, not
millions. ``components`` turns links into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.work import task_count

# Rows of one key that one task compares; larger keys are cut into chunks and
# every pair of chunks becomes a piece of work of its own.
CHUNK_ROWS = 8192
TILE = 1024
FEW = 64  # keys of at most so many rows are compared together
WORTH_A_CUT = 0.95  # a node of a vantage-point tree is cut if at most this share of its comparisons is left
NUMPY_KINDS = {"bigint": "i8", "int": "i4", "binary": "O"}

Likely = Callable[[np.ndarray, np.ndarray], np.ndarray]
Sure = Callable[[np.void, np.void], bool]


def components(links: DataFrame) -> DataFrame:
    """Connected groups of an undirected graph.

    ``links`` has long columns ``a`` and ``b``. Returns one row per linked
    node: ``node`` and ``root``, the smallest node it can reach. Each round
    points all larger neighbours of a node at its smallest neighbour, then
    all smaller ones, which shortens every path until only stars remain; the
    number of rounds grows with the logarithm of the longest path. Rounds are
    checkpointed to the shared folder. Null and self links are ignored.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = edges.checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b"))
        edges = smaller.where("a <> b").distinct().checkpoint()


def split_keys(rows: DataFrame, spread_by: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Cut the rows of very common keys into chunks.

    Adds ``part`` (which pair of chunks) and ``side``: 0 where all rows of the
    part are compared with each other, else 1 or 2 for rows that are compared
    with the other side only. Every two rows of a key meet in exactly one part.
    """
    hot = (rows.groupBy("key").count().where(F.col("count") > chunk_rows)
           .select("key", F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks")))
    n, own = F.coalesce("chunks", F.lit(1)), F.col("own")
    pairs = F.transform(F.sequence(F.lit(0), n - 1), lambda other: F.struct(
        (F.least(own, other) * n + F.greatest(own, other)).cast("int").alias("part"),
        F.when(own == other, 0).when(own < other, 1).otherwise(2).cast("int").alias("side")))
    return (rows.join(hot, "key", "left")
            .withColumn("own", F.pmod(F.xxhash64(spread_by), n).cast("int"))
            .select(*rows.columns, F.inline(pairs)))


class Forest:
    """Union-find over local positions that keeps the links that joined groups.

    ``sure(i, j)``, if given, has the last word on a link; it is asked only
    where the link would join two groups.
    """

    def __init__(self, n: int, sure: Callable[[int, int], bool] | None = None):
        self.parent = list(range(n))
        self.sure = sure
        self.kept: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def roots(self, positions: np.ndarray) -> np.ndarray:
        return np.fromiter(map(self.root, positions.tolist()), np.int64, len(positions))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        for i, j in zip(left.tolist(), right.tolist(), strict=True):
            a, b = self.root(i), self.root(j)
            if a != b and (self.sure is None or self.sure(i, j)):
                self.parent[max(a, b)] = min(a, b)
                self.kept.append((i, j))

    def connect(self, rows: np.ndarray, cols: np.ndarray, near: np.ndarray, apart: np.ndarray) -> None:
        """Add what the pairs of ``rows`` and ``cols`` that are ``near`` connect:
        each row's nearest first, until no pair is left between two groups."""
        while True:
            near &= self.roots(rows)[:, None] != self.roots(cols)[None, :]
            hit = np.flatnonzero(near.any(axis=1))
            if not len(hit):
                return
            nearest = np.where(near[hit], apart[hit], 255).argmin(axis=1)
            near[hit, nearest] = False
            self.add(rows[hit], cols[nearest])


def vantage_shards(bits: np.ndarray, rows: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The leaves of a vantage-point tree over ``rows``: home rows and guests.

    Two rows at most ``most`` bits apart are either at home in one leaf, or one
    is a guest where the other is at home; no pair meets twice. A node keeps
    the rows within a radius of its vantage point apart from the rest. By the
    triangle inequality only rows within ``most`` of the radius can have a
    partner across, so only those visit. A node is left whole where the visits
    would cost what the cut saves, as with large ``most``.
    """
    waiting = [(rows, rows[:0])]
    while waiting:
        homes, guests = waiting.pop()
        if len(homes) > FEW:
            vantage = bits[homes[len(homes) // 2]]
            apart, away = (np.bitwise_count(bits[some] ^ vantage).astype(int) for some in (homes, guests))
            radius = int(np.median(apart))
            inside = apart <= radius
            halves = [(homes[inside], np.concatenate([guests[away <= radius + most], homes[~inside & (apart <= radius + most)]])),
                      (homes[~inside], guests[away > radius - most])]
            if sum(map(comparisons, halves)) < WORTH_A_CUT * comparisons((homes, guests)):
                waiting += halves
                continue
        yield homes, guests


def comparisons(shard: tuple[np.ndarray, np.ndarray]) -> float:
    homes, guests = map(len, shard)
    return homes * (homes / 2 + guests)


def forest_of(table: np.ndarray, most: int, likely: Likely | None = None, sure: Sure | None = None) -> list[tuple[int, int]]:
    """Links between positions in ``table`` that connect what all its pairs of
    equal key and part connect that pass: at ``most`` differing bits, not both
    on side 1 or both on side 2, ``likely`` and ``sure``."""
    bits, side = table["bits"].view(np.uint64), table["side"]
    forest = Forest(len(table), sure and (lambda i, j: sure(table[i], table[j])))

    def passing(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        met = (side[i] == 0) | (side[i] != side[j])
        return met & likely(table[i], table[j]) if likely else met

    change = np.flatnonzero((np.diff(table["key"]) != 0) | (np.diff(table["part"]) != 0)) + 1
    cuts = np.array([0, *change, len(table)])
    sizes = np.diff(cuts)

    # Small groups, all at once: each row with the next in its group, then with the one after that.
    after = np.repeat(np.where(sizes <= FEW, cuts[1:], 0), sizes) - np.arange(len(table)) - 1
    left, found = np.flatnonzero(after > 0), []
    for step in range(1, FEW):
        left = left[after[left] >= step]
        apart = np.bitwise_count(bits[left] ^ bits[left + step])
        near = apart <= most
        i = left[near]
        passed = passing(i, i + step)
        found.append(np.stack([apart[near][passed], i[passed], i[passed] + step]))
    apart, i, j = np.concatenate(found, axis=1)
    order = np.argsort(apart, kind="stable")
    forest.add(i[order], j[order])

    def compare(rows: np.ndarray, cols: np.ndarray, own: bool) -> None:
        sides = {side[rows].min(), side[rows].max(), side[cols].min(), side[cols].max()}
        if len(sides) == 1 and sides != {0}:  # none of these meet
            return
        apart = np.bitwise_count(bits[rows][:, None] ^ bits[cols][None, :])
        near = apart <= most
        if own:
            near &= rows[:, None] < cols[None, :]
        i, j = np.nonzero(near)
        near[i, j] = passing(rows[i], cols[j])
        forest.connect(rows, cols, near, apart)

    for start, end in zip(cuts[:-1][sizes > FEW], cuts[1:][sizes > FEW], strict=True):
        for homes, guests in vantage_shards(bits, np.arange(start, end), most):
            for a in range(0, len(homes), TILE):
                rows = homes[a:a + TILE]
                for b in range(a, len(homes), TILE):
                    compare(rows, homes[b:b + TILE], own=True)
                for b in range(0, len(guests), TILE):
                    compare(rows, guests[b:b + TILE], own=False)
    return forest.kept


def hamming_links(rows: DataFrame, most: int, likely: Likely | None = None, sure: Sure | None = None) -> DataFrame:
    """Links (``a``, ``b``) between rows of equal ``key`` whose ``bits`` differ
    in at most ``most`` places.

    ``rows``: long ``key``, long ``bits``, long ``node`` and columns for further
    checks. ``likely`` takes two equally long arrays of rows and says which
    pairs may link; ``sure`` decides on one pair and can be slow. The result
    connects exactly the nodes that all passing pairs connect within each key,
    in fewer links. No key is too large: see ``split_keys``.
    """
    dealt = (split_keys(rows, "node").repartition(task_count(rows), "key", "part")
             .sortWithinPartitions("key", "part", "side"))
    kinds = [(name, NUMPY_KINDS[kind]) for name, kind in dealt.dtypes]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(table: np.ndarray) -> pa.RecordBatch:
            at = np.array(forest_of(table, most, likely, sure), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(table["node"][at[:, k]]) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            table = np.empty(batch.num_rows, kinds)
            for name, _ in kinds:
                table[name] = batch.column(name).to_numpy(zero_copy_only=False)
            if not len(table):
                continue
            held.append(table)
            first, last = held[0][0], table[-1]
            if (first["key"], first["part"]) != (last["key"], last["part"]):
                # The last key may go on in the next batch, so it waits.
                whole = np.concatenate(held)
                rest = np.flatnonzero((whole["key"] != last["key"]) | (whole["part"] != last["part"]))[-1] + 1
                held = [whole[rest:]]
                yield links(whole[:rest])
        if held:
            yield links(np.concatenate(held))

    return dealt.mapInArrow(search, "a long, b long")
