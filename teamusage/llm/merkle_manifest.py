"""A Merkle tree over documents, with a proof for each, to tell what changed.

Each row's digest is a leaf. The leaves of one language form a tree in order
of their ids, and the trees' roots form one more tree, so one short root stands
for the whole table. A proof lists the digests beside the path from a leaf to
the root: whoever knows the root can check a single document with it.

A tree is built in place with window functions. Rows are cut into blocks of
``FAN ** LEVELS`` consecutive leaves; a node stands on the row of its first
leaf, so the nodes of a level are a fixed number of rows apart, and ``lag`` and
``lead`` by that offset give the siblings. Parents are hashed on the row of
their first child. The blocks' roots are the leaves of the next, far smaller
tier. No window holds more than one block, however large a language is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamusage.llm.work import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 2  # children of a node
LEVELS = 10  # levels of a block
BLOCK = FAN ** LEVELS


def field(column: str) -> Column:
    """A value as unambiguous text: its length in bytes and itself, or ``-`` for null."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaves(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, leaf``: the digest of each whole row."""
    return docs.select("doc_id", "lang", digest(*[field(c) for c in COLUMNS]).alias("leaf"))


def numbered(rows: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """``rows`` with their ``tree``, their place ``at`` in it (from 0) and its ``size``.

    ``order`` sorts all rows and keeps those of a tree together. Rows are cut
    into sorted slices; a tree's rows in earlier slices are counted per slice.
    """
    slices = stored(
        rows.withColumn("tree", tree).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("slice", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()),
        "merkle-slices")
    tree_slices = Window.partitionBy("tree")
    starts = slices.groupBy("slice", "tree").agg(F.min("place").alias("start"), F.count("*").alias("rows")).select(
        "slice", "tree", F.sum("rows").over(tree_slices).alias("size"),
        (F.sum("rows").over(tree_slices.orderBy("slice")) - F.col("rows") - F.col("start")).alias("shift"))
    return slices.join(starts, ["slice", "tree"]).withColumn("at", F.col("place") + F.col("shift")).drop(
        "slice", "place", "shift")


def _above(nodes: DataFrame) -> tuple[DataFrame, Window]:
    """``nodes`` with ``node_0`` to ``node_LEVELS``, each on the row of its first leaf, and the digests
    before and after each among its siblings (``left_`` and ``right_``, null once the tree has one node)."""
    # The block is a column of its own, so that all windows share one shuffle and sort.
    block = Window.partitionBy("tree", "block").orderBy("at")
    nodes = nodes.withColumns({"block": F.expr(f"at div {BLOCK}"), "node_0": F.col("digest")})
    for level in range(LEVELS):
        step = FAN ** level
        node, slot = F.col(f"node_{level}"), F.expr(f"at div {step} % {FAN}")
        run = F.least(F.lit(FAN), F.ceil((F.col("size") - F.col("at")) / step) + slot)
        here = (F.col("at") % step == 0) & (F.col("size") > step)
        before = [F.when(slot >= d, F.lag(node, d * step).over(block)).otherwise("") for d in range(FAN - 1, 0, -1)]
        after = [F.when(slot + d < run, F.lead(node, d * step).over(block)).otherwise("") for d in range(1, FAN)]
        nodes = nodes.withColumns({f"left_{level}": F.when(here, F.concat(*before)),
                                   f"right_{level}": F.when(here, F.concat(*after))})
        parent = F.when(F.col("size") > step, digest(node, F.col(f"right_{level}"))).otherwise(node)
        nodes = nodes.withColumn(f"node_{level + 1}", F.when(F.col("at") % (step * FAN) == 0, parent))
    return nodes, block


def block_roots(nodes: DataFrame) -> DataFrame:
    """One node per block: the leaves of the next tier."""
    return _above(nodes)[0].where(F.col("at") % BLOCK == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.col(f"node_{LEVELS}").alias("digest"))


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tiers above them; the last has one row per tree, its root."""
    found = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        found.append(stored(block_roots(found[-1]), "merkle-tier"))
        most = -(-most // BLOCK)
    return found


def with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their ``path``: the digests before and after each node on the way up.

    ``above`` has the next tier's ``tree, at, path`` and what else its rows hand down.
    """
    kept = nodes.columns
    nodes, block = _above(nodes)
    empty = F.array().cast("array<struct<left: string, right: string>>")
    nodes = nodes.withColumn(f"path_{LEVELS}", F.when(F.col("at") % BLOCK == 0, empty))
    for level in reversed(range(LEVELS)):
        step = FAN ** level
        slot, parent = F.expr(f"at div {step} % {FAN}"), F.col(f"path_{level + 1}")
        inherited = F.coalesce(parent, *[F.when(slot == d, F.lag(parent, d * step).over(block)) for d in range(1, FAN)])
        own = F.array(F.struct(F.col(f"left_{level}").alias("left"), F.col(f"right_{level}").alias("right")))
        nodes = nodes.withColumn("inherited", F.when(F.col("at") % step == 0, inherited)).withColumn(
            f"path_{level}", F.when(F.col("size") > step, F.concat(own, "inherited")).otherwise(F.col("inherited")))
    upper = above.withColumnsRenamed({"at": "block", "path": "upper_path"})
    return nodes.select(*kept, "block", "path_0").join(upper, ["tree", "block"]).withColumn(
        "path", F.concat("path_0", "upper_path")).drop("path_0", "block", "upper_path")


def _down(found: list[DataFrame], top: DataFrame) -> DataFrame:
    """The paths of the lowest tier, from those of the roots in ``top``."""
    handed = [c for c in top.columns if c not in ("tree", "at", "path")]
    for number in reversed(range(len(found) - 1)):
        top = with_paths(found[number], top)
        if number:
            top = top.select("tree", "at", "path", *handed)
    return top if len(found) > 1 else found[0].join(top.drop("at"), "tree")


def proofs(rows: DataFrame) -> DataFrame:
    """``rows`` of ``doc_id, lang, leaf`` (and others) with ``subroot``, ``root`` and ``path``."""
    nodes = numbered(rows, field("lang"), ["lang", "doc_id", "leaf"]).withColumn("digest", F.col("leaf"))
    lower = tiers(nodes)
    langs = nodes.where("at = 0").select("lang", F.col("tree").alias("lang_tree"))
    subroots = langs.join(lower[-1].select(F.col("tree").alias("lang_tree"), "digest"), "lang_tree")
    upper = tiers(stored(numbered(subroots, F.lit(""), ["lang"]), "merkle-subroots"))
    root = upper[-1].select("tree", F.lit(0).cast("long").alias("at"), F.col("digest").alias("root"),
                            F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    tops = stored(_down(upper, root).select(F.col("lang_tree").alias("tree"), F.lit(0).cast("long").alias("at"),
                                            F.col("digest").alias("subroot"), "root", "path"), "merkle-tops")
    return _down(lower, tops).select(*rows.columns, "subroot", "root", "path")


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, leaf, subroot, root, path`` of every row of ``docs``.

    Rows of a language ascend by id, null ids first; rows that share an id
    ascend by digest, and repeated rows are leaves each. Null languages form a
    tree of their own, ahead of the others. No documents give no rows.
    Columns other than ``COLUMNS`` are not covered.
    """
    return proofs(stored(leaves(docs), "merkle-leaves"))


def verify(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Check the rows of ``found``, a later copy, against the tree of ``docs``.

    ``folded_root`` is the root that follows from the copy's row of the same id
    and the original siblings; ``verified`` says whether it is the root. A row
    that the copy lacks has a null ``folded_root`` and is not verified. If the
    copy has several rows of an id, the one with the least digest is checked.
    ``proof_sha256`` is a digest of the siblings on the path, from the leaf up.
    """
    seen = leaves(found).groupBy(F.col("doc_id").alias("seen_id")).agg(F.min("leaf").alias("found_leaf"))
    originals = stored(leaves(docs), "merkle-leaves")
    both = originals.join(seen, originals["doc_id"].eqNullSafe(seen["seen_id"]), "left").drop("seen_id")
    folded = F.aggregate("path", F.col("found_leaf"), lambda node, beside: digest(beside["left"], node, beside["right"]))
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return proofs(both).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
