"""Document lengths from flat token files that have no index.

A token file is a stream of fixed-width ids in which a reserved id ends each
document. Files are read in blocks; in each, one vectorised search finds the
end ids. A document may run on over any number of blocks and files: each file
reports how many tokens it leaves open, and a running sum over the files, in
order of their names, closes the documents that began in earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def scan(content: np.ndarray, end_id: int) -> tuple[np.ndarray, int]:
    """Positions of ``end_id`` in a stream and the number of tokens after the last one."""
    found = [np.flatnonzero(content[i:i + BLOCK_TOKENS] == end_id) + i for i in range(0, len(content), BLOCK_TOKENS)]
    ends = np.concatenate([np.zeros(0, np.int64), *found])
    return ends, len(content) - (int(ends[-1]) + 1 if len(ends) else 0)


def document_lengths(spark: SparkSession, folder: str, end_id: int, width: int = 4, pattern: str = "*") -> DataFrame:
    """One row per document in the token files of ``folder`` that match
    ``pattern``: ``file`` (name of the one it ends in), ``document`` (its number
    there, from 0) and ``n_tokens``, the end id not counted.

    Ids are little-endian and unsigned, ``width`` bytes each; bytes after the
    last whole id are an error. Tokens after the very last end id form a
    document of their own, in the last file. A file must fit a task's memory.
    """
    kind = np.dtype(f"<u{width}")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*batch.columns, strict=True):
                ends, left = scan(np.frombuffer(data.as_buffer(), kind), end_id)
                sizes = np.append(np.diff(ends, prepend=-1) - 1, left)  # the last entry is the open end
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py().rsplit("/", 1)[-1]] * len(sizes)), pa.array(np.arange(len(sizes))),
                     pa.array(sizes.astype(np.int64)), pa.array(np.arange(len(sizes)) == len(ends))],
                    ["file", "document", "n_tokens", "open"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    found = files.mapInArrow(searched, "file string, document long, n_tokens long, open boolean")
    # One row per file: what it leaves open, and what earlier files left open for it.
    order = Window.orderBy("file")
    ends = (found.where("open").select("file", F.col("document").alias("closed"), F.col("n_tokens").alias("left_open"))
            .withColumn("run", F.coalesce(F.sum(F.when(F.col("closed") > 0, 1).otherwise(0)).over(
                order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("last", F.lead("file").over(order).isNull()))
    before = Window.partitionBy("run").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # Files of a run: those after a file that closed something, up to the next one that does.
    tails = ends.withColumn("carried", F.coalesce(F.sum(F.when(F.col("closed") == 0, F.col("left_open"))).over(before), F.lit(0)))
    closing = Window.orderBy("file")
    tails = tails.withColumn("carried", F.col("carried") + F.coalesce(F.last(F.when(
        F.col("closed") > 0, F.col("left_open")), ignorenulls=True).over(
            closing.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = found.join(F.broadcast(tails.select("file", "closed", "carried", "last")), "file")
    total = F.col("n_tokens") + F.when(F.col("document") == 0, F.col("carried")).otherwise(0)
    return (joined.withColumn("total", total).where(~F.col("open") | (F.col("last") & (F.col("total") > 0)))
            .select("file", "document", F.col("total").alias("n_tokens")))
