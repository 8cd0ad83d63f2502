"""Byte-level BPE: whole texts to token ids, and ids back to bytes.

A text is first split by a pattern, then each match is encoded by merge
ranks. A text of one chunk goes through both steps at once. Long texts are
split in overlapping chunks, each in a task of its own.
A chunk may begin inside a match, so its first boundaries can be wrong; but
the pattern never looks back, so from the first boundary that it shares with
the chunk before it, all that follow are right. The chunks are joined there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.llm.work import free_name

# How texts are split for this family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
# The same matches, found with less backtracking in the encoder's own engine.
QUICK_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
# A match that ends this close to a cut may be a longer one in the whole text.
UNSURE_CHARS = 4
CACHED_PIECES = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file: base64 text and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(path, pat_str=QUICK_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(path: str) -> pa.Array:
    """The bytes of each token at the place of its id."""
    by_id = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())


def bytes_of(ids: np.ndarray, tokens: pa.Array) -> pa.Buffer | bytes:
    """The bytes that a row of ids stands for; an id without a token fails."""
    found = tokens.take(pa.array(ids))
    if found.null_count:
        raise KeyError("unknown token id")
    return found.buffers()[2] or b""


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class PieceEncoder(dict):
    """Packed ids by match of the split pattern; forgets all when full."""

    def __init__(self, path: str):
        self.encode = encoding(path).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        packed = self[piece] = pack(self.encode(piece))
        return packed


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def packed_rows(rows: Iterable[bytes | None]) -> pa.Array:
    """A binary column filled row by row, so that its values exist only once in memory."""
    data, ends, known = bytearray(), [0], []
    for row in rows:
        data += row or b""
        ends.append(len(data))
        known.append(row is not None)
    return pa.Array.from_buffers(pa.binary(), len(known), [
        pa.py_buffer(np.packbits(known, bitorder="little")), pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(data)])


def boundaries(text: str) -> list[int]:
    """The end of each match of the split pattern."""
    return [m.end() for m in SPLIT.finditer(text)]


def stitch(chunks: Iterable[tuple[int, str, list[int]]]) -> Iterator[str]:
    """The matches of a whole text from its overlapping chunks in order: start,
    text and boundaries (relative to the start) of each."""
    start, text, ends = 0, "", []
    for at, chunk, chunk_ends in chunks:
        if text:
            sure = {start + e for e in ends if start + e >= at and e < len(text) - UNSURE_CHARS}
            shared = min(sure.intersection([at, *(at + e for e in chunk_ends)]), default=None)
            if shared is None:  # one match spans the overlap: read on from the last sure start
                chunk, at = text[:at - start] + chunk, start
                chunk_ends = boundaries(chunk)
            else:
                last = shared - start
                yield from cut(text, [e for e in ends if e <= last])
                chunk, chunk_ends = chunk[shared - at:], [e - (shared - at) for e in chunk_ends if e > shared - at]
                at = shared
        start, text, ends = at, chunk, chunk_ends
    yield from cut(text, ends)


def cut(text: str, ends: list[int]) -> Iterator[str]:
    return (text[a:b] for a, b in zip([0, *ends], ends, strict=False))


def encode(docs: DataFrame, ranks_path: str, text_column: str = "text", output: str = "token_ids",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with the token ids of each whole text in the binary column
    ``output`` (replaced if present): little-endian unsigned 32-bit ids.

    Null and empty texts give no ids. Every row stays, repeated ones too.
    ``ranks_path`` is a vocabulary file that every machine can read.
    """
    rest = [c for c in docs.columns if c.lower() != output.lower()]
    docs = docs.select([F.col(f"`{c}`") for c in rest])

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        encode = encoding(ranks_path).encode_ordinary
        return packed_rows(pack(encode(t.as_py() or "")) for t in texts)

    is_long = F.coalesce(F.length(text_column) > chunk_chars, F.lit(False))
    short = docs.where(~is_long).withColumn(output, packed(text_column))

    # Long texts: the row's other columns travel with its first chunk.
    row, chunk = free_name(docs, "row_id"), free_name(docs, "chunk_no")
    last = F.floor((F.length(text_column) - 1) / chunk_chars).cast("int")
    chunks = (docs.where(is_long).withColumn(row, F.monotonically_increasing_id())
              .select("*", F.explode(F.sequence(F.lit(0), last)).alias(chunk))
              .withColumn(text_column, F.substring(
                  text_column, F.col(chunk) * chunk_chars + 1, F.lit(chunk_chars + overlap_chars)))
              .repartition(row, chunk))

    @F.arrow_udf("array<int>")
    def ends(texts: pa.Array) -> pa.Array:
        return pa.array([boundaries(t.as_py()) for t in texts], pa.list_(pa.int32()))

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by(chunk)
        starts = [n * chunk_chars for n in table[chunk].to_pylist()]
        texts = table[text_column].to_pylist()
        pieces = stitch(zip(starts, texts, table[ends_column].to_pylist(), strict=True))
        ids = b"".join(map(piece_encoder(ranks_path).__getitem__, pieces))
        whole = "".join(t[:chunk_chars] for t in texts)
        first = table.slice(0, 1).select(columns)
        at = first.schema.get_field_index(text_column)
        first = first.set_column(at, text_column, pa.array([whole], first.schema.field(at).type))
        return first.append_column(output, pa.array([ids], pa.binary()))

    columns, ends_column, schema = docs.columns, free_name(docs, "match_ends"), short.schema
    long = chunks.withColumn(ends_column, ends(text_column)).groupBy(row).applyInArrow(joined, schema)
    return short.unionByName(long)


def decode(docs: DataFrame, ranks_path: str, ids_column: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ids stand for in ``output``. A
    null column of ids stays null; an unknown id fails the job."""
    @F.arrow_udf("binary")
    def unpacked(ids: pa.Array) -> pa.Array:
        tokens = token_bytes(ranks_path)
        return packed_rows(bytes_of(np.frombuffer(row.as_buffer(), "<u4"), tokens) if row.is_valid else None
                           for row in ids)

    return docs.withColumn(output, unpacked(ids_column))
