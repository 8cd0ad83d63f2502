import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from teamusage.llm.byte_bpe import PATTERN, boundaries, bytes_of, decode, encode, encoding, read_ranks, stitch

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# Made up to strain the split: contractions and white space at cuts, one endless match, mixed scripts.
TEXTS = [None, "", " ", "I'll go  now\n\n they're  here 's", "a" * 700, " \n" * 300 + "x", "don't " * 200,
         "naïve Ünï 数字 123456 !!! 🙂🙂\t\t end  ", "\n\nx\n\n\ny 're", ("word's 12 ## " * 90) + "z" * 200 + " 'tis"]


def test_encodes_like_the_public_library_and_decodes_back(spark):
    rows = [(i, t, b"old", None) for i, t in enumerate(TEXTS)] + [(1, "a b", None, 3), (1, "a b", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary, row_id int")
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    for chunk, overlap in ((50, 12), (64, 5), (32_768, 512)):
        out = decode(encode(docs, RANKS, chunk_chars=chunk, overlap_chars=overlap), RANKS).collect()
        assert len(out) == len(rows)
        for r in out:
            assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
            assert bytes(r.decoded).decode() == (r.text or "")
        assert sorted((r.doc_id, r.text or "", r.row_id or 0) for r in out) == sorted(
            (r[0], r[1] or "", r[3] or 0) for r in rows)
    assert encode(docs.limit(0), RANKS).count() == 0


def test_stitched_chunks_have_the_boundaries_of_the_whole_text():
    for text in filter(None, TEXTS):
        for size in (7, 20, 33):
            chunks = [(s, text[s:s + size + 9], boundaries(text[s:s + size + 9])) for s in range(0, len(text), size)]
            ends = boundaries(text)
            assert list(stitch(chunks)) == [text[a:b] for a, b in zip([0, *ends], ends)]


def test_quick_pattern_splits_like_the_plain_one():
    """Made-up strings of all the characters that the alternatives of the pattern tell apart."""
    rng = random.Random(6)
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    for _ in range(20_000):
        text = "".join(rng.choices(" \n\t\r\u00a0'sdmtlverSL19٣!#é数🙂\u0301", k=rng.randint(1, 12)))
        assert encoding(RANKS).encode_ordinary(text) == plain.encode_ordinary(text), text


def test_ids_without_a_token_fail():
    tokens = pa.array([b"a", None, b"bc"])
    assert bytes(bytes_of(np.array([2, 0, 2], np.uint32), tokens)) == b"bcabc"
    assert bytes(bytes_of(np.array([], np.uint32), tokens)) == b""
    for unknown in (1, 3):
        with pytest.raises((KeyError, pa.ArrowIndexError)):
            bytes_of(np.array([0, unknown], np.uint32), tokens)
