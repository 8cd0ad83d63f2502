import os

import numpy as np

from teamusage.llm import token_files
from teamusage.llm.token_files import document_lengths


def test_documents_over_blocks_and_files(spark, scratch_dir, monkeypatch):
    rng = np.random.default_rng(2)
    sizes = [0, 5, 0, 900, 3, 1, 0, 40, 7]
    stream = np.concatenate([np.append(rng.integers(1, 60_000, n), 0) for n in sizes] + [rng.integers(1, 9, 4)])
    for cuts in ([], [1, 2, 6, 7, 300, 301, 910, len(stream)], list(range(100, 1000, 100))):
        folder = os.path.join(scratch_dir, f"cuts{len(cuts)}")
        os.makedirs(folder)
        for i, part in enumerate(np.split(stream, cuts)):
            with open(os.path.join(folder, f"tokens-{i:03d}"), "wb") as file:
                file.write(part.astype("<u2").tobytes())
        rows = document_lengths(spark, folder, end_id=0, width=2).orderBy("file", "document").collect()
        assert [r.n_tokens for r in rows] == [*sizes, 4]


def test_scan_finds_ends_in_every_block(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 3)
    ends, left = token_files.scan(np.array([5, 0, 0, 5, 5, 5, 0, 5]), 0)
    assert ends.tolist() == [1, 2, 6] and left == 1
    ends, left = token_files.scan(np.array([], np.int64), 0)
    assert ends.tolist() == [] and left == 0
