"""Document lengths of flat token files, cut at every possible block size."""

import random

import numpy as np
import pytest

from feedsmith.llm.token_counts import count_tokens, read_token_files


def _expected(tokens, separator):
    rows, start = [], 0
    for i, token in enumerate(tokens):
        if token == separator:
            rows.append((start, i - start, True))
            start = i + 1
    return rows + ([(start, len(tokens) - start, False)] if start < len(tokens) else [])


@pytest.mark.parametrize("block_bytes", [4, 10, 1 << 20])
def test_equals_a_plain_scan(spark, scratch, block_bytes):
    rng = random.Random(9)
    files = {}
    for k in range(6):
        # 0x0202 holds the separator's low byte twice without being one
        tokens = [rng.choice([2, 2, 0x0202, 0x0200, 7, 31999]) for _ in range(rng.choice([0, 1, 40, 77]))]
        files[f"tokens-{k}.bin"] = tokens
        np.array(tokens, dtype="<u2").tofile(f"{scratch}/tokens-{k}.bin")
    found = count_tokens(read_token_files(spark, scratch, block_bytes), separator=2).collect()
    for name, tokens in files.items():
        rows = sorted((r.document, r.first_token, r.n_tokens, r.closed) for r in found if r.file.endswith(name))
        assert rows == [(i, *row) for i, row in enumerate(_expected(tokens, 2))]


def test_wide_ids_null_and_missing_blocks(spark):
    data = np.array([5, 70000, 9, 70000], dtype="<u4").tobytes()
    rows = [("a", 0, bytearray(data)), ("a", 3, None), (None, 0, bytearray(data[:8])), ("b", 0, bytearray())]
    blocks = spark.createDataFrame(rows, "file string, block long, tokens binary")
    found = sorted((str(r.file), r.document, r.n_tokens) for r in count_tokens(blocks, 70000, id_bytes=4).collect())
    assert found == [("None", 0, 1), ("a", 0, 1), ("a", 1, 1)]
    assert count_tokens(blocks.limit(0), 2).count() == 0
