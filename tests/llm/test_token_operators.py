"""Token counts and packing, against the tokenizer itself and an exact repacking."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockyard.llm import packing, token_counts

DOCUMENTS = "doc_id long, text string, n_tokens string"
# Texts made up to be awkward for a tokenizer.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "it's Don'T 12,34 <|endoftext|>x <|ENDOFTEXT|> '<|startoftext|>'s",
    "é é İstanbul ΣΑΣ \x00\x01 ​ 漢字かな ١٢ a\u0085b c",
    "'''s !!'s -- 'll ½ ²x ﬁ ß ÿ × ÷",
    "a" * 5000,
    "word " * 5000,
]


@pytest.fixture(scope="module")
def definition():
    return token_counts.tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "x") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "x")], DOCUMENTS)


def test_counts_equal_the_tokenizers(documents, definition):
    tokenizer = Tokenizer.from_str(definition)
    rows = token_counts.token_counts(documents, definition).collect()
    texts = [*ODD_TEXTS, ODD_TEXTS[3], "no id"]
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        expected = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"]) == (len((text or "").encode()), expected)
        assert row["over_limit"] == (expected > 2048)


def test_packing_holds_every_token_once(documents, definition):
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack_documents(documents, definition, capacity=64).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        copies = 2 if doc_id == 3 else 1
        expected = sorted(
            (start // 64, start, len(ids[start : start + 64]), zlib.crc32(ids[start : start + 64].tobytes()))
            for start in range(0, len(ids), 64)
            for _ in range(copies)
        )
        own = [r for r in rows if r["doc_id"] == doc_id]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own) == expected


def test_plan_places_every_length_without_gaps():
    draw = random.Random(5)
    for _ in range(200):
        capacity = draw.choice([1, 2, 3, 10, 50, 2048])
        lengths = draw.sample(range(1, capacity + 1), draw.randint(0, min(capacity, 40)))
        histogram = {length: draw.randint(1, 50) for length in lengths}
        rows, sequences = packing.placement(histogram, capacity), {}
        for length, count in histogram.items():
            for rank in range(count):
                _, first, each, sequence, offset = rows[(rows[:, 0] == length) & (rows[:, 1] <= rank)][-1]
                turn, within = divmod(rank - first, each)
                sequences.setdefault(sequence + turn, []).append((offset + within * length, length))
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


def test_empty_table(spark, definition):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert token_counts.token_counts(empty, definition).count() == 0
    assert packing.pack_documents(empty, definition).count() == 0
