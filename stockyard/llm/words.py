"""Words of texts as 64-bit hashes, shared by the operators that work on word sequences.

A word is a run of characters other than ASCII punctuation, space and control characters,
with A-Z lower-cased: ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+``.  Texts are handled as UTF-8
bytes, in which every character beyond ASCII consists of bytes from 0x80 on.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)
PIECE_BYTES = 1 << 20
SLICE_BYTES = 8 << 20


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column; a null text is empty."""
    for value in column:
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows with a bounded amount of text, or with one text that is
    larger, so that the memory a step needs does not depend on how rows are batched."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(column):
        read = ends[start] - sizes[start]
        end = max(start + 1, int(np.searchsorted(ends, read + size, "right")))
        yield start, end - start
        start = end


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size so that a very long text never
    becomes one long list."""
    text = text.translate(WORD_BYTES)
    start = 0
    while len(text) - start > PIECE_BYTES:
        end = text.find(b" ", start + PIECE_BYTES)
        if end < 0:
            break
        yield text[start:end].split()
        start = end
    yield text[start:].split() if start else text.split()


def word_hashes(text: bytes) -> np.ndarray:
    """The 64-bit hash of each word of a text, in order."""
    parts = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        for words in split_words(text)
    ]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def batch_word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of a column of texts: text ``i`` has the words
    ``hashes[bounds[i]:bounds[i + 1]]``."""
    texts = [word_hashes(text) for text in utf8_texts(column)]
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(words) for words in texts], out=bounds[1:])
    return np.concatenate([np.zeros(0, np.uint64), *texts]), bounds


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mixing step: a bijection that spreads every input bit over the result."""
    values = (values ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = mix(words[:n], size)
    for k in range(1, size):
        out = mix(out ^ words[k : k + n], k)
    return out


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``table`` has such a column."""
    held = {column.lower() for column in table.columns}
    while name in held:
        name += "_"
    return name
