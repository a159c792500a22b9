"""Token counts of whole texts under a word-level byte-pair vocabulary.

Most words of a text are a single token.  Which ones is proved once, before any text is
read: every vocabulary string that may end a word is encoded alone, and those that come
back as one token form the table of whole tokens.  A pre-token found in that table is
counted directly; merges run only for the others.
"""

import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm.words import utf8_texts

WORD_END = "</w>"
CACHED_CHUNKS = 600_000
CACHED_BYTES = 48

# Printable ASCII and the accented letters of Latin-1, whose pre-tokens one plain pattern finds;
# all other characters go through the tokenizer's own normalizer and splitter.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PLAIN_PRE_TOKENS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, read where the job starts; ``folder`` defaults to
    the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Pre-tokens that encode alone as exactly one token, with that token's id."""
    found = {}
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if entry.endswith(WORD_END):
            word = entry.removesuffix(WORD_END)
            tokens = tokenizer.model.tokenize(word) if word else []
            if len(tokens) == 1:
                found[word] = tokens[0].id
    return found


class ChunkEncoder:
    """Token ids of chunks (stretches of text without ASCII white space).

    White space always parts tokens, so the ids of a text are those of its chunks in order.
    Recent short chunks are remembered; the memory is emptied when it is full.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = whole_tokens(self.tokenizer)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        # The vocabulary spells each byte of a letter beyond ASCII as one character.
        self.spelled = {
            ord(letter): self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in map(chr, range(0xC0, 0x100))
        }
        self.known: dict[bytes, bytes] = {}

    def pre_tokens(self, chunk: str) -> list[str]:
        if PLAIN.fullmatch(chunk):
            pieces = PLAIN_PRE_TOKENS.findall(chunk.lower())
            return pieces if chunk.isascii() else [piece.translate(self.spelled) for piece in pieces]
        normal = self.tokenizer.normalizer.normalize_str(chunk)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, chunk: bytes) -> bytes:
        """The chunk's ids as little-endian unsigned 32-bit numbers."""
        text = chunk.decode()
        if self.special.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = []
            for piece in self.pre_tokens(text):
                if (known := self.whole.get(piece)) is not None:
                    ids.append(known)
                else:
                    ids += [token.id for token in self.tokenizer.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: bytes) -> Iterator[bytes]:
        known = self.known
        for chunk in text.split():
            ids = known.get(chunk)
            if ids is None:
                ids = self.encode(chunk)
                if len(chunk) <= CACHED_BYTES:
                    if len(known) >= CACHED_CHUNKS:
                        known.clear()
                    known[chunk] = ids
            yield ids


_encoders: dict[str, ChunkEncoder] = {}


def chunk_encoder(definition: str) -> ChunkEncoder:
    """The encoder of a vocabulary, kept between the tasks of one Python worker."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = ChunkEncoder(definition)
    return _encoders[definition]


def count_tokens(text: Column, definition: str) -> Column:
    """The number of tokens of a text column; a null text has none."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = chunk_encoder(definition)
        for texts in batches:
            yield pa.array([sum(map(len, encode(text))) // 4 for text in utf8_texts(texts)], pa.int64())

    return counted(text)


def token_counts(documents: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.  Every input
    row gives one output row, repeated rows and rows without an id included.  A null or
    empty text has 0 bytes and 0 tokens.  ``definition`` is the content of the tokenizer
    file; special strings inside a text are read as the tokenizer reads them by default.
    """
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), definition).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
