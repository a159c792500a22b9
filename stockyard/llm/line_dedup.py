"""Removal of lines that many documents share, such as menus, footers and notices.

The distinct lines of the corpus that stand in more than one document are cut into shards by
their hash.  Each shard has a minimal perfect hash: a function that gives every line of it a
place of its own, from 0 on without gaps.  Arrays hold at that place a fingerprint of the line,
the number of documents with it, and the last of these.  Documents look their lines up there;
a line whose fingerprint isn't found stands in one document only.

Lines reach the shards as hashes.  A shard that very many lookups go to, because of a very
common line, is handed to several tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import mix, text_slices, utf8_texts
from stockyard.session import stored

BLANKS = b" \t\n\r\x0b\x0c"
SHARD_LINES = 1 << 16  # lines of a shard, about
TASK_LOOKUPS = 1 << 17  # lookups that one task does in a shard, about
SPACE = 2  # slots for each line still to place
NO_ID = -(1 << 63)  # stands for a missing id, so that it comes before all others


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit numbers.

    Each level hashes the numbers left over to slots and keeps those that have a slot to
    themselves; the rest go on to the next level.  A number's place is the count of kept slots
    before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # a bit array each: whether a slot holds one number
        self.before = [np.cumsum(level, dtype=np.int64) - level for level in levels]
        self.offsets = np.cumsum([0, *(int(level.sum()) for level in levels)])

    @staticmethod
    def slots(numbers: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(numbers, 2 * level + 1) % np.uint64(size)).astype(np.int64)

    @classmethod
    def built(cls, numbers: np.ndarray) -> "PerfectHash":
        levels = []
        while len(numbers):
            size = SPACE * len(numbers) + 1
            slots = cls.slots(numbers, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            numbers = numbers[~alone[slots]]
        return cls(levels)

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number.  One that the hash was not built from gets any place, or -1."""
        found = np.full(len(numbers), -1, np.int64)
        left = np.arange(len(numbers))
        for k, level in enumerate(self.levels):
            slots = self.slots(numbers[left], k, len(level))
            here = level[slots]
            found[left[here]] = self.offsets[k] + self.before[k][slots[here]]
            left = left[~here]
        return found


def line_keys(text: bytes, min_length: int) -> list[int]:
    """The hash of each line's key, as a signed number; 0 for a key under ``min_length`` characters.
    The key is the line without blanks at its ends, with A-Z lower-cased."""
    keys = []
    for line in text.split(b"\n"):
        key = line.strip(BLANKS)
        long = len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length)
        keys.append(xxhash.xxh3_64_intdigest(key.lower()) - (1 << 63) or 1 if long else 0)
    return keys


def row_key() -> Column:
    """Tells rows apart.  Rows with one key have the same id and text, so they lose the same lines."""
    return F.xxhash64("doc_id", "text")


def document_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """(row, doc_id, line) of the distinct long lines of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch.column("text")):
                part = batch.slice(start, length)
                own = [
                    np.setdiff1d(np.array(line_keys(text, min_length), np.int64), [0])
                    for text in utf8_texts(part.column("text"))
                ]
                at = pa.array(np.repeat(np.arange(length), [len(lines) for lines in own]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(at), part.column("doc_id").take(at), pa.array(np.concatenate(own))],
                    ["row", "doc_id", "line"],
                )

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return documents.select(row_key().alias("row"), ids, "text").mapInArrow(hashed, "row long, doc_id long, line long")


def shard_index(lines: pa.Table) -> pa.Table:
    """One row with the index of a shard: the slots of its perfect hash, level by level, and
    the arrays that its places lead to."""
    keys = lines["line"].to_numpy()
    index = PerfectHash.built(keys.view(np.uint64))
    order = np.argsort(index.places(keys.view(np.uint64)))
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "levels": pa.array([[np.packbits(level).tobytes() for level in index.levels]], pa.list_(pa.binary())),
            "sizes": pa.array([[len(level) for level in index.levels]], pa.list_(pa.int64())),
            "fingerprints": [keys[order].tobytes()],
            "counts": [np.minimum(lines["documents"].to_numpy()[order], (1 << 32) - 1).astype(np.uint32).tobytes()],
            "last": [lines["last"].to_numpy()[order].tobytes()],
        }
    )


def repeated_lines(lookups: pa.Table, index: pa.Table, min_documents: int) -> pa.Table:
    """Those (row, line) of ``lookups`` whose line stands in at least ``min_documents``
    documents, of which ``doc_id`` is not the last."""
    shard = index.to_pylist()[0]
    levels = [
        np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
        for bits, size in zip(shard["levels"], shard["sizes"], strict=True)
    ]
    keys, ids = lookups["line"].to_numpy(), lookups["doc_id"].to_numpy()
    places = PerfectHash(levels).places(keys.view(np.uint64))
    known = (places >= 0) & (np.frombuffer(shard["fingerprints"], np.int64)[places] == keys)
    many = np.frombuffer(shard["counts"], np.uint32)[places] >= min_documents
    dropped = known & many & (np.frombuffer(shard["last"], np.int64)[places] != ids)
    return lookups.select(["row", "line"]).filter(pa.array(dropped))


def shared_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """(row, line) of all lines to drop."""
    counted = stored(
        lines.groupBy("line")
        .agg(F.countDistinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
        .where("documents > 1"),
        "line_counts",
    )
    shard = F.pmod(F.xxhash64("line"), F.lit(max(1, counted.count() // SHARD_LINES))).alias("shard")
    parts = F.ceil(F.count(F.lit(1)) / TASK_LOOKUPS).cast("int").alias("parts")
    sizes = stored(lines.groupBy(shard).agg(parts), "line_shard_sizes")
    index = counted.select("*", shard).groupBy("shard").applyInArrow(
        shard_index,
        "shard long, levels array<binary>, sizes array<long>, fingerprints binary, counts binary, last binary",
    )
    copies = (
        stored(index, "line_index")
        .join(sizes, "shard")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    part = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int").alias("part")
    lookups = lines.select("*", shard).join(sizes, "shard").select("shard", part, "row", "doc_id", "line")

    def looked_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        if asked.num_rows and held.num_rows:
            return repeated_lines(asked, held, min_documents)
        return pa.table({"row": pa.array([], pa.int64()), "line": pa.array([], pa.int64())})

    return (
        lookups.groupBy("shard", "part")
        .cogroup(copies.groupBy("shard", "part"))
        .applyInArrow(looked_up, "row long, line long")
    )


def kept_lines(min_length: int) -> Callable[[Column, Column], Column]:
    """A function of a text and the lines to drop: (n_lines, n_dropped, text) of what stays."""

    @F.arrow_udf("n_lines long, n_dropped long, text string")
    def kept(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        lines, gone, left = [], [], []
        for text, drop in zip(utf8_texts(texts), dropped, strict=True):
            own = text.split(b"\n")
            lines.append(len(own))
            if drop.is_valid:
                drop = set(drop.values.to_pylist())
                own = [line for line, key in zip(own, line_keys(text, min_length), strict=True) if key not in drop]
                text = b"\n".join(own)
            gone.append(lines[-1] - len(own))
            left.append(text)
        return pa.StructArray.from_arrays(
            [pa.array(lines, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
            ["n_lines", "n_dropped", "text"],
        )

    return kept


def without_shared_lines(documents: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop the lines that stand in ``min_documents`` documents or more from all of these but the
    one with the largest doc_id.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``.  Lines are compared without the
    blanks at their ends and in lower case (A-Z), and only if ``min_length`` characters are left.
    Returns ``documents`` with one more column ``kept``: n_lines, the lines that a text had;
    n_dropped, those that it lost; and text, the others joined again.

    A null text is an empty one, which is one empty line.  A document that has a line several
    times counts once and keeps or loses all of them.  Rows that share a doc_id are one document.
    So are those without an id, which come before all others.  An empty table gives no rows.
    """
    lines = stored(document_lines(documents, min_length), "document_lines")
    drops = stored(
        shared_lines(lines, min_documents).groupBy("row").agg(F.collect_list("line").alias("lines")), "dropped_lines"
    )
    table, found = documents.alias("documents"), drops.alias("drops")
    return table.join(found, row_key() == F.col("drops.row"), "left").select(
        "documents.*", kept_lines(min_length)(F.col("documents.text"), F.col("drops.lines")).alias("kept")
    )


def line_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, n_lines, n_dropped and kept_sha256, a digest of the text
    that ``without_shared_lines`` leaves; nulls, repeats and empty tables as described there."""
    table = documents.select("doc_id", "text")
    return without_shared_lines(table).select(
        "doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256")
    )
