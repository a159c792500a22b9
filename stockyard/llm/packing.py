"""Best-fit packing of documents into token sequences of a fixed capacity.

Documents are cut into pieces of at most one sequence.  How pieces share sequences depends
only on how many pieces there are of each length, so the plan is made from that histogram
(at most ``capacity`` numbers) and each piece then finds its place from its rank among the
pieces of its length.  Pieces longer than a third of a sequence are matched first: at most
two of them fit together, so each takes the longest partner that fits.  Shorter pieces then
fill the remaining gaps, longest first, each into the tightest gap that holds it.
"""

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.token_counts import chunk_encoder
from stockyard.llm.words import utf8_texts
from stockyard.session import checkpointed

PIECES = pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())]))
SEPARATOR = (0).to_bytes(4, "little")


def token_pieces(text: Column, definition: str, capacity: int) -> Column:
    """The pieces of each text: its ids and a closing id 0, cut every ``capacity`` ids."""

    @F.arrow_udf("array<struct<length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = chunk_encoder(definition)
        for texts in batches:
            cut = []
            for text in utf8_texts(texts):
                ids = memoryview(b"".join(encode(text)) + SEPARATOR)
                parts = (ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))
                cut.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in parts])
            yield pa.array(cut, PIECES)

    return pieces(text)


def match_large(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences begun by pieces of over a third of the capacity, as (number of equal
    sequences, pieces in each by length); takes those pieces out of ``counts``."""
    large = sorted(length for length in counts if 3 * length > capacity)
    begun = []
    while large:
        first = large[-1]
        at = bisect.bisect_right(large, capacity - first) - 1
        if at < 0:
            times, content = counts[first], {first: 1}
        elif large[at] == first and counts[first] == 1:
            if at == 0:
                times, content = 1, {first: 1}
            else:
                times, content = 1, {first: 1, large[at - 1]: 1}
        elif large[at] == first:
            times, content = counts[first] // 2, {first: 2}
        else:
            times, content = min(counts[first], counts[large[at]]), {first: 1, large[at]: 1}
        begun.append((times, content))
        for length, each in content.items():
            counts[length] -= times * each
            if not counts[length]:
                del counts[length]
                large.remove(length)
    return begun


def fill_gaps(
    begun: list[tuple[int, dict[int, int]]], counts: dict[int, int], capacity: int
) -> list[tuple[int, dict[int, int]]]:
    """Put the small pieces into the gaps, longest piece first and tightest gap first;
    what fits nowhere opens new sequences."""
    by_gap = defaultdict(list)
    for times, content in begun:
        by_gap[capacity - sum(length * each for length, each in content.items())].append((times, content))
    gaps = sorted(by_gap)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                gap, times, content = capacity, -(-left // (capacity // length)), {}
            else:
                gap = gaps[at]
                times, content = by_gap[gap].pop()
                if not by_gap[gap]:
                    del by_gap[gap], gaps[at]
            each = min(gap // length, left)
            used = min(times, left // each)
            rest = [(used, {**content, length: each}, gap - each * length)]
            if used < times and content:
                rest.append((times - used, content, gap))
            left -= used * each
            for number, filled, space in rest:
                if space not in by_gap:
                    bisect.insort(gaps, space)
                by_gap[space].append((number, filled))
    return [group for gap in gaps for group in by_gap[gap]]


def placement(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first rank, pieces of this
    length in each sequence, first sequence, offset there), sorted by length and rank.

    Every step of the plan uses up a length or a group of equal sequences, so the rows are
    bounded by the capacity alone, however many pieces there are.
    """
    counts = dict(histogram)
    groups = fill_gaps(match_large(counts, capacity), counts, capacity)
    rows, ranks, sequence = [], defaultdict(int), 0
    for times, content in groups:
        offset = 0
        for length, each in content.items():
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place(length: Column, rank: Column, rows: np.ndarray) -> Column:
    """(sequence_id, offset) of the piece with this rank among the pieces of its length."""

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, number = lengths.to_numpy(), ranks.to_numpy()
        at = np.zeros(len(size), np.int64)
        for value in np.unique(size):
            low, high = np.searchsorted(rows[:, 0], [value, value + 1])
            own = size == value
            at[own] = low + np.searchsorted(rows[low:high, 1], number[own], "right") - 1
        _, first, each, sequence, offset = rows[at].T
        row, within = np.divmod(number - first, each)
        return pa.StructArray.from_arrays(
            [pa.array(sequence + row), pa.array(offset + within * size)], ["sequence_id", "offset"]
        )

    return placed(length, rank)


def pack_documents(documents: DataFrame, definition: str, capacity: int = 2048) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.  Returns one
    row per piece: doc_id, piece (from 0), start (its document's ids before it), length,
    ids_crc32 (of its ids), sequence_id and offset (its place there, without gaps).  A null
    or empty text is the closing id alone.  Repeated rows are packed each on their own.  An
    empty table gives no pieces.

    The pieces (lengths and checksums, no texts) are checkpointed, so texts are encoded
    once.  Pieces of one length are numbered in as many parts as there are shuffle
    partitions, which keeps a very common length out of a single task.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = checkpointed(
        documents.select("doc_id", F.posexplode(token_pieces(F.col("text"), definition, capacity)))
        .select("doc_id", F.col("pos").alias("piece"), "col.length", "col.ids_crc32")
        .withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    )
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {row["length"]: row["pieces"] for row in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("number", F.row_number().over(within) - 1)
        .join(before, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("number"))
    )
    rows = placement(histogram, capacity)
    return ranked.withColumn("place", place(F.col("length"), F.col("rank"), rows)).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        "length",
        "ids_crc32",
        "place.sequence_id",
        "place.offset",
    )
