"""Reproducible shuffle of documents into shards by a permutation of their row numbers.

Every document gets a global row number, and a Feistel permutation of those numbers gives its
place in the shuffled order.  Shard and slot are plain arithmetic on that place, so they can be
computed for any row number without looking at other rows, and shards differ by one row at most.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12
COPIES_AT_ONCE = 1 << 16
ROUNDS = 4


def feistel(value: Column, bits: int, seed: int) -> Column:
    """A Feistel network: a permutation of all numbers of ``bits`` bits.  Each round changes one
    half of the bits by a keyed hash of the other half."""
    right_bits = bits // 2
    left_mask, right_mask = (1 << (bits - right_bits)) - 1, (1 << right_bits) - 1
    left, right = F.shiftright(value, right_bits), value.bitwiseAND(F.lit(right_mask))
    for turn in range(ROUNDS):
        if turn % 2:
            right = right.bitwiseXOR(F.xxhash64(left, F.lit(seed + turn)).bitwiseAND(F.lit(right_mask)))
        else:
            left = left.bitwiseXOR(F.xxhash64(right, F.lit(seed + turn)).bitwiseAND(F.lit(left_mask)))
    return F.shiftleft(left, right_bits).bitwiseOR(right)


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of a row number from 0 to ``rows`` - 1 in the shuffled order.

    The network permutes the numbers below the next power of two.  A number that lands at
    ``rows`` or above goes through it again until it is back below (cycle walking), mostly after
    one or two steps.  No number outside can come up twice on the way, so as many steps as there are
    numbers outside always suffice.  They are taken in stretches that double in length, and
    those after the way back aren't begun.
    """
    bits = max(rows - 1, 0).bit_length()
    place = feistel(number, bits, seed)
    if rows in (0, 1 << bits):
        return place
    stretches = F.array(*[F.lit(1 << k).cast("long") for k in range(bits)])

    def step(at: Column, _: Column) -> Column:
        return F.when(at < rows, at).otherwise(feistel(at, bits, seed))

    def stretch(at: Column, length: Column) -> Column:
        return F.when(at < rows, at).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), length), at, step))

    return F.when(place < rows, place).otherwise(F.aggregate(stretches, place, stretch))


def numbered_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``number`` from 0 on, which depends on their values alone.

    Equal rows are counted first and numbered as one, so many copies of a row are a single
    row until the end, where they are spread over tasks again.  Numbers follow the order of a
    hash, whose leading bits cut the rows into buckets that are numbered side by side.
    """
    columns = rows.columns
    counted = (
        rows.groupBy(columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_hash", F.xxhash64(*columns))
        .withColumn("_bucket", F.shiftrightunsigned("_hash", 64 - BUCKET_BITS))
    )
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        counted.groupBy("_bucket")
        .agg(F.sum("_copies").alias("_rows"))
        .select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("_bucket").orderBy("_hash", *columns)
    first = F.col("_before") + F.sum("_copies").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_copies")
    blocks = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    last = F.least(F.col("_block") + COPIES_AT_ONCE, "_copies") - 1
    return (
        counted.join(before, "_bucket")
        .withColumn("_first", first)
        .select(*columns, "_copies", "_first", F.explode(blocks).alias("_block"))
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .select(*columns, "_first", F.explode(F.sequence("_block", last)).alias("_copy"))
        .select(*columns, (F.col("_first") + F.col("_copy")).alias("number"))
    )


def shard_documents(documents: DataFrame, shards: int = 24, seed: int = 1) -> DataFrame:
    """Shard and slot of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.  Returns one row
    per input row: doc_id, size (bytes of the text plus 8), text_crc32, law (``rows``: shards
    differ by one row at most), shard, slot (from 0, without gaps) and grown_shard (null, as
    shards do not depend on the id alone).  The result depends only on ids, texts and
    ``seed``, not on how the table is stored.  A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    place = permuted(F.col("number"), documents.count(), seed)
    return numbered_rows(rows).withColumn("place", place).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
