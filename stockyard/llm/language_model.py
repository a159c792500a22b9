"""Stupid-backoff language-model scores of documents, from counts over the whole corpus.

The model counts the words and word pairs of all documents.  A pair that stands in other
documents too scores ``count(pair) / count(first word)``; a pair found nowhere else backs off
to ``0.4 * count(second word) / words in the corpus``.

In logarithms, the score of a text is a sum of weights: every word weighs its backed-off score,
and every pair found elsewhere weighs what it scores above that.  So each word or pair has one
weight, and a document needs one join.  Words and pairs are known by 64-bit hashes, and their
table is partitioned by these, so it grows with the corpus.  Only the weights of very frequent
ones, whose number is bounded, are handed to every task, which keeps their rows out of the join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import batch_word_hashes, mix, text_slices
from stockyard.session import stored

START = np.uint64(xxhash.xxh3_64_intdigest(b" "))  # stands before the first word; no word is a space
SLICE_BYTES = 1 << 20  # of text at a time, each byte of which gives about 12 bytes of rows
FILTER_BITS = 27  # the filter of keys that have a weight takes 2^27 bits
COMMON = 1 << 19  # words and pairs that are at least one in so many are handed to every task


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, firsts, pairs, bounds) of some texts: the hash of each word, of the word before
    it, and of the two as a pair; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""
    words, bounds = batch_word_hashes(texts)
    firsts = np.append(START, words[:-1])[: len(words)]
    firsts[bounds[:-1][np.diff(bounds) > 0]] = START
    return words, firsts, (firsts << np.uint64(1) | firsts >> np.uint64(63)) ^ words, bounds


def slice_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, first, times) of the words and word pairs of each slice of texts; ``first`` is the
    first word of a pair, and null for a word."""
    for batch in batches:
        for start, length in text_slices(batch.column("text"), SLICE_BYTES):
            words, firsts, pairs, _ = word_pairs(batch.column("text").slice(start, length))
            pairs, at, pair_times = np.unique(pairs, return_index=True, return_counts=True)
            words, times = np.unique(np.append(words, firsts[firsts == START]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([pairs, words]).view(np.int64)),
                    pa.concat_arrays([pa.array(firsts[at].view(np.int64)), pa.nulls(len(words), pa.int64())]),
                    pa.array(np.concatenate([pair_times, times])),
                ],
                ["key", "first", "times"],
            )


def ngram_weights(documents: DataFrame, backoff: float) -> tuple[DataFrame, int]:
    """(key, below, weight) of words and word pairs, and the number of words in the corpus.

    A weight counts in documents that hold its key fewer than ``below`` times: always for a
    word, and for a pair if another document has it too.  Pairs that occur once are left out,
    because no other document has them.
    """
    counted = documents.select("text").mapInArrow(slice_counts, "key long, first long, times long")
    totals = counted.groupBy("key").agg(F.min("first").alias("first"), F.sum("times").alias("count"))
    counts = stored(totals.where("first is null or count > 1"), "word_counts")
    words = counts.where("first is null").select("key", "count")
    total = words.where(F.col("key") != int(START.view(np.int64))).agg(F.sum("count")).first()[0] or 1
    first_word = F.shiftleft("first", 1).bitwiseOR(F.shiftrightunsigned("first", 63))
    backed_off = lambda count: F.log(F.col(count) * F.lit(backoff / total))
    pairs = (
        counts.where("first is not null")
        .withColumn("second", F.col("key").bitwiseXOR(first_word))
        .join(words.select(F.col("key").alias("first"), F.col("count").alias("first_count")), "first")
        .join(words.select(F.col("key").alias("second"), F.col("count").alias("second_count")), "second")
        .select(
            "key",
            F.col("count").alias("below"),
            (F.log(F.col("count") / F.col("first_count")) - backed_off("second_count")).alias("weight"),
        )
    )
    singles = words.select("key", (F.col("count") + 1).alias("below"), backed_off("count").alias("weight"))
    return stored(singles.unionByName(pairs), "word_weights"), total


class KeyFilter:
    """A bit for each range of keys: whether any key there has a weight.  It spares the join most of
    the pairs that no other document has.  Its size is fixed, so a very large corpus sets all bits;
    then it spares no rows, and changes no score either."""

    def __init__(self, keys: DataFrame):
        place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
        words = (
            keys.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(key, %d) & 63 AS int))" % (64 - FILTER_BITS))).alias("bits"))
            .toArrow()
        )
        self.bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - FILTER_BITS)
        return self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0


def document_rows(common: pa.Table, known_keys: KeyFilter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that gives (doc_id, key, times, n_words, score) rows of texts.

    Each text gives a row for each of its words and pairs that may have a weight and is not in
    ``common``, and one row with its number of words and the sum of the weights that are.
    """
    order = np.argsort(common["key"].to_numpy().view(np.uint64))
    keys = common["key"].to_numpy().view(np.uint64)[order]
    below, weights = common["below"].to_numpy()[order], common["weight"].to_numpy()[order]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in text_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(start, length)
                words, _, pairs, bounds = word_pairs(part.column("text"))
                held = [
                    np.unique(np.concatenate([words[a:b], pairs[a:b]]), return_counts=True)
                    for a, b in zip(bounds[:-1], bounds[1:], strict=True)
                ]
                text = np.repeat(np.arange(length), [len(own) for own, _ in held])
                found, times = (np.concatenate(column) for column in zip(*held, strict=True))
                weighs = known_keys.may_hold(found)
                text, found, times = text[weighs], found[weighs], times[weighs]
                at = np.searchsorted(keys, found)
                known = at < len(keys)
                known[known] = keys[at[known]] == found[known]
                at, own_times = at[known], times[known]
                score = np.bincount(text[known], own_times * weights[at] * (own_times < below[at]), length)
                # The row of the text itself holds no key; any number will do, as it counts 0 times,
                # and different ones spread these rows over the partitions.
                spread = mix(np.arange(length, dtype=np.uint64), 1)
                rest = np.count_nonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(np.append(text[~known], np.arange(length)))),
                        pa.array(np.append(found[~known], spread).view(np.int64)),
                        pa.array(np.append(times[~known], np.zeros(length, np.int64)).astype(np.int32)),
                        pa.array(np.append(np.zeros(rest, np.int64), np.diff(bounds))),
                        pa.array(np.append(np.zeros(rest), score)),
                    ],
                    ["doc_id", "key", "times", "n_words", "score"],
                )

    return rows


def backoff_scores(documents: DataFrame, backoff: float = 0.4) -> DataFrame:
    """One row per doc_id: n_words, log_score (the sum of the log scores of its words) and
    mean_log_score (per word; higher is more like the rest of the corpus).

    ``documents`` needs ``doc_id`` and ``text``.  Rows that share a doc_id, or have none,
    are scored as one document.  A document without words has 0 words, log_score 0 and a
    null mean.
    """
    weights, total = ngram_weights(documents, backoff)
    common = weights.where(F.col("below") > total / COMMON + 1).toArrow()
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text").mapInArrow(
        document_rows(common, KeyFilter(weights.select("key"))), f"doc_id {id_type}, key long, times int, n_words long, score double"
    )
    joined = F.when(F.col("times") < F.col("below"), F.col("times") * F.col("weight")).otherwise(0.0)
    return (
        rows.join(weights, "key", "left")
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum(F.col("score") + joined).alias("log_score"))
        .withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
    )
