"""Benchmark passages in training documents, found with suffix arrays of the documents.

Each slice of the documents is a shard with a suffix array of its own.  The start of every suffix
of every benchmark text is looked up in it by binary search, which gives all places where it stands
word for word.  Hits that follow each other in both texts are joined to the longest match that
they are part of.  Words that the benchmark never uses cannot be part of a match, so a shard's array
holds only runs of known words that are long enough for a match.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import batch_word_hashes, text_slices, unused_name, word_hashes
from stockyard.session import stored

MATCHES = (
    "struct<n_words:long,n_hit:long,spans:array<struct<start:long,length:long>>,items:array<string>,"
    "matches:array<struct<item:string,item_start:long,start:long,length:long>>>"
)
NUMBER = pa.int64()
MATCH_TYPE = pa.struct(
    [
        ("n_words", NUMBER),
        ("n_hit", NUMBER),
        ("spans", pa.list_(pa.struct([("start", NUMBER), ("length", NUMBER)]))),
        ("items", pa.list_(pa.string())),
        ("matches", pa.list_(pa.struct([("item", pa.string()), ("item_start", NUMBER), ("start", NUMBER), ("length", NUMBER)]))),
    ]
)


@dataclass(frozen=True)
class Benchmark:
    """The distinct windows of a benchmark, as rows of word numbers by window length."""

    vocabulary: np.ndarray  # sorted word hashes; the word at place i has number i + 1
    windows: dict[int, np.ndarray]
    holders: dict[int, tuple[np.ndarray, np.ndarray]]  # of each window: (bounds, (item, place in it) rows)
    item_ids: list


def benchmark_parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """A benchmark in parts of at most ``max_bytes`` of text.  Items that share the hash of
    their text stay together, so a part can't be smaller than its largest item."""
    sizes = F.sum(F.octet_length("text"))
    parts = 1
    while True:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
        largest, items = benchmark.groupBy(part).agg(sizes.alias("size"), F.count_distinct("item_id", "text").alias("items")).agg(
            F.max("size"), F.max(F.when(F.col("size") > max_bytes, F.col("items")))
        ).first()
        if (largest or 0) <= max_bytes:
            return [benchmark.where(part == k) for k in range(parts)]
        if items <= 1:
            raise ValueError(f"a benchmark text holds {largest} bytes, more than the {max_bytes} of a part")
        parts = max(parts * 2, math.ceil(largest / max_bytes))


def read_benchmark(benchmark: DataFrame, window: int) -> Benchmark:
    """Collect the windows of one part of a benchmark, whose size has been checked."""
    rows = benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()
    words = [word_hashes((row["text"] or "").encode()) for row in rows]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    by_length: dict[int, list] = {}
    for number, item in enumerate(words):
        if len(item):
            length = min(window, len(item))
            numbers = np.searchsorted(vocabulary, item) + 1
            found = np.lib.stride_tricks.sliding_window_view(numbers, length)
            places = np.stack([np.full(len(found), number), np.arange(len(found))], 1)
            by_length.setdefault(length, []).append((found, places))
    windows, holders = {}, {}
    for length, parts in by_length.items():
        places = np.concatenate([place for _, place in parts])
        windows[length], own = np.unique(np.concatenate([found for found, _ in parts]), axis=0, return_inverse=True)
        order = np.argsort(own.ravel(), kind="stable")
        bounds = np.searchsorted(own.ravel()[order], np.arange(len(windows[length]) + 1))
        holders[length] = (bounds, places[order])
    return Benchmark(vocabulary, windows, holders, [row["item_id"] for row in rows])


def word_numbers(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The vocabulary number of each word, 0 for words it does not hold."""
    low = np.uint64(0xFFFFF)
    maybe = np.zeros(int(low) + 1, bool)
    maybe[vocabulary & low] = True
    at = np.flatnonzero(maybe[words & low])
    numbers = np.zeros(len(words), np.int64)
    if len(at):
        place = np.minimum(np.searchsorted(vocabulary, words[at]), len(vocabulary) - 1)
        numbers[at] = np.where(vocabulary[place] == words[at], place + 1, 0)
    return numbers


def known_runs(numbers: np.ndarray, bounds: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of known words within one text of at least ``shortest`` words: their numbers with
    a 0 after each run, and the place of each in the batch."""
    known = np.append(numbers > 0, False)
    starts_text = np.zeros(len(known), bool)
    starts_text[bounds] = True
    before = np.append(False, known[:-1])
    first = np.flatnonzero(known & (~before | starts_text))
    after = np.append(known[1:], False)
    last = np.flatnonzero(known & (~after | np.append(starts_text[1:], True)))
    long_enough = last - first + 1 >= shortest
    first, size = first[long_enough], (last - first + 2)[long_enough]
    ends = np.cumsum(size)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)
    kept = np.append(numbers, 0)[places]
    kept[ends - 1] = 0
    return kept, places


def suffix_array(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes, sorted by at least their first ``depth`` words; the
    sorted prefix doubles in each step."""
    rank, covered = numbers, 1
    while covered < depth:
        following = np.append(rank[covered:], np.zeros(min(covered, len(rank)), np.int64))
        _, rank = np.unique(rank * (rank.max(initial=0) + 1) + following, return_inverse=True)
        rank, covered = rank + 1, 2 * covered
    return np.argsort(rank, kind="stable")


def search(numbers: np.ndarray, suffixes: np.ndarray, windows: np.ndarray, right: bool) -> np.ndarray:
    """For each window, the first suffix that does not sort before it (``right``: that sorts
    after all suffixes beginning with it), by binary search over all windows at once."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(suffixes))
    padded = np.append(numbers, np.zeros(windows.shape[1], np.int64))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        order = np.zeros(len(open_), np.int64)
        for k in range(windows.shape[1]):
            tied = np.flatnonzero(order == 0)
            if not tied.size:
                break
            order[tied] = np.sign(padded[suffixes[middle[tied]] + k] - windows[open_[tied], k])
        before = (order <= 0) if right else (order < 0)
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [start, end), and which range each is from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def longest_matches(hits: np.ndarray, length: int) -> np.ndarray:
    """(text, item, place in the item, place in the text, length) of the longest matches, from the
    places of all windows of ``length`` words as (text, item, place in the item, place in the text)."""
    text, item, item_place, place = hits.T
    order = np.lexsort((place, place - item_place, item, text))
    hits = hits[order]
    step = np.diff(hits, axis=0)
    follows = (step[:, 0] == 0) & (step[:, 1] == 0) & (step[:, 2] == 1) & (step[:, 3] == 1)
    first = np.flatnonzero(np.append(True, ~follows)[: len(hits)])
    sizes = np.diff(np.append(first, len(hits)))
    return np.column_stack([hits[first], sizes + length - 1])


def match_texts(texts: pa.Array, benchmark: Benchmark) -> list[dict]:
    """The matches of each text of a shard, as in ``MATCHES``."""
    words, bounds = batch_word_hashes(texts)
    found = [np.zeros((0, 5), np.int64)]
    if benchmark.windows and len(words):
        numbers = word_numbers(words, benchmark.vocabulary)
        kept, places = known_runs(numbers, bounds, min(benchmark.windows))
        suffixes = suffix_array(kept, max(benchmark.windows))
        present = np.zeros(len(benchmark.vocabulary) + 1, bool)
        present[kept] = True
        for length, windows in benchmark.windows.items():
            likely = np.flatnonzero(present[windows].all(axis=1))  # only these can stand here
            first = search(kept, suffixes, windows[likely], right=False)
            hit, window = ranges(first, search(kept, suffixes, windows[likely], right=True))
            at = places[suffixes[hit]]
            text = np.searchsorted(bounds, at, "right") - 1
            item_bounds, items = benchmark.holders[length]
            window = likely[window]
            held, pair = ranges(item_bounds[window], item_bounds[window + 1])
            hits = np.column_stack([text[pair], items[held], (at - bounds[text])[pair]])
            found.append(longest_matches(hits, length))
    found = np.concatenate(found)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 3], found[:, 0]))]
    edges = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
    return [
        as_matches(
            int(bounds[k + 1] - bounds[k]),
            [
                {"item": benchmark.item_ids[item], "item_start": item_start, "start": start, "length": length}
                for _, item, item_start, start, length in found[edges[k] : edges[k + 1]].tolist()
            ],
        )
        for k in range(len(texts))
    ]


def as_matches(n_words: int, matches: list[dict]) -> dict:
    """A value of ``MATCHES`` from matches in the order of their place in the text."""
    spans = []
    for match in matches:
        end = match["start"] + match["length"]
        if spans and match["start"] <= spans[-1]["start"] + spans[-1]["length"]:
            spans[-1]["length"] = max(spans[-1]["length"], end - spans[-1]["start"])
        else:
            spans.append({"start": match["start"], "length": match["length"]})
    items = sorted({match["item"] for match in matches if match["item"] is not None})
    n_hit = sum(span["length"] for span in spans)
    return {"n_words": n_words, "n_hit": n_hit, "spans": spans, "items": items, "matches": matches}


def with_matches(
    documents: DataFrame, benchmark: DataFrame, name: str, window: int = 13, max_bytes: int = 1 << 28
) -> DataFrame:
    """``documents`` with one more column ``name``: where their texts repeat benchmark passages
    word for word.

    ``benchmark`` needs ``item_id`` and ``text``.  A passage is ``window`` consecutive words
    of an item or more, or all words of a shorter item.  The column has n_words, n_hit (words inside
    any passage), spans (start and length of each stretch of such words), items (ids of
    the items with a passage in the text, as sorted strings) and matches (the longest passages: their
    item, first word there, first word in the text, and length).  A null or empty text has no
    words; an item without words matches nothing; an item without an id has matches but is not
    listed in items.  Repeated items match once.

    A benchmark is a stated test set that does not grow with the documents.  One of more than
    ``max_bytes`` of text is searched in parts: the documents are read and stored once for each.
    """
    parts = benchmark_parts(benchmark, max_bytes)
    table = documents.withColumn(name, F.lit(None).cast(MATCHES))
    for k, part in enumerate(parts, 1):
        table = table.withColumn(name, matcher(part, window)("text", name))
        if k < len(parts):
            table = stored(table, "benchmark_matches")
    return table


def matcher(benchmark: DataFrame, window: int) -> Callable[[str, str], Column]:
    """A function of a text and what earlier parts of the benchmark matched there: all matches."""
    shared = benchmark.sparkSession.sparkContext.broadcast(read_benchmark(benchmark, window))

    @F.arrow_udf(MATCHES)
    def matched(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = [row for part in text_slices(texts) for row in match_texts(texts.slice(*part), shared.value)]
        if before.null_count < len(before):
            for k, (row, earlier) in enumerate(zip(rows, before.to_pylist(), strict=True)):
                matches = sorted(row["matches"] + earlier["matches"], key=lambda match: match["start"])
                rows[k] = as_matches(row["n_words"], matches)
        return pa.array(rows, MATCH_TYPE)

    return matched


def is_contaminated(matches: Column, one_in: int = 20) -> Column:
    """Whether benchmark passages cover at least one in ``one_in`` words of a text."""
    return (matches["n_hit"] > 0) & (matches["n_hit"] * one_in >= matches["n_words"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Null and empty texts are clean; equal rows stay or go together; with an empty benchmark all
    stay.  Other columns may have any names.
    """
    name = unused_name(documents, "matches")
    return with_matches(documents, benchmark, name).where(~is_contaminated(F.col(name))).drop(name)
