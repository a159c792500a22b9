"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Documents with the same n-grams are one text.  Candidates come from a MinHash forest.  Each text
has a signature of minimum hashes, and each tree of the forest is a prefix trie over some of them
in an order of its own.  Texts meet in a tree if their prefixes agree.  The prefixes are as long as
the target recall allows with the number of trees.  Texts in crowded nodes are planted again, in a
larger forest with longer prefixes and the same recall, so that pages of one template part.

Where texts meet, their whole signatures are compared, and those that can't be similar go their own
ways.  The rest form groups, within which every pair is verified exactly.  Only counts and one link
per text leave that step, never the pairs.  Large groups are cut into chunks and verified chunk
against chunk in separate tasks.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import batch_word_hashes, mix, text_slices, unused_name, window_hashes
from stockyard.operators.clusters import connected_components
from stockyard.session import checkpointed, stored

SIGNATURE = 175  # minimum hashes of a text, of which a byte each is kept
PREFIXES = (7, 12)  # of the first forest, and of the one for texts from its crowded nodes
NODE_TEXTS = 1_000  # a node with more texts is crowded
TASK_PLACES = 20_000  # places of texts in nodes that one task compares, about
DEVIATIONS = 5  # of the similarity that signatures show from the true one; one pair in a million has more
SLICE = 1 << 15  # n-grams hashed at a time, so that they stay in the processor's cache
CHUNK_TEXTS = 1_500
CHUNK_BYTES = 8 << 20
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def tree_count(threshold: float, recall: float, prefix: int) -> int:
    """The trees that two texts at ``threshold`` need to meet in one with at least the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**prefix))


def forest_places(signatures: np.ndarray, prefix: int, trees: int) -> np.ndarray:
    """The node of each text in every tree: a hash of the tree and the prefix there.  While the
    signature is long enough no two trees read the same part of it."""
    draw = np.random.default_rng(prefix)
    orders = [draw.permutation(SIGNATURE)[: SIGNATURE // prefix * prefix] for _ in range(-(-trees * prefix // SIGNATURE) + 1)]
    read = np.concatenate(orders).reshape(-1, prefix)[:trees]
    places = np.broadcast_to(np.arange(trees, dtype=np.uint64) + np.uint64(trees << 32), (len(signatures), trees))
    for k in range(prefix):
        places = mix(places ^ signatures[:, read[:, k]], k)
    return places


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.  A text of fewer than ``size`` words
    has one n-gram of all its words; a text without words has none."""
    words, bounds = batch_word_hashes(texts)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        own = words[start:end]
        sets.append(np.unique(window_hashes(own, min(size, len(own)))) if len(own) else own)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A byte of each of the minimum hashes of each non-empty set."""
    seeds = np.random.default_rng(1).integers(0, 1 << 32, (SIGNATURE, 2), np.uint64).astype(np.uint32)
    found = np.zeros((len(sets), SIGNATURE), np.uint8)
    sizes = np.cumsum([len(s) for s in sets])
    at = 0
    while at < len(sets):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE, "right")))
        values = np.concatenate(sets[at:end]).astype(np.uint32)
        starts = np.append(0, np.cumsum([len(s) for s in sets[at : end - 1]])).astype(np.int64)
        hashed = np.empty_like(values)
        for k, (flip, factor) in enumerate(seeds):
            np.bitwise_xor(values, flip, out=hashed)
            np.multiply(hashed, factor | np.uint32(1), out=hashed)
            found[at:end, k] = mix(np.minimum.reduceat(hashed, starts).astype(np.uint64), k) >> np.uint64(56)
        at = end
    return found


def same_texts(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, content, signature) of each document with an id; ``content`` is equal for
    documents with the same n-grams, and null for those without words."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in text_slices(batch.column("text")):
                part = batch.slice(start, rows)
                sets = ngram_sets(part.column("text"), size)
                found = iter(signatures([own for own in sets if len(own)]))
                content = [xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None for own in sets]
                sketches = [next(found).tobytes() if len(own) else None for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(content, pa.binary()), pa.array(sketches, pa.binary())],
                    ["doc_id", "content", "signature"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", "text")
        .mapInArrow(sketched, f"doc_id {id_type}, content binary, signature binary")
    )


def planted_in(prefix: int, trees: int) -> Callable[[str], Column]:
    """A function of a column of signatures: the nodes of each text in a forest."""

    @F.arrow_udf("array<long>")
    def places(found: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(found.to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * trees)
        return pa.ListArray.from_arrays(ends, pa.array(forest_places(rows, prefix, trees).ravel().view(np.int64)))

    return places


def alike(found: np.ndarray, needed: float) -> np.ndarray:
    """Which signatures agree in at least ``needed`` places with which others."""
    agree = np.zeros((len(found), len(found)), np.uint8)
    for column in found.T:
        agree += column[:, None] == column[None, :]
    return agree >= needed


def node_links(members: pa.Table, needed: float) -> pa.Table:
    """(node, root) of texts that meet in a node of the forest and may be similar: each with
    the smallest text that it is connected to there."""
    members = members.sort_by("place")
    places, texts = members["place"].to_numpy(), members["node"].to_numpy()
    found = np.frombuffer(b"".join(members["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    roots = texts.copy()
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    ends = np.append(starts[1:], len(places))
    pairs = starts[ends - starts == 2]
    same = np.count_nonzero(found[pairs] == found[pairs + 1], axis=1) >= needed
    first = pairs[same]
    roots[first] = roots[first + 1] = np.minimum(texts[first], texts[first + 1])
    for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
        own, near, before = roots[start:end], alike(found[start:end], needed), None
        while before is None or (own != before).any():
            before = own.copy()
            own[:] = np.where(near, before[None, :], before.max()).min(axis=1)
    linked = roots != texts
    return pa.table({"node": texts[linked], "root": roots[linked]})


def candidate_links(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(node, root) links between texts that may be similar, from the forests."""
    needed = SIGNATURE * threshold - DEVIATIONS * math.sqrt(SIGNATURE * threshold * (1 - threshold))
    id_type = texts.schema["node"].dataType.simpleString()
    links, planted = [], texts
    for prefix in PREFIXES:
        places = planted_in(prefix, tree_count(threshold, recall, prefix))
        placed = planted.select("node", F.explode(places("signature")).alias("place"))
        placed = stored(placed, "forest_places")
        shared = stored(
            placed.groupBy("place").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "forest_nodes"
        )
        members = placed.join(shared, "place")
        if prefix == PREFIXES[-1]:
            # What is still crowded holds near copies.  It is cut at random, and as the trees cut it
            # in different ways the parts are joined again.
            part = F.pmod(F.xxhash64("node", "place"), F.ceil(F.col("texts") / NODE_TEXTS))
            members = members.withColumn("place", F.when(F.col("texts") > NODE_TEXTS, F.xxhash64("place", part)).otherwise(F.col("place")))
        else:
            crowded = stored(members.where(F.col("texts") > NODE_TEXTS).select("node").distinct(), "crowded_texts")
            members = members.where(F.col("texts") <= NODE_TEXTS)
        tasks = max(1, math.ceil((shared.agg(F.sum("texts")).first()[0] or 0) / TASK_PLACES))
        links.append(
            members.join(planted.select("node", "signature"), "node")
            .select(F.pmod("place", F.lit(tasks)).alias("task"), "place", "node", "signature")
            .groupBy("task")
            .applyInArrow(lambda own: node_links(own, needed), f"node {id_type}, root {id_type}")
        )
        if prefix == PREFIXES[-1] or crowded.isEmpty():
            break
        planted = texts.join(crowded, "node")
    return stored(reduce(DataFrame.unionByName, links).distinct(), "candidate_links")


def shared_ngrams(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many n-grams each set of ``rows`` has in common with each set of ``columns``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, ngram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, ngram = owner[times[ngram] > 1], ngram[times[ngram] > 1]
    order = np.argsort(ngram, kind="stable")
    owner, ngram = owner[order], np.unique(ngram[order], return_inverse=True)[1]
    common = np.zeros((len(rows), len(columns)), np.float32)
    shared = int(ngram.max(initial=-1)) + 1
    step = min(shared, max(64, (1 << 23) // len(sets)))
    for first in range(0, shared, max(step, 1)):
        low, high = np.searchsorted(ngram, [first, first + step])
        held = np.zeros((len(sets), step), np.float32)
        held[owner[low:high], ngram[low:high] - first] = 1
        common += held[rows] @ held[columns].T
    return common


def verified_links(chunks: pd.DataFrame, size: int, threshold: float) -> pd.DataFrame:
    """(node, links, root) for the texts of one chunk, or of one pair of chunks: how many
    texts each is similar to (in the other chunk, if there are two), and the smallest node
    that it is connected to here."""
    sets = ngram_sets(pa.array(chunks["text"], pa.string()), size)
    sizes = np.array([len(s) for s in sets])
    left = np.flatnonzero(chunks["chunk"] == chunks["one"])
    right = np.flatnonzero(chunks["chunk"] == chunks["other"])
    common = shared_ngrams(sets, left, right)
    similar = common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-3
    similar &= left[:, None] != right[None, :]
    links = np.zeros(len(sets), np.int64)
    links[right] = similar.sum(axis=0)
    links[left] = similar.sum(axis=1)
    nodes = chunks["node"].to_numpy()
    root, before = nodes.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(similar, root[right][None, :], nodes.max()).min(axis=1))
        root[right] = np.minimum(root[right], np.where(similar, root[left][:, None], nodes.max()).min(axis=0))
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked], "root": root[linked]})


def ngram_join(
    documents: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.995
) -> DataFrame:
    """Join each document to those whose word n-grams have a Jaccard similarity of at least
    ``threshold``.

    ``documents`` needs ``doc_id`` (a number) and ``text``; other columns are not read.
    Returns one row per row with an id: doc_id; class_id, the smallest doc_id of all
    documents it is connected to by links; text_id, the smallest doc_id with the same
    n-grams; and links, the number of different texts it is similar to.  A document without
    words is a class of its own.  Rows without an id are left out.  Two rows with one id and
    different texts are two texts under that id, which both carry its links.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sketches = checkpointed(same_texts(documents, size))
    texts = checkpointed(
        sketches.where(F.col("content").isNotNull())
        .groupBy("content").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    )
    groups = connected_components(candidate_links(texts, threshold, recall))

    members = checkpointed(
        documents.select(F.col("doc_id").alias("node"), "text")
        .join(groups, "node")
        .distinct()
    )
    chunks = F.greatest(
        F.ceil(F.count(F.lit(1)) / CHUNK_TEXTS), F.ceil(F.sum(F.octet_length("text")) / CHUNK_BYTES)
    )
    extent = stored(members.groupBy("component").agg(chunks.alias("chunks")), "candidate_groups")
    every = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    dealt = (
        members.join(extent, "component")
        .withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
        .withColumn("partner", F.explode(every))
        .withColumn("one", F.least("chunk", "partner"))
        .withColumn("other", F.greatest("chunk", "partner"))
        .select("component", "one", "other", "chunk", "node", "text")
    )
    links = checkpointed(
        dealt.groupBy("component", "one", "other").applyInPandas(
            lambda chunks: verified_links(chunks, size, threshold),
            f"node {id_type}, links long, root {id_type}",
        )
    )
    classes = connected_components(links.select("node", "root"))
    numbers = links.groupBy("node").agg(F.sum("links").alias("links"))
    # One row per text, stored as a plain table: joining the documents to it is the only step
    # that meets all copies of a text, and Spark splits the partition of a text with many.
    found = stored(
        texts.select("content", "node").join(numbers.join(classes, "node"), "node", "left"), "similar_texts"
    )
    return (
        sketches.select("doc_id", "content")
        .join(found, "content", "left")
        .select(
            "doc_id",
            F.coalesce("component", "node", "doc_id").alias("class_id"),
            F.coalesce("node", "doc_id").alias("text_id"),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each class of ``ngram_join``, with all its columns: the one with the smallest
    doc_id, or any of them if none has an id.

    Rows are compared by their texts alone.  So a row delivered twice stays once, a row without
    an id goes if its text stands elsewhere, and different texts under one id are told apart.
    Texts without words are not similar to anything; of these, only copies under one id go.
    """
    # The numbers are stored with the rows, because Spark may deal them anew in each job.
    number = unused_name(documents, "row_number")
    rows = stored(documents.withColumn(number, F.monotonically_increasing_id()), "numbered_documents")
    texts = rows.select(F.col(number).alias("row"), "doc_id", "text")
    classes = ngram_join(texts.select(F.col("row").alias("doc_id"), "text"))
    wordless = ~F.coalesce(F.col("text").rlike(WORD_CHARACTER), F.lit(False))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "row")
    copy = F.when(wordless, F.to_json(F.struct("doc_id", "text")))
    placed = stored(
        texts.select("row", order.alias("order"), copy.alias("copy"))
        .join(classes.select(F.col("doc_id").alias("row"), "class_id"), "row")
        .select("row", "order", F.coalesce("copy", F.col("class_id").cast("string")).alias("class")),
        "document_classes",
    )
    firsts = placed.groupBy("class").agg(F.min("order")["row"].alias("first"), F.count(F.lit(1)).alias("rows"))
    shared = stored(firsts.where("rows > 1").select("class", "first"), "shared_classes")
    repeats = placed.join(shared, "class").where("row <> first").select(F.col("row").alias(number))
    return rows.join(repeats, number, "left_anti").select(documents.columns)
