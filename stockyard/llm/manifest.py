"""Merkle manifest of a document table: one root digest for the whole dataset, and a proof for
each document with which a copy of it can be checked on its own.

Documents of one language form a tree over ascending ids, and the roots of the languages form a
tree above them.  Every inner node is stored as a row that links to its parent and holds the
digests of its children, so a proof is read by climbing from row to row.  That climb is a
recursive query.  Documents of one run climb together, because they share the way up from there.

Digests are handled as 32 bytes and hashed as hexadecimal text.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.ordering import rank_rows
from stockyard.session import stored

RUN = 8  # children of a node
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = ""  # the tree above the languages; the keys of languages are never empty

CLIMB_SQL = """
WITH RECURSIVE climb (run, node, slot, folds, proof) AS (
    SELECT run, parent, slot, folds, CAST('' AS BINARY) FROM {runs}
    UNION ALL
    SELECT climb.run, above.parent, above.slot,
        transform(climb.folds, fold -> named_struct('slot', fold.slot, 'digest', unhex(sha2(lower(hex(concat(
            substring(above.children, 1, 32 * climb.slot),
            fold.digest,
            substring(above.children, 32 * climb.slot + 33)))), 256)))),
        concat(climb.proof,
            substring(above.children, 1, 32 * climb.slot),
            substring(above.children, 32 * climb.slot + 33))
    FROM climb JOIN {nodes} AS above ON climb.node = above.node
)
SELECT run, folds, proof FROM climb WHERE node IS NULL
"""


def digest_of(digests: Column) -> Column:
    """The digest of some digests that follow each other, taken as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def siblings(children: Column, slot: Column) -> tuple[Column, Column]:
    """The digests before and after the one at ``slot``."""
    return F.substring(children, F.lit(1), 32 * slot), F.substring(children, 32 * slot + 33, F.lit(32 * RUN))


def folded(children: Column, slot: Column, digest: Column) -> Column:
    """The digest of a node if the child at ``slot`` had ``digest``."""
    before, after = siblings(children, slot)
    return digest_of(F.concat(before, digest, after))


def leaf_digest(*values: Column) -> Column:
    """The digest of a document: each value with its length in bytes before it, so that no
    two documents give one text; ``-`` stands for a null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def node_name(tree: Column, level: int, place: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(level), place)


def built_levels(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """All inner nodes of some trees, level by level, and the top node of each tree.

    ``nodes`` are leaves: (tree, place from 0, nodes in the tree's level, digest); ``largest``
    is the number of leaves of the largest tree.  Inner nodes also have ``level`` and
    ``children``, the digests of their children one after the other.
    """
    levels, tops = [], nodes.where("nodes = 1").select("tree", F.lit(0).alias("level"), "digest")
    for level in range(1, math.ceil(math.log(max(largest, 1), RUN) + 1e-9) + 1):
        in_order = F.array_sort(F.collect_list(F.struct("place", "digest")))
        joined = F.aggregate(in_order, F.lit(b""), lambda all_before, child: F.concat(all_before, child["digest"]))
        nodes = stored(
            nodes.where("nodes > 1")
            .groupBy("tree", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("nodes") / RUN).alias("nodes"))
            .agg(joined.alias("children"))
            .select("*", F.lit(level).alias("level"), digest_of(F.col("children")).alias("digest")),
            "manifest_nodes",
        )
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("nodes = 1").select("tree", "level", "digest"))
    return levels, tops


def linked_nodes(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(node, parent, slot, children) of inner nodes; ``tops`` has the (tree, parent, slot) of
    the top node of each tree, whose parent is null at the root."""
    rows = []
    for level, nodes in enumerate(levels, 1):
        named = nodes.withColumn("node", node_name(F.col("tree"), level, F.col("place")))
        inner = named.where("nodes > 1").select(
            "node",
            node_name(F.col("tree"), level + 1, F.floor(F.col("place") / RUN)).alias("parent"),
            (F.col("place") % RUN).cast("int").alias("slot"),
            "children",
        )
        top = named.where("nodes = 1").join(tops, "tree").select("node", "parent", "slot", "children")
        rows += [inner, top]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def climbed(spark: SparkSession, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(run, folds, proof) at the root: the root digest that each document of a run leads to,
    and the siblings passed on the way."""
    limit = "spark.sql.cteRecursionRowLimit"  # the climb has a row per run and level, so it grows with the table
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return stored(spark.sql(CLIMB_SQL, runs=runs, nodes=nodes), "manifest_climb")
    finally:
        spark.conf.set(limit, before)


def manifest_report(documents: DataFrame, received: str = "received_text") -> DataFrame:
    """Digests and proof of every document, and whether a received copy of its text fits them.

    ``documents`` needs doc_id, source, lang, n_chars and text, as they were when the dataset
    was published, and a column ``received`` with the text to check.  Returns one row per input
    row: doc_id; leaf, the document's digest; subroot, the digest of its language; root, that of
    the dataset; proof_sha256, a digest of the siblings on the way to the root;
    folded_root, the root that the received text leads to; and verified, whether it is the root.

    Nulls have a form of their own and differ from empty texts; a null language is a language of
    its own, and rows without an id come first.  Equal rows get a place each.  A single document
    is the root itself, with no siblings.  An empty table gives no rows.  Other columns are not
    read.
    """
    spark = documents.sparkSession
    fields = [F.col(field) for field in FIELDS]
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    leaf = leaf_digest(*fields)
    leaves = stored(
        documents.select(
            tree.alias("tree"),
            "doc_id",
            leaf.alias("digest"),
            F.when(F.col(received).eqNullSafe(F.col("text")), leaf)
            .otherwise(leaf_digest(*fields[:-1], F.col(received)))
            .alias("start"),
        ),
        "manifest_leaves",
    )
    sizes = stored(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes")), "manifest_sizes")
    languages, largest = sizes.agg(F.count(F.lit(1)), F.coalesce(F.max("nodes"), F.lit(0))).first()
    ranked = rank_rows(leaves, ["doc_id", "digest", "start"], "place", ["tree"])
    placed = stored(ranked.withColumn("place", F.col("place") - 1).join(sizes, "tree"), "manifest_places")

    levels, tops = built_levels(placed.select("tree", "place", "nodes", "digest"), largest)
    subroots = stored(rank_rows(tops, ["tree"], "place").withColumn("place", F.col("place") - 1), "manifest_subroots")
    above = subroots.select(F.lit(TOP).alias("tree"), "place", F.lit(languages).alias("nodes"), "digest")
    top_levels, root = built_levels(above, languages)
    root = root.select("digest").first()

    has_parent = F.lit(languages > 1)
    ways = subroots.select(
        "tree",
        F.col("digest").alias("subroot"),
        F.when(has_parent, node_name(F.lit(TOP), 1, F.floor(F.col("place") / RUN))).alias("parent"),
        F.when(has_parent, (F.col("place") % RUN).cast("int")).alias("slot"),
    )
    end = spark.createDataFrame([(TOP, None, None)], "tree string, parent string, slot int")
    no_nodes = spark.createDataFrame([], "node string, parent string, slot int, children binary")
    nodes = no_nodes
    for built, links in ((levels, ways.drop("subroot")), (top_levels, end)):
        nodes = nodes.unionByName(linked_nodes(built, links)) if built else nodes
    nodes = stored(nodes, "manifest_links")

    single = F.col("nodes") == 1  # the only document of its language stands among the subroots
    documents_below = stored(
        placed.join(ways, "tree").select(
            "doc_id", "digest", "start", "subroot",
            F.when(single, F.col("parent"))
            .otherwise(node_name(F.col("tree"), 1, F.floor(F.col("place") / RUN))).alias("run"),
            F.when(single, F.col("slot")).otherwise((F.col("place") % RUN).cast("int")).alias("at"),
        ),
        "manifest_documents",
    )
    own = nodes.withColumnRenamed("node", "run")
    runs = (
        documents_below.groupBy("run").agg(F.collect_list(F.struct("at", "start")).alias("starts"))
        .join(own, "run")
        .select(
            "run", "parent", "slot",
            F.transform(
                "starts",
                lambda start: F.struct(
                    start["at"].alias("slot"),
                    folded(F.col("children"), start["at"], start["start"]).alias("digest"),
                ),
            ).alias("folds"),
        )
    )
    ends = climbed(spark, runs, nodes)
    before, after = siblings(F.col("children"), F.col("at"))
    fold = F.filter("folds", lambda one: one["slot"] == F.col("at"))[0]["digest"]
    reached = F.when(F.col("run").isNull(), F.col("start")).otherwise(fold)
    proof = F.coalesce(F.concat(before, after, "proof"), F.lit(b""))
    digest = F.lit(bytes(root[0]) if root else None)
    return (
        documents_below.join(ends.join(own.select("run", "children"), "run"), "run", "left")
        .select(
            "doc_id",
            hex_text(F.col("digest")).alias("leaf"),
            hex_text(F.col("subroot")).alias("subroot"),
            hex_text(digest).alias("root"),
            F.sha2(hex_text(proof), 256).alias("proof_sha256"),
            hex_text(reached).alias("folded_root"),
            (reached == digest).alias("verified"),
        )
    )

