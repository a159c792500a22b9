"""Learned filters by held-out accuracy; sharding, URL verdicts and the pipeline on small tables."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from stockyard.llm import jobs, quality_rules, sharding, toxicity, url_filters


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    scored = jobs.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = {kind: [r["predicted"] == kind for r in scored if r["toxic"] == kind] for kind in (0, 1)}
    assert np.mean(right[0]) > 0.97 and np.mean(right[1]) > 0.8


def test_network_gradients():
    network, draw = toxicity.Network(3), np.random.default_rng(0)
    weights = network.weights
    for name in weights:
        weights[name] = weights[name] + 0.1 * draw.standard_normal(weights[name].shape)
    inputs, labels = draw.standard_normal((6, 5, toxicity.INPUTS)), np.array([1, 0, 1, 0, 1.0])
    held = np.arange(6)[:, None] < np.array([6, 3, 1, 5, 4])

    def loss():
        score = toxicity.sigmoid(network.forward(inputs, held)[0])
        return -(labels * np.log(score) + (1 - labels) * np.log(1 - score)).mean()

    for name, gradient in network.gradients(inputs, held, labels).items():
        at = tuple(draw.integers(0, size) for size in weights[name].shape)
        value = weights[name][at]
        weights[name][at] = value + 1e-3
        above = loss()
        weights[name][at] = value - 1e-3
        below = loss()
        weights[name][at] = value
        assert abs(gradient[at] - (above - below) / 2e-3) < 1e-5


def test_toxicity_without_both_labels():
    for label in (0, 1):
        model = toxicity.fit(["a text", "another"], np.array([label, label]))
        assert model.score(pa.array(["x", None, "", "y " * 500])).round().tolist() == [label] * 4
    assert toxicity.fit([], np.array([])).score(pa.array(["x"])).round().tolist() == [0]


def test_every_word_is_in_a_window():
    for size in (0, 1, 47, 48, 49, 84, 85, 500):
        inputs = np.arange(size * toxicity.INPUTS).reshape(size, toxicity.INPUTS)
        some = toxicity.windows(inputs)
        assert {row[0] for window in some for row in window.tolist()} == set(inputs[:, 0].tolist())


def test_quality_rules_part_poor_from_good(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    judged = jobs.document_quality(spark, folder).join(labels, "doc_id").where("not base_failed")
    rates = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.99 and rates[0] < 0.1


def test_quality_rules_without_labels(spark):
    documents = spark.createDataFrame(
        [(1, " ".join(f"w{k}" for k in range(60)), "x"), (2, "short", "x"), (3, None, "x"), (4, "again " * 60, "x")],
        "doc_id long, text string, n_words string",
    )
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(documents, labels).collect()} == {
        1: True, 2: False, 3: False, 4: False,
    }
    kept = quality_rules.drop_poor(documents, labels)
    assert kept.columns == documents.columns and [r["doc_id"] for r in kept.collect()] == [1]


def test_permutation_is_one_to_one(spark):
    for rows in (1, 2, 3, 7, 24, 1000, 1013):
        places = [r[0] for r in spark.range(rows).select(sharding.permuted(F.col("id"), rows, 1)).collect()]
        assert sorted(places) == list(range(rows))


def test_numbers_outside_walk_back_through_the_network(spark):
    for rows, bits in ((5, 3), (100, 7), (900, 10), (1024, 10)):
        numbers = spark.range(1 << bits)
        network = dict(numbers.select("id", sharding.feistel(F.col("id"), bits, 1)).collect())
        assert sorted(network.values()) == list(range(1 << bits))
        places = dict(numbers.where(F.col("id") < rows).select("id", sharding.permuted(F.col("id"), rows, 1)).collect())
        for number, place in places.items():
            at = network[number]
            while at >= rows:
                at = network[at]
            assert place == at


def test_shards_are_even_and_reproducible(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_AT_ONCE", 8)
    rows = [(k, f"text {k}") for k in range(100)] + [(7, "copy")] * 50 + [(None, None)] * 3
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_documents(documents, shards=24).collect()
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(found) == 153 and {len(own) for own in slots.values()} == {6, 7}
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    again = sharding.shard_documents(documents.repartition(5), shards=24).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(found, key=key) == sorted(again, key=key)
    assert sharding.shard_documents(documents.limit(0)).count() == 0


def test_page_verdicts(spark):
    canonical = '<head><link href="https://bad.com/de/x" rel="canonical"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url=/mirror">'
    pages = [
        (1, "http://Bad.com/de/x?a#b", None, "bad.com", "/de/x", "com/de/", "block"),
        (2, "https://mirror.net/mirror", canonical, "mirror.net", "/mirror", None, "block"),
        (3, "https://mirror.net/old", refresh, "mirror.net", "/old", None, "block"),
        (4, "https://m.mirror.net/old/", "", "m.mirror.net", "/old/", None, "block"),
        (5, "http://site.org/a", canonical, "site.org", "/a", "org/", "allow"),
        (6, "http://a.example.org/en/12", "", "a.example.org", "/en/12", "example.org/en/1", "block"),
        (7, "http://other.net", "", "other.net", "", None, "allow"),
        (8, None, canonical, "", "", None, "allow"),
        (9, "no address", None, "", "", None, "allow"),
        (9, "no address", None, "", "", None, "allow"),
    ]
    table = spark.createDataFrame([page[:3] for page in pages], "page_id long, url string, html string")
    found = sorted(map(tuple, url_filters.judge_pages(table).collect()), key=str)
    assert found == sorted(((page[0], *page[3:]) for page in pages), key=str)
    assert url_filters.judge_pages(table.limit(0)).count() == 0


def test_pages_addressed_by_query_are_judged_one_by_one(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://site.net/?p=1", canonical.format("https://bad.com/de/x?id=1&amp;l=2"), "block"),
        (2, "http://site.net/?p=2", canonical.format("http://site.net/?p=2"), "allow"),
        (3, "http://site.net/?p=3", canonical.format("?p=1"), "block"),
        (4, "http://www.site.net/?utm_source=feed&p=1&gclid=x#top", None, "block"),
        (5, "http://site.net/", None, "allow"),
        (6, "http://site.net/go?to=a", canonical.format("/?p=2"), "allow"),
        (7, "http://bad.com/de/x?id=1&l=2", None, "block"),
    ]
    table = spark.createDataFrame([page[:3] for page in pages], "page_id long, url string, html string")
    found = {row["page_id"]: row["verdict"] for row in url_filters.judge_pages(table).collect()}
    assert found == {page[0]: page[3] for page in pages}


def test_pipeline(spark, sf001):
    documents = jobs.read_documents(spark, sf001)
    docs, before = documents, documents.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == documents.columns
        docs = docs.checkpoint()
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_hosts_that_are_only_called_www_are_different_sites(spark):
    rules = [url_filters.Rule("block", "www.com", "/a")]
    urls = ["http://www.com/a", "http://m.com/a", "http://com/a", "http://www.a.com/b", "http://m.a.com/b"]
    pages = spark.createDataFrame([(k, url, None) for k, url in enumerate(urls)], "page_id long, url string, html string")
    verdicts = {row["page_id"]: row["verdict"] for row in url_filters.judge_pages(pages, rules).collect()}
    assert verdicts == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "allow"}
