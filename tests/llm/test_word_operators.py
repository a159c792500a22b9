"""Operators on word sequences, against brute-force versions on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockyard.llm import decontamination, language_model, licenses, ngram_join, quality_rules
from stockyard.llm.words import word_hashes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts(seed, count, vocabulary, sizes):
    draw = random.Random(seed)
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.choice(sizes))) for _ in range(count)]
    return [*texts, None, "", texts[0], texts[0]]


def longest_common_runs(own, item, shortest):
    """(place in the item, place in the text, length) of all runs that can't be made longer."""
    for i in range(len(item)):
        for k in range(len(own)):
            if item[i] == own[k] and (not i or not k or item[i - 1] != own[k - 1]):
                length = 0
                while i + length < len(item) and k + length < len(own) and item[i + length] == own[k + length]:
                    length += 1
                if length >= shortest:
                    yield i, k, length


@pytest.mark.parametrize("max_bytes", [1 << 20, 60], ids=["whole", "in parts"])
def test_benchmark_matches(spark, max_bytes):
    vocabulary = ["a", "B,", "cé", "dd", "zz"]
    texts = made_up_texts(1, 60, vocabulary[:3], [0, 1, 5, 30]) + made_up_texts(2, 20, vocabulary, [40])
    items = [(str(k), text) for k, text in enumerate(made_up_texts(3, 8, vocabulary, [1, 2, 3, 6, 9]))]
    documents = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    parts = decontamination.benchmark_parts(benchmark, max_bytes)
    assert (len(parts) > 1) == (max_bytes == 60) and sum(part.count() for part in parts) == len(items)
    for row in decontamination.with_matches(documents, benchmark, "m", 4, max_bytes).collect():
        own = words(row["text"])
        want = {
            (item, *run)
            for item, text in items if words(text)
            for run in longest_common_runs(own, words(text), min(4, len(words(text))))
        }
        hit = {k for _, _, start, length in want for k in range(start, start + length)}
        assert {tuple(match) for match in row["m"]["matches"]} == want and len(row["m"]["matches"]) == len(want)
        assert (row["m"]["n_words"], row["m"]["n_hit"]) == (len(own), len(hit))
        assert row["m"]["items"] == sorted({item for item, *_ in want})
        assert {k for span in row["m"]["spans"] for k in range(span["start"], span["start"] + span["length"])} == hit


def test_contaminated_documents_go_and_columns_stay(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    rows = [(1, passage, "a"), (2, f"{passage} " + "other " * 300, "b"), (3, None, "c"), (4, "w1 w2", "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontamination.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [2, 3, 4]
    assert decontamination.remove_contaminated(documents, benchmark.limit(0)).count() == 4
    with pytest.raises(ValueError):
        decontamination.benchmark_parts(benchmark, max_bytes=5)


def test_license_names_and_notices():
    draw = random.Random(4)
    line = lambda size, letters: " ".join(draw.choice(letters) for _ in range(size))
    for _ in range(200):
        phrases = {line(draw.randint(1, 4), "abcd"): str(k) for k in range(3)}
        scanner = licenses.LicenseScanner(phrases, [("n", line(6, "abcd")) for _ in range(3)], 3, 4)
        texts = [line(size, "abcdz") for size in (0, 1, 5, 40)]
        for text, found in zip(texts, scanner.scan(pa.array(texts)).to_pylist(), strict=True):
            own = text.split()
            expected = [
                (label, k)
                for phrase, label in phrases.items()
                for k in range(len(own))
                if own[k : k + len(phrase.split())] == phrase.split()
            ]
            assert sorted((name["label"], name["start"]) for name in found["names"]) == sorted(expected)
            assert all(0 < span["score"] <= 1 for span in found["spans"])


def test_license_report(spark):
    rows = [
        (1, "x Licensed under CC BY-NC 4.0. Under the MIT License; mit license"),
        (2, "Permission is hereby granted, free of charge, to any person getting a copy of this software and"
            " associated documentation files, to deal in the Software without restriction"),
        (3, None),
    ]
    report = {r["doc_id"]: r for r in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = report[1]
    assert (first["n_base"], first["first_word"], first["last_word"]) == (3, 3, 12)
    assert (first["base_labels"], first["labels"], first["score"]) == ("cc-by,mit", "cc-by,cc-by-nc,mit", 1.0)
    assert (report[2]["base_labels"], report[2]["labels"]) == ("", "mit") and 0.6 <= report[2]["score"] < 1
    assert (report[3]["n_words"], report[3]["first_word"], report[3]["labels"], report[3]["score"]) == (0, None, "", 0.0)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("a Creative Commons Attribution 4.0 International License", {"cc-by"}),
        ("a Creative Commons Attribution 2.5 Generic License", {"cc-by"}),
        ("a Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc"}),
        ("a Creative Commons Attribution-Non-Commercial 3.0 Unported License", {"cc-by-nc"}),
        ("a Creative Commons Attribution-ShareAlike 2.0 License", {"cc-by-sa"}),
        ("a Creative Commons Attribution-NoDerivs 3.0 Unported License", {"cc-by-nd"}),
        ("the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", {"cc-by-nc-sa"}),
        ("a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", {"cc-by-nc-nd"}),
        ("a Creative Commons licence of some kind", {"cc"}),
        ("a Creative Commons Zero v1.0 Universal License", {"cc0"}),
        ("the GNU General Public License, version 2", {"gpl"}),
        ("the GNU Lesser General Public License, version 2.1", {"lgpl"}),
        ("the GNU Affero General Public License, version 3", {"agpl"}),
        ("the Apache License, Version 2.0 and the GNU General Public License, version 3", {"apache", "gpl"}),
    ],
)
def test_related_licenses_are_told_apart(text, labels):
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES, 4, 8)
    found = scanner.scan(pa.array([f"Some text. This work is licensed under {text}. More text."])).to_pylist()[0]
    likely = {span["label"] for span in found["spans"] if span["score"] >= 0.6}
    assert likely | {name["label"] for name in found["names"]} == labels


def test_program_notices_of_related_licenses():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES, 4, 8)
    notice = (
        "This library is free software; you can redistribute it and/or modify it under the terms of the"
        " GNU {} Public License as published by the Free Software Foundation; either version 3"
    )
    names = {"General": "gpl", "Lesser General": "lgpl", "Library General": "lgpl", "Affero General": "agpl"}
    for found, label in zip(scanner.scan(pa.array([notice.format(n) for n in names])).to_pylist(), names.values(), strict=True):
        assert {span["label"] for span in found["spans"] if span["score"] >= 0.6} == {label}


def test_similarity_join(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK_TEXTS", 7)  # many chunks for one group
    draw = random.Random(1)
    base = [[draw.choice("abcdefghijklmnopqrst") * draw.randint(1, 3) for _ in range(size)] for size in (3, 60, 100) * 3]
    texts = [None, "", ""]
    for _ in range(150):
        text = list(draw.choice(base))
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = f"new{draw.randint(0, 3)}"
        texts.append(" ".join(text))
    grams = []
    for text in texts:
        own = words(text)
        size = min(5, len(own))
        grams.append(frozenset(tuple(own[k : k + size]) for k in range(len(own) - size + 1)) if own else frozenset())
    links = defaultdict(set)
    for a, one in enumerate(grams):
        for b, other in enumerate(grams[:a]):
            if one and len(one & other) >= 0.8 * len(one | other):
                links[a].add(b)
                links[b].add(a)
    classes = {}
    for k in range(len(texts)):
        waiting = [] if k in classes else [k]
        while waiting:
            at = waiting.pop()
            if at not in classes:
                classes[at] = k
                waiting += links[at]
    documents = spark.createDataFrame([*enumerate(texts), (None, texts[5])], "doc_id long, text string")
    rows = ngram_join.ngram_join(documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        k = row["doc_id"]
        different = {grams[other] for other in links[k]} - {grams[k]}
        assert (row["class_id"], row["links"]) == (classes[k], len(different))
    kept = ngram_join.drop_near_duplicates(documents)
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(set(classes.values()))


def test_near_duplicates_go_row_by_row(spark):
    one, other, third = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abc")
    rows = [
        (5, one, "x"), (5, one, "x"),  # delivered twice
        (7, f"{one} more", "x"), (7, other, "x"),  # a near copy and a text of its own under one id
        (None, third, "x"), (None, third, "x"), (None, other, "x"),
        (8, "", "x"), (8, "", "x"), (9, "", "x"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = ngram_join.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    expected = [(5, one, "x"), (7, other, "x"), (None, third, "x"), (8, "", "x"), (9, "", "x")]
    assert Counter(map(tuple, kept.collect())) == Counter(expected)


@pytest.mark.parametrize("common", [language_model.COMMON, 20])
def test_language_model_scores(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    texts = made_up_texts(7, 30, ["a", "b", "c", "dé", "e"], [1, 4, 20]) + ["only here"]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    singles, pairs, own = Counter(), Counter(), {}
    for k, text in enumerate(texts):
        found = words(text)
        own[k] = Counter(zip([None, *found], found))
        pairs += own[k]
        singles.update(found)
        singles[None] += bool(found)
    total = sum(n for word, n in singles.items() if word is not None)
    rows = language_model.backoff_scores(documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = 0.0
        for (first, second), times in own[row["doc_id"]].items():
            seen = pairs[first, second] > times
            expected += times * np.log(pairs[first, second] / singles[first] if seen else 0.4 * singles[second] / total)
        assert row["n_words"] == sum(own[row["doc_id"]].values())
        assert row["log_score"] == pytest.approx(expected)
        assert (row["mean_log_score"] is None) == (row["n_words"] == 0)


def test_language_model_tells_all_words_apart(spark, monkeypatch):
    places = {}
    for word in (f"w{k}" for k in range(100_000)):  # two words whose hashes agree in a table of 2**20 - 1 places
        other = places.setdefault(int(word_hashes(word.encode())[0]) % (2**20 - 1), word)
        if other != word:
            break
    documents = spark.createDataFrame([(1, f"the {word}"), (2, f"the {other}")], "doc_id long, text string")
    expected = np.log(2 / 2) + np.log(0.4 * 1 / 4)
    for common in (language_model.COMMON, 1):  # weights handed to every task, and weights joined
        monkeypatch.setattr(language_model, "COMMON", common)
        scores = [row["log_score"] for row in language_model.backoff_scores(documents).collect()]
        assert scores == pytest.approx([expected] * 2)


def text_counts(text):
    own = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
    times, repeated = Counter(runs), set()
    for k, run in enumerate(runs):
        repeated |= {k, k + 1, k + 2} if times[run] > 1 else set()
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark):
    texts = made_up_texts(9, 150, ["a", "b", "c\n", "#é|"], [0, 2, 3, 6, 30])
    texts += [" \t\n\x0b\x0c\r x\n\nx\n x\nx", "a b a b a b", "   x"]
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in documents.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect():
        assert tuple(row["s"])[:5] == text_counts(row["text"])


def test_pages_of_one_template_are_not_compared(spark):
    """Pages that share under half of their n-grams don't become candidates, however many they are."""
    draw = random.Random(5)
    frame = [f"t{k}" for k in range(120)]
    pages = [(k, " ".join([*frame[:64], *(f"x{draw.random()}" for _ in range(36)), *frame[64:]])) for k in range(1500)]
    pages += [(5000 + k, f"{pages[k][1]} and more") for k in range(50)]
    texts = ngram_join.same_texts(spark.createDataFrame(pages, "doc_id long, text string"), 5)
    links = ngram_join.candidate_links(texts.withColumnRenamed("doc_id", "node"), 0.8, 0.995)
    assert sorted(map(tuple, links.collect())) == [(5000 + k, k) for k in range(50)]


def test_crowded_nodes_keep_their_links(spark, monkeypatch):
    """Near copies that overfill every node are planted again and cut, and still form one class."""
    monkeypatch.setattr(ngram_join, "NODE_TEXTS", 20)
    words = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join([*words[: k % 290], f"new{k}", *words[k % 290 :]])) for k in range(200)]
    classes = ngram_join.ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["class_id"] for row in classes} == {0} and {row["links"] for row in classes} == {199}


def test_repeated_words_of_a_very_long_text(spark):
    rows = [(" ".join(map(str, range(1_000_000))),), (" ".join(map(str, [*range(100_000), 7, 8, 9, 10])),)]
    table = spark.createDataFrame(rows, "text string").select(quality_rules.text_statistics(F.col("text")).alias("s"))
    assert sorted((row["s"]["n_words"], row["s"]["n_repeat_words"]) for row in table.collect()) == [(100_004, 8), (1_000_000, 0)]


def test_licences_are_told_by_their_names(spark):
    texts = {
        "This work is licensed under a special agreement.": "",
        "This work is licensed under a Creative Commons License": "cc",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Distributed under the Boost Software License, Version 1.0.": "boost",
        "This program and its accompanying materials are made available under the terms of the Eclipse Public License.":
            "epl",
    }
    table = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id int, text string")
    got = {row["doc_id"]: row["labels"] for row in licenses.license_report(table).collect()}
    assert [got[k] for k in range(len(texts))] == list(texts.values())


def test_other_columns_may_have_any_names(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    row = (1, " ".join(f"word{k}" for k in range(60)), "x", "y", "z")
    table = spark.createDataFrame([row, (2, None, "x", "y", "z")], "doc_id long, text string, statistics string, row_number string, place string")
    assert [tuple(r) for r in quality_rules.drop_poor(table, labels).collect()] == [row]
    assert sorted(map(tuple, ngram_join.drop_near_duplicates(table).collect())) == sorted(map(tuple, table.collect()))
