"""Removal of shared lines against a version with one dictionary of all lines."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from stockyard.llm import line_dedup

BLANKS = " \t\n\r\x0b\x0c"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(float("-inf") if doc_id is None else doc_id)
    for doc_id, text in rows:
        own = (text or "").split("\n")
        kept = [
            line for line in own
            if len(key(line)) < 20 or len(holders[key(line)]) < 3
            or max(holders[key(line)]) == (float("-inf") if doc_id is None else doc_id)
        ]
        yield doc_id, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_shared_lines_go_from_all_documents_but_the_last(spark):
    draw = random.Random(3)
    lines = [f"{word} line number {k} of the pool" for k, word in enumerate(["A", "é", "Long"] * 20)]
    lines += ["", "short", "x" * 19, "é" * 19, "é" * 20, "  " + "é" * 20 + "\r", "X" * 20, "\t" + "x" * 20]
    rows = [(k, "\n".join(draw.choices(lines, k=draw.randint(0, 9)))) for k in range(200)]
    rows += [(None, lines[0]), (None, f"{lines[1]}\n{lines[2]}"), (5, lines[3]), (5, lines[3]), (6, None), (7, "")]
    rows += [(300, "\n".join(f"a line that is only here {k % 40_000}" for k in range(60_000)) + "\n" + lines[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = map(tuple, line_dedup.line_report(table).collect())
    assert sorted(map(str, got)) == sorted(map(str, expected(rows)))


def test_many_shards_and_tasks_find_the_same_lines(spark, monkeypatch):
    rows = [(k, "\n".join(f"this line has the number {k * j % 97}" for j in range(6))) for k in range(150)]
    rows = [(k, text + "\nThe very same notice everywhere") for k, text in rows]
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 8)
    monkeypatch.setattr(line_dedup, "TASK_LOOKUPS", 16)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, line_dedup.line_report(table).collect())) == sorted(expected(rows))


def test_other_columns_stay_whatever_their_names(spark):
    rows = [(k, "a notice that all of them have", k, "x", "y") for k in range(4)]
    table = spark.createDataFrame(rows, "doc_id int, text string, row int, lines string, line string")
    kept = line_dedup.without_shared_lines(table)
    assert kept.columns == [*table.columns, "kept"]
    assert sorted((r["row"], r["kept"]["text"]) for r in kept.collect()) == [(0, ""), (1, ""), (2, ""), (3, rows[0][1])]
    assert line_dedup.line_report(table.limit(0)).count() == 0


def test_perfect_hash_gives_each_number_its_own_place():
    numbers = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64))
    places = line_dedup.PerfectHash.built(numbers).places(numbers)
    assert sorted(places) == list(range(len(numbers)))
