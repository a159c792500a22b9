import datetime
import os

import pytest
from stockyard.operators import clusters


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(tuple(x) if isinstance(x, list) else x for x in r))
    return out


def _series(rows):
    return [(t, tuple((e["year"], e["change"]) for e in s)) for t, s in rows]


def _changes_frame(spark, table):
    """table: ticker -> {year: change}; one row per ticker-year, made up for the test."""
    rows = [(t, y, float(c)) for t, ys in table.items() for y, c in ys.items()]
    return spark.createDataFrame(rows, "ticker string, year int, change double")


def _brute_pairs(table):
    out = []
    ts = sorted(table)
    for i, a in enumerate(ts):
        for b in ts[i + 1:]:
            common = sorted(set(table[a]) & set(table[b]))
            for k in range(len(common) - 2):
                ys = common[k:k + 3]
                if all(table[a][y] == table[b][y] for y in ys):
                    out.append((a, b, *ys))
    return sorted(out)


def test_connected_components_against_union_find(spark):
    groups = [["A", "B"], ["B", "C"], ["D", "E"], ["F", "G", "H"], ["H", "C"]]
    df = spark.createDataFrame([(g,) for g in groups], "tickers array<string>")
    got = {r.node: (r.component, r.size) for r in
           clusters.components_with_size(clusters.connected_components(clusters.group_links(df))).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for g in groups:
        for t in g[1:]:
            ra, rb = find(g[0]), find(t)
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    assert got == want


def test_connected_components_long_chain(spark):
    # A chain of 60 links made up for the test: one component, smallest node first.
    nodes = [f"N{i:03d}" for i in range(61)]
    links = spark.createDataFrame([(b, a) for a, b in zip(nodes, nodes[1:])], "node string, root string")
    got = {r.node: r.component for r in clusters.connected_components(links).collect()}
    assert got == {n: "N000" for n in nodes}
