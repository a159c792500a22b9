"""The dataset manifest against a tree built in plain Python."""

import hashlib

import pytest

from stockyard.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, digest string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(values):
    texts = [None if value is None else str(value) for value in values]
    return sha(*("-" if text is None else f"{len(text.encode())}:{text}" for text in texts))


def climb(nodes, ways):
    """The top digest of a list of (digest, documents below); adds each run on the way to ``ways``."""
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for place, (_, below) in enumerate(run):
                for document in below:
                    ways[document].append((place, [digest for digest, _ in run]))
            above.append((sha(*(digest for digest, _ in run)), [one for _, below in run for one in below]))
        nodes = above
    return nodes[0]


def expected(rows):
    ways, tops, subroots = {k: [] for k in range(len(rows))}, [], {}
    languages = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in languages:
        own = [(row[0] is not None, row[0] or 0, leaf(row[:5]), leaf((*row[:4], row[5])), k)
               for k, row in enumerate(rows) if row[2] == lang]
        tops.append(climb([(digest, [k]) for _, _, digest, _, k in sorted(own)], ways))
        subroots |= dict.fromkeys(tops[-1][1], tops[-1][0])
    root = climb(tops, ways)[0]
    for k, row in enumerate(rows):
        folded = leaf((*row[:4], row[5]))
        for place, run in ways[k]:
            folded = sha(*run[:place], folded, *run[place + 1 :])
        proof = sha(*(digest for place, run in ways[k] for at, digest in enumerate(run) if at != place))
        yield row[0], leaf(row[:5]), subroots[k], root, proof, folded, folded == root


def rows_of(count, langs, changed=3):
    return [
        (k, "web" if k % 5 else None, langs[k % len(langs)], k % 7, f"Text é {k}",
         f"text é {k}" if k % changed == 0 else f"Text é {k}", "a column of the caller")
        for k in range(count)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        rows_of(150, ["en", "en", "en", "de", None]),
        rows_of(1, ["en"], changed=2),
        rows_of(9, ["en"]),
        rows_of(11, [f"l{k}" for k in range(11)]),
        [(None, None, None, None, None, None, None), (None, None, None, None, "", None, None)] + rows_of(3, ["en"]) * 2,
        [(1, "a", "en", 2_000_000, "Ab " * 700_000, "ab " * 700_000, None)] + rows_of(4, ["en"])[2:],
    ],
    ids=["languages", "single document", "one language", "lone documents", "nulls and repeats", "long text"],
)
def test_manifest_equals_a_tree_built_in_memory(spark, rows):
    report = manifest.manifest_report(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(str, map(tuple, report.collect()))) == sorted(map(str, expected(rows)))


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.manifest_report(spark.createDataFrame([], SCHEMA)).count() == 0
