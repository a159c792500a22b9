"""Licence notices in texts, found by streaming each text through a suffix automaton.

All licence wordings are held in one suffix automaton of words.  Reading a text word by word
gives its matching statistics: at each word, the longest stretch ending there that stands in
some wording.  Long stretches of one wording that follow each other are chained into a span,
whose score is the share of the wording that it covers; so a notice is still found when words
were changed, cut or inserted.  The names of licences are found exactly, in the same pass.

Related licences share most of their wording.  Where several notices fit the same words, only
the one that explains the most of them counts.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.decontamination import known_runs, word_numbers
from stockyard.llm.words import batch_word_hashes, text_slices, word_hashes

# Names of licences and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Words that name a licence.  A notice with any of them is found only if the text has one too.
NAMING = ("apache", "boost", "cc", "cc0", "commons", "eclipse", "gnu", "isc", "mit", "mozilla", "unlicense")

# Creative Commons licences: the terms after "Attribution", each with its spellings.
NON_COMMERCIAL = ("NonCommercial", "Non-Commercial")
SHARE_ALIKE = ("ShareAlike", "Share-Alike")
NO_DERIVATIVES = ("NoDerivatives", "NoDerivs", "No-Derivatives", "No-Derivative-Works")
CREATIVE_COMMONS = {
    "cc-by": (),
    "cc-by-sa": (SHARE_ALIKE,),
    "cc-by-nd": (NO_DERIVATIVES,),
    "cc-by-nc": (NON_COMMERCIAL,),
    "cc-by-nc-sa": (NON_COMMERCIAL, SHARE_ALIKE),
    "cc-by-nc-nd": (NON_COMMERCIAL, NO_DERIVATIVES),
}
GNU_LICENSES = [("gpl", "General"), ("lgpl", "Lesser General"), ("lgpl", "Library General"), ("agpl", "Affero General")]

# Common licence notices: (label, wording).
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    *((label, f"This work is licensed under the GNU {name} Public License, version 3") for label, name in GNU_LICENSES),
    *(
        (
            label,
            "This program is free software: you can redistribute it and/or modify it under the terms of"
            f" the GNU {name} Public License as published by the Free Software Foundation",
        )
        for label, name in GNU_LICENSES
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "apache",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual,"
        " worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    (
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
        " and accompanying documentation covered by this license",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *(
        (label, f"This work is licensed under a Creative Commons {'-'.join(['Attribution', *names])} {version} License")
        for label, terms in CREATIVE_COMMONS.items()
        for names in product(*terms)
        for version in ("4.0 International", "3.0 Unported")
    ),
    *((label, f"Licensed under {label} 4.0") for label in CREATIVE_COMMONS),
    ("cc", "This work is licensed under a Creative Commons License"),  # does not say which one
    ("cc0", "This work is licensed under a Creative Commons Zero v1.0 Universal License"),
    ("cc0", "This work is licensed under a Creative Commons CC0 1.0 Universal License"),
    ("cc0", "This work is marked with CC0 1.0 Universal"),
    (
        "cc0",
        "To the extent possible under law, the author has waived all copyright and related or"
        " neighboring rights to this work",
    ),
]

FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("names", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
        (
            "spans",
            pa.list_(
                pa.struct(
                    [
                        ("label", pa.string()),
                        ("start", pa.int64()),
                        ("length", pa.int64()),
                        ("score", pa.float64()),
                    ]
                )
            ),
        ),
    ]
)


@dataclass
class State:
    length: int = 0
    link: int = -1
    step: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # wording -> where this stretch first ends in it


def suffix_automaton(wordings: list[list[int]]) -> list[State]:
    """The automaton of all stretches of all wordings, with where each stretch ends."""
    states = [State()]

    def split(source: int, word: int, target: int) -> int:
        """Part the stretches of ``target`` that continue ``source`` from its longer ones."""
        if states[target].length == states[source].length + 1:
            return target
        states.append(State(states[source].length + 1, states[target].link, dict(states[target].step)))
        states[target].link = len(states) - 1
        while source >= 0 and states[source].step.get(word) == target:
            states[source].step[word] = len(states) - 1
            source = states[source].link
        return states[target].link

    for number, wording in enumerate(wordings):
        last = 0
        for end, word in enumerate(wording, 1):
            if word in states[last].step:
                last = split(last, word, states[last].step[word])
            else:
                source, new = last, len(states)
                states.append(State(states[last].length + 1))
                while source >= 0 and word not in states[source].step:
                    states[source].step[word] = new
                    source = states[source].link
                states[new].link = 0 if source < 0 else split(source, word, states[source].step[word])
                last = new
            states[last].ends.setdefault(number, end)
    for state in sorted(states[1:], key=lambda s: -s.length):
        for number, end in state.ends.items():
            held = states[state.link].ends
            held[number] = min(end, held.get(number, end))
    return states


class LicenseScanner:
    """Finds licence names and notices in batches of texts."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], long_match: int, max_gap: int, min_score: float = 0.6):
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.names = len(phrases)
        texts = [word_hashes(text.encode()) for text in [*phrases, *(text for _, text in notices)]]
        self.vocabulary = np.unique(np.concatenate(texts))
        wordings = [(np.searchsorted(self.vocabulary, text) + 1).tolist() for text in texts]
        self.sizes = [len(wording) for wording in wordings]
        naming = set(word_hashes(" ".join(NAMING).encode()).tolist())
        self.naming = [{k for k, word in enumerate(text.tolist()) if word in naming} for text in texts]
        self.least = [min(long_match, size) for size in self.sizes]
        self.max_gap, self.min_score = max_gap, min_score
        self.states = suffix_automaton(wordings)
        # Names whose whole wording ends a stretch of this state, through its shorter suffixes.
        self.named: list[list[int]] = [[] for _ in self.states]
        for at in sorted(range(1, len(self.states)), key=lambda s: self.states[s].length):
            link = self.states[at].link
            whole = [n for n, end in self.states[at].ends.items() if n < self.names and end == self.sizes[n]]
            own = [n for n in whole if self.states[link].length < self.sizes[n] <= self.states[at].length]
            self.named[at] = self.named[link] + own

    def read(self, words: list[int], start: int, names: list, matches: list) -> None:
        """Stream a run of known words; appends (label, start) of names and (end, state,
        length) of the stretches that cannot be continued."""
        states, at, length = self.states, 0, 0
        for place, word in enumerate([*words, 0], start):
            following = states[at].step.get(word)
            if following is None and length > 1:
                matches.append((place, at, length))
            while following is None and at:
                at = states[at].link
                length = states[at].length
                following = states[at].step.get(word)
            if following is None:
                continue
            at, length = following, length + 1
            for name in self.named[at]:
                if self.sizes[name] <= length:
                    names.append((self.labels[name], place + 1 - self.sizes[name]))

    def chain(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Spans of notices: stretches of one wording in its order, at most ``max_gap`` words apart,
        that hold a word which names the licence if the wording has any.

        Of those that reach ``min_score``, a span is left out if most of the words that it
        explains are explained by one that explains more, or as many with less wording left over.
        """
        chains, current = [], {}
        for end, state, length in matches:
            for number, wording_end in self.states[state].ends.items():
                if number < self.names or length < self.least[number]:
                    continue
                chain = current.get(number)
                follows = chain and 0 <= end - length - chain["end"] <= self.max_gap
                if not follows or wording_end - length < chain["wording_end"]:
                    chain = current[number] = {"number": number, "start": end - length, "words": set(), "read": set()}
                    chains.append(chain)
                chain |= {"end": end, "wording_end": wording_end}
                chain["words"].update(range(end - length, end))
                chain["read"].update(range(wording_end - length, wording_end))
        chains = [c for c in chains if not self.naming[c["number"]] or self.naming[c["number"]] & c["read"]]
        for chain in chains:
            chain["score"] = len(chain["words"]) / self.sizes[chain["number"]]
        spans, explained = [], defaultdict(list)  # word -> the likely spans that explain it
        for chain in sorted(chains, key=lambda c: (-len(c["words"]), -c["score"])):
            if chain["score"] >= self.min_score:
                shared = Counter(span for word in chain["words"] for span in explained[word])
                if 2 * max(shared.values(), default=0) > len(chain["words"]):
                    continue
                for word in chain["words"]:
                    explained[word].append(len(spans))
            spans.append(chain)
        return [
            {
                "label": self.labels[c["number"]],
                "start": c["start"],
                "length": c["end"] - c["start"],
                "score": c["score"],
            }
            for c in sorted(spans, key=lambda c: c["start"])
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        hashes, bounds = batch_word_hashes(texts)
        words, places = known_runs(word_numbers(hashes, self.vocabulary), bounds, min(self.least))
        names, matches = defaultdict(list), defaultdict(list)
        ends = np.flatnonzero(words == 0)
        starts = np.append(0, ends[:-1] + 1)[: len(ends)]
        owners = np.searchsorted(bounds, places[starts], "right") - 1
        inside = places[starts] - bounds[owners]
        words = words.tolist()
        for start, end, owner, at in zip(starts.tolist(), ends.tolist(), owners.tolist(), inside.tolist(), strict=True):
            self.read(words[start:end], at, names[owner], matches[owner])
        return pa.array(
            [
                {
                    "n_words": int(bounds[k + 1] - bounds[k]),
                    "names": [{"label": label, "start": at} for label, at in names.get(k, ())],
                    "spans": self.chain(matches.get(k, ())),
                }
                for k in range(len(texts))
            ],
            FOUND,
        )


def find_licenses(
    text: Column,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    long_match: int = 4,
    max_gap: int = 8,
    min_score: float = 0.6,
) -> Column:
    """Licence names and notices in whole texts.

    The result has n_words, names (label and first word of each place where a phrase stands
    word for word) and spans (label, start, length and score of each chained notice).  Of the
    notices with at least ``min_score`` that fit the same words, only the best is given.  Words
    count from 0.  A null or empty text has no words and nothing found.
    """
    scanner = LicenseScanner(phrases, notices, long_match, max_gap, min_score)

    @F.arrow_udf(
        "struct<n_words:long,names:array<struct<label:string,start:long>>,"
        "spans:array<struct<label:string,start:long,length:long,score:double>>>"
    )
    def found(texts: pa.Array) -> pa.Array:
        parts = [scanner.scan(texts.slice(*part)) for part in text_slices(texts)]
        return pa.concat_arrays([pa.array([], FOUND), *parts])

    return found(text)


def license_report(documents: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Licences of every document: one row per input row.

    n_words; n_base (places of licence names), first_word and last_word (where the first and
    the last of them start, null without any); base_labels (labels of the names); labels
    (also those of notices with at least ``min_score`` of their wording); score (1 with a
    name, else the largest share of a notice that is covered, 0 without any).  Label lists
    are distinct, sorted and comma-joined, empty for texts without licences.
    """
    starts, names, spans = F.col("found.names.start"), F.col("found.names.label"), F.col("found.spans")
    likely = F.transform(F.filter(spans, lambda s: s["score"] >= min_score), lambda s: s["label"])
    best = F.coalesce(F.array_max(F.transform(spans, lambda s: s["score"])), F.lit(0.0))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return documents.select("doc_id", find_licenses(F.col("text"), min_score=min_score).alias("found")).select(
        "doc_id",
        "found.n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(names).alias("base_labels"),
        joined(F.concat(names, likely)).alias("labels"),
        F.when(F.size(names) > 0, 1.0).otherwise(F.least(best, F.lit(1.0))).alias("score"),
    )
