"""Document quality filter: fixed checks, then a decision list learned from labels.

The list is learned by sequential covering.  A rule is a conjunction of thresholds on text
statistics; it grows by the threshold that best parts poor from good texts, is pruned on texts
it did not grow on, and then covers its texts, after which the next rule is sought.  The result
is an ordered conditional expression that Spark evaluates like any other column.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.words import unused_name
from stockyard.session import checkpointed

SPACE = r"[ \t-\r]"
SHORT_BITS = 16
# Thresholds tried for each measure: these quantiles of the poor and of the good texts.
QUANTILES = [0.0, 0.001, 0.01, *(k / 20 for k in range(1, 20)), 0.99, 0.999, 1.0]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words stand in a run of ``size`` words that the text holds twice or more.

    The runs are sorted by hash and place, so that equal ones are neighbours.  Up to 2^16 words,
    hash and place fit into one number, which sorts faster; 48 bits of the hash are left then.
    """
    at = lambda array, k: F.get(array, k)
    run_hash = lambda k: F.xxhash64(*(at(words, k + i) for i in range(size)))
    runs = lambda key: F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - size), key))

    def counted(keys: Column, run, place) -> Column:
        same = lambda key, k: F.coalesce(run(key) == run(at(keys, k)), F.lit(False))
        repeated = F.filter(keys, lambda key, k: same(key, k - 1) | same(key, k + 1))
        return let(
            F.sort_array(F.transform(repeated, place)),
            lambda places: F.aggregate(
                F.transform(places, lambda p, k: F.coalesce(F.least(p - at(places, k - 1), F.lit(size)), F.lit(size))),
                F.lit(0).cast("long"),
                lambda total, new: total + new,
            ),
        )

    short = let(
        runs(lambda k: F.shiftleft(run_hash(k), SHORT_BITS).bitwiseOR(k.cast("long"))),
        lambda keys: counted(
            keys, lambda key: F.shiftright(key, SHORT_BITS), lambda key: key.bitwiseAND(F.lit((1 << SHORT_BITS) - 1))
        ),
    )
    long = let(
        runs(lambda k: F.struct(run_hash(k).alias("run"), k.cast("long").alias("place"))),
        lambda keys: counted(keys, lambda key: key["run"], lambda key: key["place"]),
    )
    return (
        F.when(F.size(words) < size, F.lit(0).cast("long"))
        .when(F.size(words) <= 1 << SHORT_BITS, short)
        .otherwise(long)
    )


def text_statistics(text: Column) -> Column:
    """Counts over a whole text, as one struct; a null text has no words.

    n_words (runs without white space), word_chars (characters in words), n_symbols
    (characters of ``#*$%&|<>``), n_dup_lines (lines with a word that repeat an earlier one),
    n_repeat_words (words in three-word runs that occur twice or more) and n_upper
    (upper-case letters).
    """

    def counts(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        words = F.array_remove(F.split(text, f"{SPACE}+"), "")
        return let(
            words,
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
                repeated_window_words(words).alias("n_repeat_words"),
                F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
            ),
        )

    return let(F.coalesce(text, F.lit("")), counts)


def with_statistics(documents: DataFrame, *columns: str, name: str = "_statistics") -> DataFrame:
    """The given columns and the statistics under ``name``.  They come out of a generator, so that Spark
    computes them once for each text, whatever reads them afterwards."""
    statistics = F.explode(F.array(text_statistics(F.col("text"))))
    return documents.select(*columns, statistics.alias(name))


def base_failed(s: Column) -> Column:
    """Too short, or mostly repetition."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


# What rules may test, computed from the counts.
MEASURES = {
    "symbol_share": lambda s: s["n_symbols"] / F.greatest(s["word_chars"], F.lit(1)),
    "upper_share": lambda s: s["n_upper"] / F.greatest(s["word_chars"], F.lit(1)),
    "repeat_share": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
    "word_length": lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)),
    "dup_lines": lambda s: s["n_dup_lines"].cast("double"),
}


@dataclass(frozen=True)
class Test:
    measure: str
    at_least: bool
    threshold: float

    def holds(self, value: Column) -> Column:
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


def all_hold(tests: list[Test], value) -> Column:
    """Whether every test holds, ``value`` giving the column of a measure."""
    out = F.lit(True)
    for test in tests:
        out = out & test.holds(value(test.measure))
    return out


def best_test(rows: DataFrame, thresholds: dict[str, list[float]]) -> Test | None:
    """The test with the largest information gain for finding poor texts among ``rows``, from
    one histogram of poor and good texts per measure."""
    steps = F.array(
        *(
            F.struct(
                F.lit(name).alias("measure"),
                sum((F.col(name) >= t).cast("int") for t in cuts).alias("step"),
            )
            for name, cuts in thresholds.items()
            if cuts
        )
    )
    found = rows.select("poor", F.explode(steps).alias("at")).groupBy("at").agg(
        F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good")
    )
    histogram = {(row["at"]["measure"], row["at"]["step"]): (row["poor"], row["good"]) for row in found.collect()}
    best, best_gain = None, 1e-9
    for name, cuts in thresholds.items():
        counts = [histogram.get((name, step), (0, 0)) for step in range(len(cuts) + 1)]
        poor, good = (sum(c[i] for c in counts) for i in (0, 1))
        for step, threshold in enumerate(cuts, 1):
            below = [sum(c[i] for c in counts[:step]) for i in (0, 1)]
            for at_least in (True, False):
                p, g = (poor - below[0], good - below[1]) if at_least else below
                if p:
                    gain = p * (math.log2(p / (p + g)) - math.log2(poor / (poor + good)))
                    if gain > best_gain:
                        best, best_gain = Test(name, at_least, threshold), gain
    return best


def learn_rules(
    labelled: DataFrame, most_rules: int = 8, most_tests: int = 3, precision: float = 0.95, least_covered: int = 5
) -> list[list[Test]]:
    """An ordered list of rules for poor texts.  ``labelled`` has the ``MEASURES``, ``poor``
    (1 or 0) and ``pruning`` (whether a row is kept for pruning).  A rule must find at least
    ``least_covered`` pruning texts that no rule before it found, with ``precision``."""
    value = F.col
    cuts = labelled.groupBy("poor").agg(
        *(F.percentile_approx(name, QUANTILES, 10_000).alias(name) for name in MEASURES)
    ).collect()
    thresholds = {name: sorted({cut for row in cuts for cut in row[name] or ()}) for name in MEASURES}
    rules, left = [], labelled
    while len(rules) < most_rules:
        tests, rows = [], left.where("not pruning")
        while len(tests) < most_tests and (test := best_test(rows, thresholds)):
            tests.append(test)
            rows = rows.where(test.holds(value(test.measure)))
        shorter = [tests[:size] for size in range(1, len(tests) + 1)]
        if not shorter:
            break
        covered = left.where("pruning").agg(
            *(F.coalesce(F.sum(F.when(all_hold(rule, value), part)), F.lit(0)) for rule in shorter for part in (F.col("poor"), 1 - F.col("poor")))
        ).first()
        scored = [(covered[2 * k] - covered[2 * k + 1], -k) for k in range(len(shorter))]
        size = -max(scored)[1]
        poor, good = covered[2 * size], covered[2 * size + 1]
        if poor < least_covered or poor < precision * (poor + good):
            break
        rules.append(shorter[size])
        left = left.where(~all_hold(shorter[size], value))
    return rules


def labelled_measures(documents: DataFrame, labels: DataFrame, most_texts: int) -> DataFrame:
    """Measures of a bounded sample of labelled texts that pass the fixed checks."""
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((1 - F.min("quality")).alias("poor"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_texts)
    )
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    s = F.col("_statistics")
    return checkpointed(
        with_statistics(chosen, "doc_id", "poor")
        .where(~base_failed(s))
        .select(
            "poor",
            (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("pruning"),
            *(measure(s).alias(name) for name, measure in MEASURES.items()),
        )
    )


def rejecting_rule(rules: list[list[Test]], s: Column) -> Column:
    """The first rule that finds a text poor, as words, or null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = all_hold(rule, lambda name: MEASURES[name](s))
        found = F.when(holds, " and ".join(map(str, rule))).otherwise(found)
    return found


def judge_quality(documents: DataFrame, labels: DataFrame, most_texts: int = 12_000) -> DataFrame:
    """Statistics and verdict for each row of ``documents`` (doc_id, text), from rules learned
    on at most ``most_texts`` of the ``labels`` (doc_id, quality 1 or 0).

    Returns doc_id, the counts of ``text_statistics``, base_failed, kept and rule (what
    rejected a text that passed the fixed checks).  A null or empty text has no words and
    fails the fixed checks.  Without labels of poor texts, only the fixed checks apply.
    """
    rules = learn_rules(labelled_measures(documents, labels, most_texts))
    s = F.col("_statistics")
    return (
        with_statistics(documents, "doc_id")
        .select("doc_id", "_statistics.*", base_failed(s).alias("base_failed"), rejecting_rule(rules, s).alias("rule"))
        .withColumn("rule", F.when(~F.col("base_failed"), F.col("rule")))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def drop_poor(documents: DataFrame, labels: DataFrame, most_texts: int = 12_000) -> DataFrame:
    """The documents that pass the fixed checks and the learned rules, with all their columns.

    Null and empty texts don't pass; equal rows stay or go together, and an empty table stays
    empty.  Other columns may have any names.
    """
    rules = learn_rules(labelled_measures(documents, labels, most_texts))
    name = unused_name(documents, "statistics")
    s = F.col(name)
    return (
        with_statistics(documents, "*", name=name)
        .where(~base_failed(s) & rejecting_rule(rules, s).isNull())
        .drop(name)
    )
