"""Quality filter with learned rules: an ordered list of threshold conditions.

Statistics of every text are one pass of column expressions. Rules for
rejecting a text are learned from labelled texts by sequential covering: a
rule grows one threshold at a time on two thirds of them, is pruned on the
rest, and the texts it covers are set aside before the next rule. The learner
sees only counts by feature and bin, so it uses every labelled text however
many there are. The finished list is one Spark conditional expression.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.llm.shared import read_table, words_of, written

#: Fixed minimum: texts of fewer words, or with a larger share of repeated words, are always rejected.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: Words of a run that counts as repeated when the text holds it twice.
RUN_WORDS = 5

#: What the learned rules look at, from the columns of ``text_statistics``.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(word_chars, 1)",
    "stop_marks_per_word": "n_stops / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}
BINS = 32
#: A rule is kept if it is right for this share of the texts it covers, and covers this many.
LEAST_PRECISION, LEAST_COVERED = 0.95, 5
MOST_RULES, MOST_CONDITIONS = 12, 4


class Condition(NamedTuple):
    """``feature`` lies above ``threshold``, or at or below it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside runs of ``RUN_WORDS`` words that occur twice or more."""
    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        repeated = _bind(ordered, lambda rows: F.filter(rows, lambda row, k: F.coalesce(
            (row["run"] == F.get(rows, k - 1)["run"]) | (row["run"] == F.get(rows, k + 1)["run"]),
            row["run"] == F.get(rows, k - 1)["run"], row["run"] == F.get(rows, k + 1)["run"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda row: row["i"]))
        return _bind(starts, lambda at: F.aggregate(
            F.transform(at, lambda start, k: F.least(F.lit(RUN_WORDS), F.coalesce(
                F.get(at, k + 1) - start, F.lit(RUN_WORDS)))), F.lit(0), lambda total, n: total + n))

    runs = F.slice(F.transform(hashes, lambda word, i: F.xxhash64(
        word, *[F.get(hashes, i + k) for k in range(1, RUN_WORDS)])), 1, F.size(hashes) - RUN_WORDS + 1)
    return F.when(F.size(hashes) <= RUN_WORDS, 0).otherwise(_bind(runs, lambda own: F.when(
        F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(covered(own))))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the counts that rules are made of, one row per input row; null counts as empty."""
    def found(characters: str) -> Column:
        return F.char_length("text") - F.char_length(F.translate("text", characters, ""))

    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", " " * 4)) != "")
    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id", F.char_length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        found("#*$%&|<>").cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("n_upper"),
        found(".!?").alias("n_stops"), found("0123456789").alias("n_digits"),
        _bind(lines, lambda own: F.struct(
            F.size(own).alias("n"), (F.size(own) - F.size(F.array_distinct(own))).alias("again"))).alias("lines"),
        F.transform(words_of(F.col("text")), lambda word: F.xxhash64(word)).alias("words"))
    return counted.select(
        F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("lines.again").cast("long").alias("n_dup_lines"), _repeated_words(F.col("words")).cast("long").alias(
            "n_repeat_words"), F.col("lines.n").alias("n_lines"), "n_upper", "n_stops", "n_digits")


def fails_minimum() -> Column:
    """The fixed minimum that no learned rule can override."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def learn_rules(labelled: DataFrame, good_col: str = "quality") -> list[list[Condition]]:
    """Rules that reject bad texts, in order; each is a conjunction of thresholds.

    ``labelled`` has the columns of ``text_statistics`` and a label, 1 for
    good and 0 for bad. Rows without a label are left out. Without texts of
    both kinds there are no rules.
    """
    names = list(FEATURES)
    rows = labelled.filter(F.col(good_col).isin(0, 1)).select(
        (F.col(good_col) == 0).alias("bad"), (F.xxhash64(*labelled.columns) % 3 == 0).alias("held"),
        *[F.expr(FEATURES[name]).cast("double").alias(name) for name in names])
    steps = [i / BINS for i in range(1, BINS)]
    cuts = rows.groupBy("bad").agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).collect()
    if len(cuts) < 2:
        return []
    values = {name: sorted({value for row in cuts for value in row[name]}) for name in names}
    edges = {name: [(a + b) / 2 for a, b in zip(own, own[1:])] for name, own in values.items()}

    def bin_of(name: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, edges[name])).cast("array<double>"), lambda cut: cut < F.col(name))).alias(name)

    rows = written(rows.select("bad", "held", *map(bin_of, names)).groupBy("bad", "held", *names).agg(F.count("*").alias("n")), "labelled-bins")

    def inside(conditions: list[tuple[str, bool, int]]) -> Column:
        return reduce(Column.__and__, [F.col(f) > b if above else F.col(f) <= b for f, above, b in conditions], F.lit(True))

    rules: list[list[tuple[str, bool, int]]] = []
    while len(rules) < MOST_RULES:
        left = reduce(DataFrame.filter, [~inside(rule) for rule in rules], rows)
        rule: list[tuple[str, bool, int]] = []
        while len(rule) < MOST_CONDITIONS:
            counts = (left.filter(~F.col("held") & inside(rule)).select("bad", "n", F.posexplode(F.array(*names)))
                      .groupBy("pos", "col").agg(F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"),
                                                 F.sum("n").alias("n")).orderBy("pos", "col").collect())
            best = _best_condition(names, [(r.pos, r.col, r.bad, r.n) for r in counts])
            if not best:
                break
            rule.append(best)
        checked = left.filter("held").agg(*[
            F.coalesce(F.sum(F.when(inside(rule[:k]) & F.col("bad").isin(kinds), F.col("n"))), F.lit(0)).alias(f"c{k}{len(kinds)}")
            for k in range(1, len(rule) + 1) for kinds in ([True], [True, False])]).first() if rule else None
        scores = [((checked[f"c{k}1"] - (checked[f"c{k}2"] - checked[f"c{k}1"])) / max(1, checked[f"c{k}2"]), -k)
                  for k in range(1, len(rule) + 1)]
        if not scores:
            break
        size = -max(scores)[1]
        if checked[f"c{size}2"] < LEAST_COVERED or checked[f"c{size}1"] < LEAST_PRECISION * checked[f"c{size}2"]:
            break
        rules.append(rule[:size])
    return [[Condition(f, above, edges[f][b]) for f, above, b in rule] for rule in rules]


def _best_condition(names: list[str], counts: list[tuple[int, int, int, int]]) -> tuple[str, bool, int] | None:
    """The threshold with the largest gain of information about bad texts, if any gains."""
    best, found = 1e-9, None
    for pos, name in enumerate(names):
        own = [(bin_, bad, n) for p, bin_, bad, n in counts if p == pos]
        all_bad, all_n = sum(x[1] for x in own), sum(x[2] for x in own)
        if not all_bad or all_bad == all_n:
            return None
        bad = n = 0
        for bin_, bad_here, n_here in own[:-1]:
            bad, n = bad + bad_here, n + n_here
            for above, b, m in ((False, bad, n), (True, all_bad - bad, all_n - n)):
                gain = b * (log2(b / m) - log2(all_bad / all_n)) if b else 0
                if gain > best:
                    best, found = gain, (name, above, bin_)
    return found


def accepted(rules: list[list[Condition]]) -> Column:
    """The rules as one conditional expression over ``text_statistics``: false at the first rule that fits."""
    verdict = F.when(fails_minimum(), False)
    for rule in rules:
        verdict = verdict.when(reduce(Column.__and__, [condition.column() for condition in rule]), False)
    return verdict.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  good_col: str = "quality") -> DataFrame:
    """Statistics of every text, ``base_failed`` for the fixed minimum, and ``kept``.

    Rules are learned from the texts that ``labels`` covers. One row per input
    row, rows with a null or repeated id included. An empty or null text fails
    the minimum. Other columns are ignored.
    """
    rows = written(text_statistics(docs, id_col, text_col), "text-statistics")
    rules = _rules_from(rows, labels, id_col, good_col)
    return rows.withColumns({"base_failed": fails_minimum(), "kept": accepted(rules)})


def _rules_from(rows: DataFrame, labels: DataFrame, id_col: str, good_col: str) -> list[list[Condition]]:
    known = labels.select(F.col(id_col), F.col(good_col).alias("label")).dropDuplicates([id_col])
    return learn_rules(rows.filter(~fails_minimum()).join(known, id_col).drop(id_col), "label")


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     good_col: str = "quality") -> DataFrame:
    """The rows whose text ``judge_quality`` keeps, with all their columns.

    The texts are read twice, to learn and to judge, and never shuffled.
    """
    rows = written(text_statistics(docs, id_col, text_col), "text-statistics")
    rules = _rules_from(rows, labels, id_col, good_col)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    judged = text_statistics(whole, "row", "text")
    # Each row goes through an array of one, which keeps Spark from working out
    # the statistics again for every condition that names them.
    once = judged.select(F.inline(F.array(F.struct(*judged.columns))))
    return once.filter(accepted(rules)).select("row.*")


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict for every document, by rules learned from the labelled ones."""
    return judge_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
