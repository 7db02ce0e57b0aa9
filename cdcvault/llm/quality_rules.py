"""Text quality: word statistics and a decision list learned from labelled documents.

The list is learned by sequential covering.  A rule is a conjunction of thresholds on statistics;
it grows by the condition that best separates the labelled documents it still covers, and is then
pruned on documents kept aside.  Covered documents leave, and the next rule is learned on the rest.
The result is an ordered Spark expression that can be read and edited.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcvault.session import checkpoint_root

WINDOW = 5
STEPS = 32
"""Thresholds tried for each statistic: quantiles of the labelled documents."""
LONGEST = 3
PRECISION = 0.9
"""Share of the documents aside that a rule covers and that must be of low quality."""
FEWEST = 4

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Computes ``value`` once for all its places in an expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numbers(first: int, last: Column) -> Column:
    """first..last, or nothing if last is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five found twice or more in the text, first find included."""

    def windows(hashes: Column) -> Column:
        return F.transform(_numbers(0, F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return _let(ordered, lambda s: _let(F.sort_array(_twice(s)), _spread))

    def _twice(s: Column) -> Column:
        def key(i: Column) -> Column:
            return F.get(s, i)["key"]

        found = F.filter(
            _numbers(0, F.size(s) - 1),
            lambda i: F.coalesce(key(i) == key(i + 1), F.lit(False)) | F.coalesce(F.when(i > 0, key(i) == key(F.greatest(i - 1, F.lit(0)))), F.lit(False)),
        )
        return F.transform(found, lambda i: F.get(s, i)["at"])

    def _spread(places: Column) -> Column:
        def reach(i: Column) -> Column:
            return F.least(F.coalesce(F.get(places, i + 1) - F.get(places, i), F.lit(WINDOW)), F.lit(WINDOW))

        return F.aggregate(_numbers(0, F.size(places) - 1), F.lit(0), lambda n, i: n + reach(i))

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(covered(keys))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(windows(hashes), count)).cast("long")


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and counts for each document; a null text has none of anything.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines``
    (lines with a word), ``n_dup_lines`` (of these, equal to an earlier one), ``n_repeat_words`` (see
    `repeated_words`), ``n_capitals`` (A-Z) and ``n_marks`` (of ``.,;:!?``).
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    rows = docs.select(F.col(id_column), text.alias("text"))
    return rows.select(
        id_column,
        _let(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        (F.length("text") - count(_SPACE)).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        count("[A-Z]").alias("n_capitals"),
        count("[.,;:!?]").alias("n_marks"),
    ).select(
        id_column, F.col("words.n").alias("n_words"), "word_chars", "n_symbols", F.col("lines.n").alias("n_lines"),
        F.col("lines.dup").alias("n_dup_lines"), F.col("words.repeated").alias("n_repeat_words"), "n_capitals", "n_marks",
    )


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


FEATURES: dict[str, Callable[[], Column]] = {
    "words": lambda: F.col("n_words").cast("double"),
    "characters per word": lambda: _ratio("word_chars", "n_words"),
    "symbols per word": lambda: _ratio("n_symbols", "n_words"),
    "repeated lines": lambda: _ratio("n_dup_lines", "n_lines"),
    "repeated words": lambda: _ratio("n_repeat_words", "n_words"),
    "capitals per character": lambda: _ratio("n_capitals", "word_chars"),
    "marks per word": lambda: _ratio("n_marks", "n_words"),
}
"""Statistics that rules may use, computed from `text_statistics`."""


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = FEATURES[self.feature]()
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def low_quality(rules: list[Rule]) -> Column:
    """The list as one expression: the first rule that covers a document rejects it."""
    if not rules:
        return F.lit(False)
    verdict = F.when(covers(rules[0]), True)
    for rule in rules[1:]:
        verdict = verdict.when(covers(rule), True)
    return verdict.otherwise(False)


def learn_rules(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> list[Rule]:
    """Rules for documents of low quality (label 0), from all labelled documents.

    Only sums per statistic and quantile reach the driver.  Without labels of both kinds the list
    is empty.  Labels that are null, or neither 0 nor 1, are ignored.
    """
    checkpoint_root(statistics.sparkSession)
    marked = labels.where(F.col(label_column).isin(0, 1)).select(id_column, (F.col(label_column) == 0).cast("long").alias("bad"))
    rows = statistics.join(marked, id_column).withColumn("aside", F.xxhash64(F.lit("aside"), F.col(id_column)) % 3 == 0).checkpoint()
    shares = [i / STEPS for i in range(STEPS)]
    cuts = rows.agg(*[F.percentile_approx(f(), shares, 10_000) for f in FEATURES.values()]).first()
    steps = {name: sorted(set(found or [])) for name, found in zip(FEATURES, cuts)}
    rules: list[Rule] = []
    while rule := _grow(rows.where(~low_quality(rules) & ~F.col("aside")), steps):
        rule = _prune(rows.where(~low_quality(rules) & F.col("aside")), rule)
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, steps: dict[str, list[float]]) -> Rule:
    rule: Rule = ()
    while len(rule) < LONGEST:
        best = _best_condition(rows.where(covers(rule)), steps)
        if best is None:
            break
        condition, pure = best
        rule += (condition,)
        if pure:
            break
    return rule


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below the statistic."""
    value = FEATURES[feature]()
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _best_condition(rows: DataFrame, steps: dict[str, list[float]]) -> tuple[Condition, bool] | None:
    """The condition of largest information gain, and whether only low quality is left under it."""
    bins = [F.struct(F.lit(name).alias("feature"), _bin(name, cuts).alias("bin")) for name, cuts in steps.items() if cuts]
    if not bins:
        return None
    sums = rows.select("bad", F.explode(F.array(*bins)).alias("at")).groupBy("at.feature", "at.bin").agg(F.sum("bad"), F.count(F.lit(1)))
    table: dict[str, dict[int, tuple[int, int]]] = {}
    for feature, at, bad, n in sums.collect():  # at most STEPS + 1 rows for each statistic
        table.setdefault(feature, {})[at] = bad, n
    best, gain, pure = None, 1e-9, False
    for feature, found in table.items():
        all_bad, all_n = (sum(x[i] for x in found.values()) for i in (0, 1))
        bad = n = 0
        for at, threshold in enumerate(steps[feature]):
            bad, n = bad + found.get(at, (0, 0))[0], n + found.get(at, (0, 0))[1]
            for above, b, m in ((False, bad, n), (True, all_bad - bad, all_n - n)):
                if b >= FEWEST and m < all_n:
                    value = b * (math.log2(b / m) - math.log2(all_bad / all_n))
                    if value > gain:
                        best, gain, pure = Condition(feature, above, threshold), value, b == m
    return (best, pure) if best else None


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The shortest beginning of the rule that is as precise aside as any, or nothing if none will do."""
    starts = [rule[: i + 1] for i in range(len(rule))]
    sums = rows.agg(*[F.struct(F.coalesce(F.sum(F.when(covers(s), F.col("bad"))), F.lit(0)), F.count(F.when(covers(s), 1))) for s in starts]).first()
    precise = [(bad / n if n else 0.0, -len(s), s) for (bad, n), s in zip(sums, starts)]
    share, _, best = max(precise, key=lambda x: x[:2])
    return best if share >= PRECISION else ()
