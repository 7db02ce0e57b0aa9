"""Personal data in documents, by weak supervision.

Patterns propose spans.  Several labelers vote on each: its exact format, lists of known values
(domains, card issuers, country codes), the words in front of it, and whether it stands alone.  No
labeler is trusted beforehand: expectation-maximisation estimates how often each is right from how
they agree, and a logistic classifier learns the resulting probabilities.  The classifier is a Spark
expression; only sums per combination of votes reach the driver.

Spans of exact format are always reported.  Looser ones are added if the classifier accepts them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcvault.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone", "written_email", "national_phone", "social_security")
"""Kinds in the order in which spans of equal begin are listed; the first four have an exact format."""
EXACT = KINDS[:4]

# Repeats are possessive, so that a long text is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "written_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "national_phone": r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9.-])",
    "social_security": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
NEEDS = {"email": "@", "phone": "+", "written_email": "at"}
"""Characters without which a text needn't be searched; the others need a digit."""

KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|co|us|uk|de|fr|es|it|nl|eu|ch|at|be|pl|br|mx|ca|au|in|jp|cn)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|2[4-9][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4-7]|30|6011|64|65|62)",
    "phone": r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "written_email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
    "national_phone": r"^\(?[2-9]",
    "social_security": r"^(?!000|666|9)",
}
"""Values that lists of domains, networks, issuers and numbering plans know."""

CONTEXT = {
    "email": r"(?i)mail|contact|write|reach|@",
    "ip": r"(?i)\bip\b|address|host|server|login|client",
    "card": r"(?i)card|visa|master|amex|credit|debit|payment",
    "phone": r"(?i)phone|tel|call|mobile|fax|cell|contact",
    "written_email": r"(?i)mail|contact|write|reach",
    "national_phone": r"(?i)phone|tel|call|mobile|fax|cell|contact",
    "social_security": r"(?i)ssn|social|security",
}
CONTEXT_CHARS = 40
BLOCK = 256
"""Matches of a text that are placed together."""
VOTES = ("format", "known", "context", "alone")
ROUNDS = 50


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    places = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), lambda i: F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int") * (i % 2 + 1))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def exact_format(kind: str, value: Column) -> Column:
    """What a span must satisfy beyond its pattern."""
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & luhn(_digits(value))
    return F.length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches with ``begin`` and ``end`` (exclusive) in characters: gaps and matches take turns.

    Growing an array copies it, so matches are placed block by block: first the blocks' begins are
    summed up, then the matches inside each.  Texts with very many matches thus take linear time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def length(x: Column) -> Column:
        return F.length(x["gap"]) + F.length(x["value"])

    def add(state: Column, x: Column) -> Column:
        begin, end = state.at + F.length(x["gap"]), state.at + length(x)
        span = F.struct(begin.alias("begin"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        end = F.aggregate(block, state.at, lambda at, x: at + length(x))
        placed = F.struct(state.at.alias("at"), block.alias("turns"))
        return F.struct(end.alias("at"), F.concat(state.blocks, F.array(placed)).alias("blocks"))

    def spans(block: Column) -> Column:
        none = F.array().cast("array<struct<begin:int,end:int,value:string>>")
        start = F.struct(block["at"].alias("at"), none.alias("spans"))
        return F.aggregate(block["turns"], start, add, lambda state: state.spans)

    def placed(turns: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(turns), F.lit(1)), F.lit(BLOCK))
        none = F.array().cast("array<struct<at:int,turns:array<struct<gap:string,value:string>>>>")
        start = F.struct(F.lit(0).alias("at"), none.alias("blocks"))
        blocks = F.aggregate(F.transform(firsts, lambda i: F.slice(turns, i, BLOCK)), start, add_block, lambda state: state.blocks)
        return F.flatten(F.transform(blocks, spans))

    turns = F.filter(both, lambda x: x["value"].isNotNull())
    return F.get(F.transform(F.array(turns), placed), F.lit(0))


def _candidates(text: Column, kind: str) -> Column:
    """Spans of a kind with their votes; those of the first four kinds only in exact format."""

    def voted(span: Column) -> Column:
        value, begin = span["value"], span["begin"]
        before = F.substring(text, F.greatest(begin - CONTEXT_CHARS + 1, F.lit(1)), F.least(begin, F.lit(CONTEXT_CHARS)))
        around = F.concat(F.substring(text, F.greatest(begin, F.lit(1)), F.least(begin, F.lit(1))), F.lit(" "), F.substring(text, span["end"] + 1, F.lit(1)))
        votes = F.lit(kind in EXACT), value.rlike(KNOWN[kind]), before.rlike(CONTEXT[kind]), ~around.rlike("[A-Za-z0-9]")
        return F.struct(
            begin.alias("begin"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), span["end"].alias("end"),
            F.array(*[v.cast("int") for v in votes]).alias("votes"),
        )

    found = F.transform(F.filter(matches(text, PATTERNS[kind]), lambda s: exact_format(kind, s["value"])), voted)
    needed = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]")
    none = F.array().cast("array<struct<begin:int,rank:int,kind:string,end:int,votes:array<int>>>")
    return F.when(needed, found).otherwise(none)


def estimate_votes(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that a span is real, for each combination of votes, from how often each occurs."""
    belief = {votes: (1 + sum(votes)) / (2 + len(votes)) for votes in patterns}
    for _ in range(ROUNDS):
        total = sum(patterns.values())
        real = sum(n * belief[v] for v, n in patterns.items())
        share = min(max((real + 1) / (total + 2), 0.05), 0.95)
        rates = [
            [(sum(n * (belief[v] if y else 1 - belief[v]) for v, n in patterns.items() if v[i]) + (2 if y else 1)) / ((real if y else total - real) + 3) for y in (0, 1)]
            for i in range(len(VOTES))
        ]
        for votes in patterns:
            odds = math.log(share / (1 - share))
            for vote, (false, true) in zip(votes, rates):
                odds += math.log(true / false) if vote else math.log((1 - true) / (1 - false))
            belief[votes] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return belief


def train_classifier(patterns: dict[tuple[int, ...], int], belief: dict[tuple[int, ...], float]) -> list[float]:
    """Weights of a logistic classifier on the votes (the last one is the constant)."""
    weights, total = [0.0] * (len(VOTES) + 1), sum(patterns.values())
    for _ in range(500 if total else 0):
        slope = [0.01 * w for w in weights]
        for votes, n in patterns.items():
            x = (*votes, 1)
            guess = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            for i, v in enumerate(x):
                slope[i] += n / total * (guess - belief[votes]) * v
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def _score(weights: list[float]) -> Callable[[Column], Column]:
    def score(votes: Column) -> Column:
        total = F.lit(weights[-1])
        for i, weight in enumerate(weights[:-1]):
            total = total + F.get(votes, F.lit(i)) * weight
        return 1 / (1 + F.exp(-total))

    return score


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column`` and ``spans``, an array of ``begin, rank, kind, end, score``.

    Positions count characters, ``end`` being exclusive; spans are sorted by begin, then kind.  A
    looser span that overlaps one of exact format is left out.  A null or empty text has no spans.
    Rows are judged one by one, so repeated ids stay repeated.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    found = rows.select(id_column, F.concat(*[_candidates(F.col("text"), kind) for kind in KINDS]).alias("spans")).checkpoint()
    sums = found.select(F.explode("spans").alias("s")).groupBy("s.votes").count().collect()  # at most 16
    patterns = {tuple(r["votes"]): r["count"] for r in sums}
    score = _score(train_classifier(patterns, estimate_votes(patterns)))
    exact = F.filter("spans", lambda s: s["rank"] < len(EXACT))

    def added(s: Column) -> Column:
        clear = ~F.exists("exact", lambda x: (x["begin"] < s["end"]) & (s["begin"] < x["end"]))
        return (s["rank"] < len(EXACT)) | (clear & (score(s["votes"]) > 0.5))

    kept = F.sort_array(F.filter("spans", added))
    fields = ("begin", "rank", "kind", "end")
    return found.withColumn("exact", exact).select(
        id_column, F.transform(kept, lambda s: F.struct(*[s[f].alias(f) for f in fields], score(s["votes"]).alias("score"))).alias("spans")
    )
