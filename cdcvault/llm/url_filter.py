"""URL filtering by rules and, where no rule fits, by a ratio of two character language models.

The rules' own decisions are the training data: one model learns how accepted URLs are written, the
other how rejected ones are.  Both are Markov models of variable order.  A character's probability
after its last three characters is smoothed with that after the last two, one and none, so a context
counts for as much as it has been seen.  A URL's score is the mean log-likelihood difference of its
characters; the limit is set on labelled URLs that taught neither model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcvault.session import checkpoint_root

ORDER = 4
"""Characters in an n-gram: three of context and the one that follows."""
SMOOTHING = 2.0
CHARACTERS = 128
STEPS = 400

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, bool]]) -> Column:
    """The longest rule that fits: ``host/path`` fits its host and all subdomains, and longer paths."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(url: Column) -> Column:
    """Each character with the ones before it; the start counts as blanks."""
    letters = F.split(F.concat(F.lit(" " * (ORDER - 1)), F.regexp_replace(url, r"^[A-Za-z]+://", "")), "")
    cuts = F.sequence(F.lit(0), F.size(letters) - ORDER)
    enough = F.when(F.size(letters) >= ORDER, cuts).otherwise(F.array().cast("array<int>"))
    return F.transform(F.array(letters), lambda x: F.transform(enough, lambda i: F.concat(*[F.get(x, i + k) for k in range(ORDER)])))[0]


def _model(urls: DataFrame) -> DataFrame:
    """``gram, gain``: by how much a character speaks for an accepted URL."""
    seen = urls.select(F.explode(_grams(F.col("url"))).alias("gram"), "accepted")
    classes = {"a": F.col("accepted"), "r": ~F.col("accepted")}
    grams = seen.groupBy("gram").agg(*[F.count(F.when(c, 1)).alias(k) for k, c in classes.items()]).checkpoint()
    chances = grams.select("gram", *[F.lit(1 / CHARACTERS).alias(f"p_{k}") for k in classes])
    for length in range(1, ORDER + 1):
        ending = grams.groupBy(F.right("gram", F.lit(length)).alias("end")).agg(*[F.sum(k).alias(f"n_{k}") for k in classes])
        context = ending.groupBy(F.expr(f"left(end, {length - 1})").alias("context")).agg(*[F.sum(f"n_{k}").alias(f"m_{k}") for k in classes])
        smoothed = [
            ((F.col(f"n_{k}") + SMOOTHING * F.col(f"p_{k}")) / (F.col(f"m_{k}") + SMOOTHING)).alias(f"p_{k}") for k in classes
        ]
        counts = ending.withColumn("context", F.expr(f"left(end, {length - 1})")).join(context, "context")
        chances = chances.withColumn("end", F.right("gram", F.lit(length))).join(counts, "end").select("gram", *smoothed)
    return chances.select("gram", (F.log("p_a") - F.log("p_r")).alias("gain")).checkpoint()


def _limit(scored: DataFrame) -> float | None:
    """The score that parts accepted from rejected URLs with the fewest errors, both kinds weighing the same."""
    step = F.floor(F.col("score") * 100).cast("long")
    step = F.greatest(F.least(step, F.lit(STEPS)), F.lit(-STEPS))
    rows = scored.where(F.col("accepted").isNotNull() & F.col("score").isNotNull()).groupBy(step.alias("step"), "accepted").count().collect()
    found = {(r["step"], r["accepted"]): r["count"] for r in rows}  # at most two for each step
    totals = {kind: sum(n for (_, k), n in found.items() if k == kind) for kind in (True, False)}
    if not all(totals.values()):
        return None
    steps, errors, wrong = range(-STEPS, STEPS + 1), [], 1.0
    for at in steps:
        errors.append(wrong)
        wrong += found.get((at, True), 0) / totals[True] - found.get((at, False), 0) / totals[False]
    best = [at for at, wrong in zip(steps, errors) if wrong <= min(errors) + 1e-12]
    return (best[0] + best[-1]) / 200  # the middle of the gap between the two kinds


def filter_urls(
    pages: DataFrame, rules: Sequence[tuple[str, bool]], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """One row per page: ``id_column, url, host, path, rule, accepted, score``.

    ``rules`` are pairs of ``host/path`` and whether it is accepted.  Equal URLs are scored once.
    A null or empty URL gives nothing to object to and is accepted, and so is every URL without a
    rule if the rules leave either model without examples.
    """
    checkpoint_root(pages.sparkSession)
    url = F.col(url_column).cast("string")
    judged = pages.select(F.col(id_column), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("boolean")
    for rule, accepted in rules:
        by_rule = F.when(F.col("rule") == rule, accepted).otherwise(by_rule)
    judged = judged.withColumn("by_rule", by_rule)

    urls = judged.where("url is not null").groupBy("url").agg(F.first("by_rule").alias("accepted")).checkpoint()
    aside = F.xxhash64("url") % 4 == 0
    model = _model(urls.withColumn("accepted", F.when(~aside, F.col("accepted"))))
    grams = urls.select("url", F.explode(_grams(F.col("url"))).alias("gram"))
    scores = grams.join(model, "gram").groupBy("url").agg(F.avg("gain").alias("score")).checkpoint()
    limit = _limit(urls.where(aside).join(scores, "url"))
    by_model = F.coalesce(F.col("score") >= limit, F.lit(True)) if limit is not None else F.lit(True)
    return judged.join(scores, "url", "left").select(
        id_column, "url", "host", "path", "rule", F.coalesce("by_rule", by_model).alias("accepted"), "score"
    )
