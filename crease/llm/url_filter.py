"""Accepts or rejects URLs: by host and path rules, and where none fits, by two character
language models.

The URLs that rules decide are the training text: one model of accepted, one of rejected
ones.  Each predicts the next character from up to five before it, falling back smoothly to
shorter contexts.  A URL's score is the difference of its log-likelihoods per character.  The
threshold is set where the models, without the URL's own counts, err equally often on both
kinds of decided URLs.

The models are tables of exact counts that grow with the URLs.  Characters are predicted from
nothing first, then from one character before them, and so on: each longer n-gram takes the
prediction of the n-gram without its first character.  At most an alphabet of n-grams shares
such an ending, so no key of these joins is hot.  Every different URL counts once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from crease.sources.workspace import Workspace

ORDER = 6  # characters of the longest n-gram
_BACKOFF = 4.0  # weight of the shorter context's prediction, in observations
_UNSEEN = 1 / 100  # the chance of any character before anything is counted
_BINS = 2000  # of the score histogram that the threshold is read from
VERDICTS = ("allow", "block")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")),
            F.coalesce(path, F.lit("")))


def _model_text(url: Column, host: Column) -> Column:
    """What the models read: the whole URL, query string included, but for its scheme."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.concat(host, F.substr(url, at + 3 + F.length(host)))).otherwise(url),
                      F.lit(""))


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest fitting rule, or null.

    A rule (verdict, host, path) fits its host and all subdomains where the path starts
    with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@F.pandas_udf(ArrayType(StringType()))
def _ngrams(urls: pd.Series) -> pd.Series:
    """The n-gram of full length that ends at each character of a URL and at its end mark."""
    padded = ("\t" * (ORDER - 1) + urls.str.replace("[0-9]", "0", regex=True) + "\n")
    return padded.map(lambda u: [u[k:k + ORDER] for k in range(len(u) - ORDER + 1)])


def _predictions(grams: DataFrame) -> DataFrame:
    """Log-likelihood ratios of accepted to rejected for each (gram, allow, block) of counts.

    ``ratio`` is for URLs that neither model has counted; ``ratio_allow`` and ``ratio_block``
    are for those that one of them has, and leave the URL's own count out.
    """
    shorter = None
    for n in range(1, ORDER + 1):
        level = grams.groupBy(F.substr("gram", F.lit(ORDER - n + 1)).alias("gram")).agg(
            *[F.sum(k).alias(k) for k in VERDICTS])
        context = Window.partitionBy(F.substr("gram", F.lit(1), F.lit(n - 1)))
        level = level.withColumns({f"{k}_all": F.sum(k).over(context) for k in VERDICTS})
        if shorter is not None:
            level = level.withColumn("ending", F.substr("gram", F.lit(2))).join(shorter, "ending")

        def chance(kind: str, own: int) -> Column:
            before = F.lit(_UNSEEN) if shorter is None else F.col(f"shorter_{kind}_{own}")
            return ((F.greatest(F.col(kind) - own, F.lit(0)) + _BACKOFF * before)
                    / (F.greatest(F.col(f"{kind}_all") - own, F.lit(0)) + _BACKOFF))

        chances = {(k, own): chance(k, own) for k in VERDICTS for own in (0, 1)}
        shorter = level.select(F.col("gram").alias("ending"), *[
            c.alias(f"shorter_{k}_{own}") for (k, own), c in chances.items()])
    allow, allow_own, block, block_own = (
        F.log(f"shorter_{k}_{own}") for k in VERDICTS for own in (0, 1))
    return shorter.select(F.col("ending").alias("gram"), (allow - block).alias("ratio"),
                          (allow_own - block).alias("ratio_allow"),
                          (allow - block_own).alias("ratio_block"))


def score(urls: DataFrame) -> DataFrame:
    """(url, verdict, score) of each different row of ``urls`` (url, verdict), none null in url.

    Rows with a verdict of :data:`VERDICTS` train the models and are scored without their own
    counts.  Scores are above 0 for URLs that are more like the accepted ones.
    """
    work = Workspace(urls.sparkSession, "url-models")
    urls = work.write("urls", urls.select("url", "verdict").distinct().withColumn(
        "id", F.monotonically_increasing_id()))
    places = urls.select("id", "verdict", F.explode(_ngrams("url")).alias("gram"))
    counts = work.write("counts", places.groupBy("gram").agg(
        *[F.count_if(F.col("verdict").eqNullSafe(k)).alias(k) for k in VERDICTS]))
    models = work.write("models", _predictions(counts))
    ratio = F.when(F.col("verdict") == VERDICTS[0], F.col("ratio_allow")).when(
        F.col("verdict") == VERDICTS[1], F.col("ratio_block")).otherwise(F.col("ratio"))
    scores = places.join(models, "gram").groupBy("id").agg(F.avg(ratio).alias("score"))
    scored = work.write("scores", urls.join(scores, "id").select("url", "verdict", "score"))
    work.remove("urls", "counts", "models")
    return scored


def _accepted(scored: DataFrame) -> Column:
    """Whether a ``score`` is high enough, by the scores of the decided URLs."""
    place = (F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)) + 10) * _BINS / 20
    bins = scored.where(F.col("verdict").isin(*VERDICTS)).groupBy(
        "verdict", F.floor(place).cast("int").alias("bin")).count().collect()
    kinds = {row["verdict"] for row in bins}
    if len(kinds) < 2:
        return F.lit(kinds != {VERDICTS[1]})
    seen = np.zeros((2, _BINS + 1))
    for row in bins:
        seen[VERDICTS.index(row["verdict"]), row["bin"]] = row["count"]
    share = np.cumsum(seen, axis=1) / seen.sum(axis=1, keepdims=True)
    wrong = np.abs(share[0] - (1 - share[1]))  # accepted ones below, rejected ones above
    best = np.flatnonzero(wrong == wrong.min())
    # Where a gap parts the kinds, its middle is the farthest from both.
    return F.col("score") >= float((best[0] + best[-1]) / 2 + 1) * 20 / _BINS - 10


def judge(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Adds host, path, rule and verdict to every row, replacing columns of these names.

    URLs that no rule fits get the models' verdict; without decided URLs of both kinds that
    is the one kind there is, or allow.  A null URL is judged like an empty one.
    """
    host, path = split_url(F.col("url"))
    kept = pages.drop("host", "path", "rule", "verdict")
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("page"),
                       _model_text(F.col("url"), host).alias("url"),
                       host.alias("host"), path.alias("path")).withColumn(
        "found", match_rule(F.col("host"), F.col("path"), rules))
    scored = score(rows.select("url", F.col("found.verdict").alias("verdict")))
    verdicts = scored.where(F.col("verdict").isNull()).select(
        "url", F.when(_accepted(scored), VERDICTS[0]).otherwise(VERDICTS[1]).alias("scored"))
    return rows.join(verdicts, "url", "left").select(
        "page.*", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "scored").alias("verdict"))
