"""Filtering URLs by rules and, where no rule fits, by how their characters read.

Two smoothed variable-order Markov models, one of accepted and one of rejected URLs, give every
character of a URL a probability after the characters before it. A URL is rejected when the mean
difference of the log-probabilities lies below a threshold calibrated on URLs kept out of the
models. The URLs that the rules settle are the examples; everything is column expressions, joins
and aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Characters before a character that its probability depends on, at most.
ORDER = 5
#: One in so many examples calibrates the threshold instead of being learned from.
CALIBRATING = 5
#: A window of characters is common from this share of all windows on, so fewer than 1 / COMMON are.
COMMON = 0.001
_START, _END = "\x02", "\x03"


class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, from a beginning of the path on."""

    verdict: str
    host: str
    path: str


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://`` or URL."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as a struct of ``rule`` (its host and path) and ``verdict``."""
    choices = []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((F.col(host) == rule.host) | F.col(host).endswith(f".{rule.host}")) & F.col(path).startswith(rule.path)
        choices.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*choices, F.lit(None).cast("struct<rule:string,verdict:string>"))


def character_windows(url: str, order: int = ORDER) -> Column:
    """Every character of a URL and the mark at its end, each after the ``order`` characters
    before it. Characters beyond the basic plane count as one and the same."""
    text = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x{10000}-\x{10FFFF}]", "�")
    marked = F.concat(F.lit(_START * order), text, F.lit(_END))
    return F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{order + 1}}}))"), F.lit(1))


def log_ratios(windows: DataFrame, order: int = ORDER) -> DataFrame:
    """``ratio`` of every window in ``window, accepted, rejected, seen`` (counts, a row per window):
    the log-probability of its last character in accepted URLs less that in rejected ones.

    Each context hands the share of its number of different successors to the next shorter one
    (Witten-Bell smoothing), the empty context to a uniform distribution.
    """
    kinds = ("accepted", "rejected")
    endings = F.transform(F.sequence(F.lit(1), F.lit(order + 1)), lambda n: F.right("window", n))
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    grams = cut_lineage(
        windows.select(F.explode(endings).alias("gram"), *kinds).groupBy("gram").agg(*(F.sum(k).alias(k) for k in kinds)).select(
            "gram", *kinds, *(F.sum(k).over(context).alias(f"{k}_all") for k in kinds),
            *(F.count_if(F.col(k) > 0).over(context).alias(f"{k}_kinds") for k in kinds),
            F.count("*").over(context).alias("characters")), "url-grams")
    model = None
    for length in range(1, order + 2):
        level = grams.where(F.length("gram") == length)
        if length == 1:
            level = level.withColumns({f"{k}_less": 1 / F.col("characters") for k in kinds})
        else:
            less = model.select(F.col("gram").alias("rest"), *(F.col(f"{k}_p").alias(f"{k}_less") for k in kinds))
            level = level.join(less, F.expr("substring(gram, 2)") == F.col("rest"))
        model = level.select("gram", *(
            F.when(F.col(f"{k}_all") == 0, F.col(f"{k}_less")).otherwise(
                (F.col(k) + F.col(f"{k}_kinds") * F.col(f"{k}_less")) / (F.col(f"{k}_all") + F.col(f"{k}_kinds"))).alias(f"{k}_p")
            for k in kinds))
    return model.select(F.col("gram").alias("window"), (F.log("accepted_p") - F.log("rejected_p")).alias("ratio"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score from which on URLs are allowed: as many standard deviations below the mean of the
    allowed examples in ``scored`` (columns ``score`` and ``verdict``) as above that of the blocked
    ones; 0 unless both occur."""
    kinds = {r["verdict"]: r for r in scored.groupBy("verdict").agg(
        F.avg("score").alias("mean"), (F.stddev_pop("score") + 1e-6).alias("spread")).collect()}
    if len(kinds) < 2:
        return 0.0
    allow, block = kinds["allow"], kinds["block"]
    return (allow["mean"] * block["spread"] + block["mean"] * allow["spread"]) / (allow["spread"] + block["spread"])


def filter_urls(df: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", order: int = ORDER) -> DataFrame:
    """Judge every URL: the id, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` (``allow`` or ``block``) and ``score`` (null where a rule decides).

    Repeated rows each keep a row. A null URL counts as empty. Where the rules give no examples of
    one kind, its model is uniform and the threshold 0. An empty table gives no rows.
    """
    host, path = url_parts(url_col)
    parts = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("found", fitting_rule(rules)).select("id", "url", "host", "path", "found.*")
    calibrates = F.pmod(F.xxhash64("url"), F.lit(CALIBRATING)) == 0
    example = F.when(~calibrates, F.col("verdict"))
    windows = judged.select("id", "url", "verdict", example.alias("example"), F.explode(character_windows("url", order)).alias("window"))
    counts = cut_lineage(windows.groupBy("window").agg(
        F.count_if(F.col("example") == "allow").alias("accepted"), F.count_if(F.col("example") == "block").alias("rejected"),
        F.count("*").alias("seen")), "url-windows")
    ratios = cut_lineage(log_ratios(counts, order).join(counts.select("window", "seen"), "window"), "url-ratios")

    # Common windows (parts of a large host's name) are looked up where the URLs are: they are
    # fewer than 1 / COMMON. Only the rest is dealt out by window.
    total = ratios.agg(F.sum("seen")).first()[0] or 0
    common = F.broadcast(ratios.where(F.col("seen") > total * COMMON).select("window", "ratio"))
    open_windows = windows.where("example is null")
    key = [F.col(c) for c in ("id", "url", "verdict")]
    sums = (F.sum("ratio").alias("ratio"), F.count("*").alias("characters"), F.count_if(F.col("window").endswith(_END)).alias("rows"))
    near = open_windows.join(common, "window").groupBy(*key).agg(*sums)
    far = open_windows.join(common, "window", "left_anti").join(ratios.where(F.col("seen") <= total * COMMON), "window").groupBy(*key).agg(*sums)
    scored = near.unionByName(far).groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("ratio", "characters", "rows")))
    scored = cut_lineage(scored.select(*key, (F.col("ratio") / F.col("characters")).alias("score"), "rows"), "url-scores")
    threshold = calibrated_threshold(scored.where("verdict is not null"))

    by_rule = judged.where("verdict is not null").withColumn("score", F.lit(None).cast("double"))
    by_model = scored.where("verdict is null").withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "id", host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"),
        F.when(F.col("score") >= threshold, "allow").otherwise("block").alias("verdict"), "score")
    return by_rule.drop("url").unionByName(by_model).withColumnRenamed("id", id_col)
