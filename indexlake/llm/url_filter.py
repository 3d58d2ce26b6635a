"""URL filter: site rules first, then character models of accepted and rejected URLs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlake.llm.calibration import Calibration, fit_calibration
from indexlake.llm.tables import hash_bucket, written

# Site rules of the registered filter: longest match wins.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# The next byte is predicted from up to this many bytes before it.
MAX_CONTEXT = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL; empty without ``://`` or for NULL."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the few ``rules`` (``host/path``) that covers the host or a parent domain, and the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def predicted_bytes(urls: DataFrame) -> DataFrame:
    """``id, gram, accepted``: one row per byte of ``url``, ``gram`` being it with the bytes before it.

    Zero bytes stand before the start, so all grams have the same length.
    """
    padded = F.concat(F.lit("\0" * MAX_CONTEXT), "url").cast("binary")
    places = F.sequence(F.lit(1), F.octet_length("url"))
    grams = F.transform(places, lambda at: F.substring(padded, at, F.lit(MAX_CONTEXT + 1)))
    return urls.where("url != ''").select("id", "accepted", F.explode(grams).alias("gram"))


def gram_ratios(grams: DataFrame) -> DataFrame:
    """``gram, ratio``: log of how much likelier its last byte is in accepted than in rejected URLs.

    ``grams`` has the columns ``gram, accepted``; rows where ``accepted`` is NULL
    get a ratio without being learned from. Each model predicts a byte from the
    bytes before it and leans on shorter contexts by Witten-Bell smoothing. All
    counts stay in Spark tables keyed by the gram. At most 256 grams share a
    context, or a shorter gram, so no key is hot.
    """
    longest = MAX_CONTEXT + 1
    whole = grams.groupBy("gram").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    ends = F.transform(
        F.sequence(F.lit(1), F.lit(longest)), lambda n: F.substring("gram", F.lit(longest + 1) - n, n)
    )
    counts = whole.select(F.explode(ends).alias("gram"), "good", "bad").groupBy("gram")
    counts = counts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    size = F.octet_length("gram")
    same_context = Window.partitionBy(F.substring("gram", F.lit(1), size - 1))
    for side in ("good", "bad"):
        counts = counts.withColumn(f"{side}_seen", F.sum(side).over(same_context))
        counts = counts.withColumn(f"{side}_variety", F.count_if(F.col(side) > 0).over(same_context))
    counts = written(counts.withColumn("size", size), "url-grams")

    def smoothed(side: str, shorter: Column) -> Column:
        seen, variety = F.col(f"{side}_seen"), F.col(f"{side}_variety")
        return F.when(seen > 0, (F.col(side) + variety * shorter) / (seen + variety)).otherwise(shorter)

    sides = ("good", "bad")
    chances = counts.where("size = 1").select("gram", *(smoothed(s, F.lit(1 / 256)).alias(f"{s}_chance") for s in sides))
    for n in range(2, longest + 1):
        shorter = chances.select(F.col("gram").alias("end"), *(F.col(f"{s}_chance").alias(f"{s}_shorter") for s in sides))
        level = counts.where(F.col("size") == n).withColumn("end", F.substring("gram", 2, n - 1)).join(shorter, "end")
        chances = level.select("gram", *(smoothed(s, F.col(f"{s}_shorter")).alias(f"{s}_chance") for s in sides))
    return chances.select("gram", (F.ln("good_chance") - F.ln("bad_chance")).alias("ratio"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``id, score``: mean log-likelihood ratio per byte of ``url``, accepted over rejected.

    ``urls`` has the columns ``id, url, accepted``; the models learn from the rows
    where ``accepted`` isn't NULL. Empty URLs have no row. Common grams, such as
    those of ``https://``, are skewed join keys once the ratios are too many to
    broadcast; adaptive execution splits them.
    """
    grams = predicted_bytes(urls)
    ratios = written(gram_ratios(grams), "url-gram-ratios")
    return grams.join(ratios, "gram").groupBy("id").agg(F.avg("ratio").alias("score"))


def calibrate(scored: DataFrame) -> Calibration:
    """Chance of acceptance by score, both classes weighing the same; scores are counted in steps of 0.01."""
    steps = scored.groupBy("accepted", F.round("score", 2).alias("score")).agg(F.count("*").alias("n")).toPandas()
    total = steps.groupby("accepted")["n"].transform("sum")
    return fit_calibration(steps["score"], steps["accepted"], steps["n"] / total * 1000)


def judge_urls(urls: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict for every URL: ``page_id, host, path, rule, verdict, score, chance``.

    URLs that a rule decides train the models, save a fifth that calibrates
    them. The rest are judged by their whole text, query and fragment included,
    and allowed if acceptance is at least as likely as rejection; so are empty
    and NULL URLs, and all of them while no rule has both blocked and allowed
    some. Repeated rows are judged alike; other columns are ignored, and an
    empty table gives no rows.
    """
    pages = urls.select(F.col(key).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"))
    # Written with its ids, since another run of the same step could number the rows differently.
    pages = written(pages.withColumn("id", F.monotonically_increasing_id()), "urls")
    decided = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    judged = pages.select("*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("decided", decided[F.col("rule")]).withColumn("accepted", F.col("decided") == "allow")
    held_out = F.coalesce(hash_bucket(F.col("page_id"), 5), F.lit(0)) == 0

    scores = written(score_urls(judged.withColumn("accepted", F.when(~held_out, F.col("accepted")))), "url-scores")
    scored = judged.join(scores, "id", "left").fillna(0.0, "score")
    chance = calibrate(scored.where(held_out & F.col("accepted").isNotNull()))

    @F.pandas_udf("double")
    def accepted_chance(score: pd.Series) -> pd.Series:
        return pd.Series(chance(score.to_numpy()))

    scored = scored.withColumn("chance", accepted_chance("score"))
    likely = F.when((F.col("url") == "") | (F.col("chance") >= 0.5), "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", "rule", F.coalesce("decided", likely).alias("verdict"), "score", "chance"
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the URL of every page of the folder."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES)
