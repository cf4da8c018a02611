"""URL filtering by rules, and by two character language models where no rule fits.

One model is fitted on the URLs that the rules allow and one on those they block.
Both are Markov models of variable order: the estimate from each longer context
is smoothed with the one from the next shorter. The mean log ratio per character
decides, against a threshold calibrated on the ruled URLs. Everything is built
from Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patent_spark.sources.tables import checkpointed, read_table

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), ascii_uppercase, ascii_lowercase), F.coalesce(path, F.lit(""))


def _ruled(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as a struct of its text and verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _log_ratios(grams: DataFrame, order: int, weight: float) -> DataFrame:
    """``gram``, ``ratio``: log of allowed over blocked probability of a gram's last character after those before it.

    ``grams`` holds counts per gram of ``order + 1`` characters and class.
    """
    classes = ("allow", "block")
    found = grams.select("gram", *[F.lit(1 / 256).alias(f"p_{c}") for c in classes])
    for k in range(order + 1):
        ending = grams.groupBy(F.right("gram", F.lit(k + 1)).alias("ending")).agg(*[F.sum(c).alias(c) for c in classes])
        context = ending.groupBy(F.left("ending", F.lit(k)).alias("context")).agg(*[F.sum(c).alias(f"all_{c}") for c in classes])
        both = ending.join(context, F.left("ending", F.lit(k)) == F.col("context"))
        found = found.join(both, F.right("gram", F.lit(k + 1)) == F.col("ending")).select(
            "gram", *[((F.col(c) + weight * F.col(f"p_{c}")) / (F.col(f"all_{c}") + weight)).alias(f"p_{c}") for c in classes])
    return found.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, order: int = 4, weight: float = 2.0) -> DataFrame:
    """Allow or block every URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are not used.
    ``rules`` are (verdict, host, path start) and fit subdomains too; the longest
    wins. Returns one row per input row: ``page_id``, ``host``, ``path``,
    ``rule``, ``verdict`` and ``score``, the mean log ratio less the threshold
    (null if nothing is left to score). Without a fitting rule, URLs below 0 are
    blocked. Empty URLs are allowed, and so is everything when the rules fit no
    URL of one class.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("ruled", _ruled(rules))
    # Repeated addresses are scored once.
    addresses = checkpointed(pages.groupBy("host", "path").agg(F.count("*").alias("n"), F.first("ruled.verdict").alias("known")).filter("host != '' or path != ''"))
    padded = F.concat(F.lit(" " * order), "host", "path", F.lit(" "))
    cut = addresses.select("host", "path", "known", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("host") + F.length("path") + 1), lambda k: F.substring(padded, k, F.lit(order + 1)))).alias("gram"))
    grams = checkpointed(cut.groupBy("gram").agg(*[F.sum(F.when(F.col("known") == c, F.col("n")).otherwise(0)).alias(c) for c in ("allow", "block")]))
    scored = checkpointed(cut.join(_log_ratios(grams, order, weight), "gram").groupBy("host", "path", "known").agg(F.avg("ratio").alias("ratio")))
    middle = scored.groupBy().agg(*[F.percentile_approx(F.when(F.col("known") == c, F.col("ratio")), 0.5).alias(c) for c in ("allow", "block")]).first()
    threshold = (middle.allow + middle.block) / 2 if None not in tuple(middle) else float("-inf")
    scores = scored.select(F.col("host").alias("h"), F.col("path").alias("p"), (F.col("ratio") - threshold).alias("score"))
    return pages.join(scores, reduce(Column.__and__, [F.col("host") == F.col("h"), F.col("path") == F.col("p")]), "left").select(
        "page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", F.when(F.col("score") < 0, "block").otherwise("allow")).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch each page's URL, by rule or by language model."""
    return judge_urls(read_table(spark, data_dir, "pages"))
