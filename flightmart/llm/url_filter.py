"""Allow or block URLs: fixed rules first, then a classifier of character n-grams.

The classifier is a logistic regression on hashed n-grams of host and path, fitted to a small
table of labelled URLs. Parsing, hashing and scoring all run as Spark expressions.
"""

from __future__ import annotations

from csv import DictReader
from functools import reduce
from pathlib import Path

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Verdicts by host and path, as ``host/path``. A rule covers subdomains and longer paths.
Rules = dict[str, str]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, parts, 1), LETTERS, LETTERS.lower()),
            F.regexp_extract(url, parts, 2))


def matching_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule that covers a host and path, or null."""
    def covers(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return (((host == name) | host.endswith("." + name))
                & path.startswith(slash + rest))

    return reduce(lambda found, rule: F.when(covers(rule), F.lit(rule)).otherwise(found),
                  sorted(rules, key=lambda r: (len(r), r)), F.lit(None).cast("string"))


def _features(urls: DataFrame, url: str) -> DataFrame:
    """Add ``host``, ``path`` and the hashed n-grams of 3 to 5 characters of either."""
    host, path = split_url(F.col(url))
    urls = urls.withColumn("host", host).withColumn("path", path)

    def grams(part: str, n: int) -> Column:
        framed = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        last = F.greatest(F.char_length(framed) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.concat(
            F.lit(part + ":"), F.substring(framed, i, F.lit(n))))

    urls = urls.withColumn("grams", F.concat(
        *(grams(part, n) for part in ("host", "path") for n in (3, 4, 5))))
    return HashingTF(numFeatures=1 << 16, binary=True, inputCol="grams",
                     outputCol="features").transform(urls).drop("grams")


def example_labels(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library: made-up ones of either kind."""
    with (Path(__file__).parent / "url_labels.csv").open(encoding="utf-8") as rows:
        return spark.createDataFrame(
            [(r["url"], float(r["blocked"])) for r in DictReader(rows)],
            "url string, blocked double")


def train(labelled: DataFrame, url: str = "url", blocked: str = "blocked"
          ) -> LogisticRegressionModel:
    """Fit the classifier to URLs labelled 1 (block) or 0 (allow); rows with nulls are skipped."""
    rows = labelled.select(F.col(url).alias("url"), F.col(blocked).cast("double").alias("label"))
    return LogisticRegression(regParam=0.02, maxIter=50).fit(_features(rows.dropna(), "url"))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: Rules,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: key, host, path, rule, verdict and score.

    ``verdict`` is that of the longest matching rule, else ``block`` where the classifier's
    ``score`` is 0.5 or more. Null and malformed URLs have no host and path; they are scored
    like any other.
    """
    rows = _features(pages.select(F.col(key).alias("k"), F.col(url).alias("url")), "url")
    scored = model.transform(rows).select(
        "k", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        vector_to_array("probability")[1].alias("score"))
    by_rule = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(rest),
                     rules, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select(F.col("k").alias(key), "host", "path", "rule",
                         by_rule.alias("verdict"), "score")
