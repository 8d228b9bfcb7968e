"""URL filter: host and path rules, and gradient-boosted trees for what no rule decides.

The trees see lexical features only: lengths, depth, digit ratio, character entropy, number of
query parameters, and how often labelled URLs with the same host suffix are bad. Everything runs
on built-in functions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import ascii_lower, staged
from tablewright.sources.tables import read_table

#: Rules of the corpus: verdict, host (with all its subdomains), start of the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Most labelled URLs that the trees are trained on, taken by a hash of the URL.
EXAMPLES = 20_000
FEATURES = ["url_length", "host_length", "labels", "depth", "digits", "entropy", "parameters", "suffix_bad"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (verdict, rule); null if none does."""
    ordered = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule))
    fits = [
        F.when(
            ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule")),
        )
        for verdict, rule_host, rule_path in ordered
    ]
    return F.coalesce(*fits)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.split(text, "")
    share = lambda letter: (F.length(text) - F.length(F.replace(text, letter, F.lit("")))) / F.length(text)
    bits = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda sum_, x: sum_ - share(x) * F.log2(share(x)))
    return F.when(F.length(text) > 0, bits).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, and ``suffix``, the last label of its host; null counts as empty."""
    url = F.coalesce("url", F.lit(""))
    host, path = url_host(url), url_path(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    columns = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "labels": count(host, "[.]"),
        "depth": count(path, "/"),
        "digits": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(host),
        "parameters": F.when(query != "", count(query, "&") + 1).otherwise(0),
    }
    return urls.withColumns({name: column.cast("double") for name, column in columns.items()} | {"suffix": F.substring_index(host, ".", -1)})


def bad_urls(labelled: DataFrame, urls: DataFrame) -> DataFrame:
    """Judge ``urls`` (key, url) by trees trained on ``labelled`` (url, bad 0 or 1): (key, bad boolean).

    At most :data:`EXAMPLES` labelled URLs are used, each once; nulls among them are left out. If
    they are all good or all bad, so is every URL; without any, all are good.
    """
    examples = labelled.filter("url is not null and bad is not null").groupBy("url").agg(F.max("bad").alias("bad"))
    examples = staged(examples.orderBy(F.xxhash64("url"), "url").limit(EXAMPLES), "labelled-urls")
    least, most = examples.agg(F.min("bad"), F.max("bad")).first()
    if least == most:
        return urls.select("key", F.lit(bool(most)).alias("bad"))
    examples = lexical_features(examples)
    # Share of bad URLs per suffix, drawn towards a half where few are known.
    suffixes = examples.groupBy("suffix").agg(((F.sum("bad") + 1) / (F.count("*") + 2)).alias("suffix_bad"))
    suffixes = F.broadcast(staged(suffixes, "suffixes"))
    known = lambda rows: rows.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_bad"])
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="bad", maxDepth=4, maxIter=12, stepSize=0.3, seed=7)
    model = trees.fit(assembler.transform(known(examples)).select("features", F.col("bad").cast("double")))
    judged = model.transform(assembler.transform(known(lexical_features(urls.select("key", "url")))))
    return judged.select("key", (F.col("prediction") == 1).alias("bad"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge rows of (page_id, url): page_id, host, path, rule and verdict, one row per page.

    URLs that a rule decides are the labelled examples for all others.
    """
    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = staged(rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)), "pages")
    labelled = rows.filter("match is not null").select("url", (F.col("match.verdict") == "block").cast("int").alias("bad"))
    undecided = rows.filter("match is null").select(F.struct("page_id", "host", "path").alias("key"), "url")
    judged = bad_urls(labelled, undecided).select(
        "key.*", F.lit(None).cast("string").alias("rule"), F.when(F.col("bad"), "block").otherwise("allow").alias("verdict")
    )
    return rows.filter("match is not null").select("page_id", "host", "path", "match.rule", "match.verdict").unionByName(judged)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_pages(read_table(spark, base_dir, "pages"))
