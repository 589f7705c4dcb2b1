"""Allow or block URLs by stated rules and by rules mined from labelled pages.

Stated rules name a host, which covers its subdomains, and the start of a path;
the longest that fits decides. Other URLs are judged by association rules:
FP-growth finds the token combinations that are frequent among labelled URLs,
and those that point to unwanted pages with enough support and confidence
block. Each mined rule is indexed by its rarest token, so that a URL only
meets rules that share that token with it.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Verdicts by host and start of path.
STATED_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
#: The item that marks a labelled URL as unwanted; no URL token has a space.
UNWANTED = "is unwanted"
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is NULL or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def stated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    def fits(rule: str) -> Column:
        rule_host, slash, rest = rule.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """Sorted distinct tokens of a URL: the labels of its host, the words of its
    path and the names in its query, each marked by where it stands. Numbers
    count as ``0``, since they name single pages."""
    host, path = url_parts(url)
    query = F.coalesce(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(""))

    def marked(text: Column, separators: str, mark: str) -> Column:
        words = F.split(F.regexp_replace(text, "[0-9]+", "0"), separators)
        return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.concat(F.lit(mark), word))

    names = F.regexp_replace(query, "=[^&]*", "")
    return F.array_sort(F.array_distinct(F.concat(
        marked(host, "[.]", "host:"), marked(path, "[/._-]", "path:"), marked(names, "&", "query:"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``(rule_id, tokens, key_token, confidence, support)`` that point to
    unwanted URLs, from rows ``(tokens, unwanted)``.

    No labelled rows give no rules.
    """
    items = F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens"))
    baskets = labelled.where("tokens is not null and size(tokens) > 0").select(items.alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    counts = (model.freqItemsets.where("size(items) = 1")
              .select(F.col("items")[0].alias("token"), F.col("freq").alias("urls")))
    found = (model.associationRules.where(F.col("consequent") == F.array(F.lit(UNWANTED)))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
             .withColumn("rule_id", F.xxhash64("tokens")))
    keyed = (found.select("rule_id", F.explode("tokens").alias("token")).join(counts, "token")
             .groupBy("rule_id").agg(F.min_by("token", F.struct("urls", "token")).alias("key_token")))
    return found.join(keyed, "rule_id")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct token set of ``urls(tokens)`` that a rule fits, the
    confidence of its best rule. URLs alike in their tokens are matched once."""
    keys = urls.select("tokens").distinct().withColumn("key_token", F.explode("tokens"))
    index = rules.select("key_token", F.col("tokens").alias("rule_tokens"), "confidence")
    return (keys.join(index, "key_token")
            .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
            .groupBy("tokens").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, url_col: str, labelled: DataFrame,
               rules: dict[str, str] = STATED_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``confidence`` and ``verdict``.

    ``labelled`` holds ``url`` and ``unwanted``. ``rule`` is the stated rule
    that decides, or NULL; then ``confidence`` is that of the mined rule that
    blocks, or NULL where none fits and the URL is allowed. A NULL or malformed
    URL has empty parts and is allowed. Columns of these names are replaced.
    """
    mined = mine_rules(labelled.select(url_tokens(F.col("url")).alias("tokens"),
                                       F.coalesce("unwanted", F.lit(False)).alias("unwanted")))
    host, path = url_parts(F.col(f"`{url_col}`"))
    judged = (pages.withColumns({"host": host, "path": path, "__tokens": url_tokens(F.col(f"`{url_col}`"))})
              .withColumn("rule", stated_rule(F.col("host"), F.col("path"), rules))
              .drop("confidence", "verdict"))
    open_urls = judged.where("rule is null and size(__tokens) > 0").select(F.col("__tokens").alias("tokens"))
    matched = matching_rules(open_urls, mined).withColumnRenamed("tokens", "__matched")
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    return (judged.join(matched, F.col("rule").isNull() & (F.col("__tokens") == F.col("__matched")), "left")
            .drop("__tokens", "__matched")
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("confidence").isNotNull(), BLOCK), F.lit(ALLOW))))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL. Pages whose
    label says toxic or of low quality are the unwanted examples."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    unwanted = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.join(labels.select(F.col("doc_id").alias("page_id"), unwanted.alias("unwanted")), "page_id")
    return (judge_urls(pages, "url", labelled)
            .select("page_id", "host", "path", "rule", "verdict", "confidence"))
