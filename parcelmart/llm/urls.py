"""URL filtering: fixed rules first, then boosted trees over the URL's spelling."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.common import ascii_lower, broadcast_if_small
from parcelmart.sources.tables import read_table

#: Verdicts of the production rules by host and path prefix.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: URLs with a known verdict to learn from, at most.
LABELLED = 20_000
#: Different last host labels up to which their counts are sent to all executors.
SUFFIXES = 500_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, else null.

    A rule holds for its host and all subdomains where the path starts with
    the rule's.  ``rules`` is a short list kept by hand.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, slash, rest = rule.partition("/")
        fits = ((host == own_host) | F.endswith(host, F.lit("." + own_host))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Length, depth, digits, entropy and parameters of a URL (null: as for an empty one)."""
    whole = F.coalesce(url, F.lit(""))
    count = lambda text, chars: F.char_length(text) - F.char_length(F.translate(text, chars, ""))
    length = F.greatest(F.char_length(whole), F.lit(1))
    symbols = "abcdefghijklmnopqrstuvwxyz0123456789-._/"
    shares = F.transform(F.array(*[count(F.lower(whole), c) / length for c in symbols]), lambda p: F.when(p > 0, -p * F.log2(p)).otherwise(0.0))
    return {
        "length": F.char_length(whole),
        "host_length": F.char_length(host),
        "host_depth": count(host, "."),
        "path_depth": count(path, "/"),
        "digits": count(whole, "0123456789") / length,
        "hyphens": count(host, "-"),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda a, x: a + x),
        "parameters": F.when(F.contains(whole, F.lit("?")), 1 + count(whole, "&")).otherwise(0),
    }


def with_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``_x``, the feature vector; it ends with how common the host's last label is among all URLs."""
    own = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    own = own.withColumn("_suffix", F.substring_index("host", ".", -1))
    suffixes = own.groupBy("_suffix").agg(F.count(F.lit(1)).alias("_n"))
    kinds, total = suffixes.agg(F.count(F.lit(1)), F.coalesce(F.sum("_n"), F.lit(1))).first()
    x = lexical_features(F.col(url), F.col("host"), F.col("path"))
    out = own.join(broadcast_if_small(suffixes, kinds, SUFFIXES), "_suffix").withColumns({f"_{k}": v.cast("double") for k, v in x.items()} | {"_suffix_share": F.col("_n") / total, "_suffix_length": F.char_length("_suffix").cast("double")})
    names = [*(f"_{k}" for k in x), "_suffix_share", "_suffix_length"]
    return VectorAssembler(inputCols=names, outputCol="_x").transform(out).drop(*names, "_suffix", "_n")


def train_url_model(examples: DataFrame):
    """Boosted trees from rows with ``_x`` and ``blocked`` (0 or 1); a constant if only one of these occurs.

    Learns from up to LABELLED examples in the order of a hash of their features.
    """
    chosen = examples.orderBy(F.xxhash64(vector_to_array("_x"))).limit(LABELLED).select("_x", F.col("blocked").cast("double").alias("label")).cache()
    classes = [r.label for r in chosen.select("label").distinct().collect()]
    if len(classes) < 2:
        return classes[0] if classes else 0.0
    model = GBTClassifier(featuresCol="_x", labelCol="label", predictionCol="_blocked", maxIter=8, maxDepth=3, seed=7).fit(chosen)
    chosen.unpersist()
    return model


def judge_urls(df: DataFrame, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to each row.

    The longest fitting rule decides.  All other URLs are judged by boosted
    trees trained on the URLs that a rule decides; null URLs have an empty host
    and path and are judged like any other.  Existing columns of these names
    are replaced.
    """
    own = with_features(df.drop("host", "path", "rule", "verdict"), url).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    model = train_url_model(own.where(F.col("rule").isNotNull()).withColumn("blocked", ruled == "block"))
    judged = own.withColumn("_blocked", F.lit(model)) if isinstance(model, float) else model.transform(own)
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(ruled, learned)).drop("_x", "_blocked", "rawPrediction", "probability")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
