"""URL filtering by host and path rules, with a learned verdict for the rest.

URLs that a rule covers are labelled by it.  Gradient-boosted trees learn from
them on lexical features (lengths, path depth, digit share, entropy, parameter
count, statistics of the host's suffix) and judge the URLs without a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import sized_broadcast
from .common import ascii_lower

# (verdict, host, path): a rule covers the host, its subdomains and all paths that begin with the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
FEATURES = ("url_chars", "host_chars", "path_depth", "digit_share", "entropy", "n_params", "suffix_log_count",
            "suffix_param_share")
MAX_BROADCAST_SUFFIXES = 200_000


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``.

    Both are empty for a NULL url and for one without ``://``.
    """
    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    rest = F.when(F.instr(address, "://") > 0, F.regexp_replace(address, r"(?s)\A.*?://", "")).otherwise("")
    host = F.regexp_extract(F.col("__rest"), r"\A[^/?#]*", 0)
    after = F.regexp_replace(F.col("__rest"), r"\A[^/?#]*", "")
    return pages.withColumn("__rest", rest).withColumns({
        "host": ascii_lower(host),
        "path": F.regexp_extract(after, r"\A[^?#]*", 0),
    }).drop("__rest")


def rule_columns(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that covers ``host`` and ``path``, else NULL."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1:], r[0])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        text = F.when(fits, F.lit(host + path)).otherwise(text)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return text, verdict


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters a-z, 0-9 and punctuation classes, in bits."""
    size = F.length(text).cast("double")
    total = F.lit(0.0)
    for symbol in "abcdefghijklmnopqrstuvwxyz0123456789-./":
        share = (size - F.length(F.translate(text, symbol, ""))) / size
        total = total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return F.when(size > 0, total).otherwise(F.lit(0.0))


def with_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Lexical features of each url; suffix statistics cover all ``pages``."""
    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    digits = F.length(address) - F.length(F.translate(address, "0123456789", ""))
    query = F.regexp_extract(address, r"\?([^#]*)", 1)
    made = pages.withColumns({
        "url_chars": F.length(address).cast("double"),
        "host_chars": F.length("host").cast("double"),
        "path_depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "digit_share": F.coalesce(F.try_divide(digits.cast("double"), F.length(address).cast("double")), F.lit(0.0)),
        "entropy": _entropy(ascii_lower(address)),
        "n_params": F.size(F.filter(F.split(query, "&"), lambda part: part != "")).cast("double"),
        "__suffix": F.substring_index("host", ".", -2),
    })
    suffixes = made.groupBy(F.col("__suffix").alias("__of")).agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_log_count"),
        F.avg((F.col("n_params") > 0).cast("double")).alias("suffix_param_share"))
    small = sized_broadcast(suffixes, MAX_BROADCAST_SUFFIXES)
    suffixes = suffixes if small is None else small
    return made.join(suffixes, made["__suffix"] == suffixes["__of"], "left").drop("__suffix", "__of")


def _with_rules_and_features(pages: DataFrame, url: str, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    rule, decided = rule_columns(rules)
    return with_features(with_host_and_path(pages, url).withColumns({"rule": rule, "__decided": decided}), url)


def _with_learned_verdict(featured: DataFrame, known: DataFrame, url: str, max_rows: int, trees: int, depth: int) -> DataFrame:
    """``featured`` with ``__block`` (1.0 or 0.0), learned from at most ``max_rows`` distinct URLs of ``known``."""
    labelled = (
        known.select(*FEATURES, (F.col("__decided") == "block").cast("double").alias("label"),
                     F.xxhash64(F.col(url).cast("string")).alias("__order"))
        .distinct().orderBy("__order", *FEATURES).limit(max_rows).drop("__order")
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="__features")
    training = assembler.transform(labelled).select("__features", "label").persist()
    seen = {row["label"] for row in training.select("label").distinct().collect()}
    if len(seen) < 2:
        learned = featured.withColumn("__block", F.lit(1.0 if seen == {1.0} else 0.0))
    else:
        model = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__block",
                              maxIter=trees, maxDepth=depth, seed=7).fit(training)
        model = model.setRawPredictionCol("__raw").setProbabilityCol("__chance")
        learned = model.transform(assembler.transform(featured)).drop("__features", "__raw", "__chance")
    training.unpersist()
    return learned


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
               max_training_rows: int = 20_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The classifier is fitted on at most ``max_training_rows`` distinct URLs labelled
    by ``rules``, chosen by hash.  If these hold one verdict only, every other URL
    gets it; without any labelled URL, every URL is allowed.  Input columns named
    like a result or feature column are replaced.
    """
    featured = _with_rules_and_features(pages, url, rules)
    known = featured.where(F.col("__decided").isNotNull())
    learned = _with_learned_verdict(featured, known, url, max_training_rows, trees, depth)
    verdict = F.coalesce(F.col("__decided"), F.when(F.col("__block") == 1.0, "block").otherwise("allow"))
    return learned.withColumn("verdict", verdict).drop("__decided", "__block", *FEATURES)


def held_out_accuracy(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
                      max_training_rows: int = 20_000, trees: int = 10, depth: int = 4, folds: int = 5) -> DataFrame:
    """How well learned verdicts agree with ``rules`` on URLs that were kept from the classifier.

    One of ``folds`` parts of the URLs, chosen by hash, is held out, so repeated URLs
    stay on one side.  Returns one row: ``n`` held-out rows with a rule, ``accuracy``,
    and ``majority``, the share that the more frequent verdict alone would get right
    (both NULL where nothing is held out).
    """
    known = _with_rules_and_features(pages, url, rules).where(F.col("__decided").isNotNull())
    held = F.pmod(F.xxhash64(F.col(url).cast("string"), F.lit("held out")), F.lit(folds)) == 0
    judged = _with_learned_verdict(known.where(held), known.where(~held), url, max_training_rows, trees, depth)
    blocked = (F.col("__decided") == "block").cast("double")
    return judged.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("__block") == blocked).cast("double")).alias("accuracy"),
                      F.greatest(F.avg(blocked), 1 - F.avg(blocked)).alias("majority"))
