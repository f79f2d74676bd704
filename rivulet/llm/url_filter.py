"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

URLs that a rule decides are the labelled ones; the trees learn from them how
blocked and allowed URLs look and judge those that no rule fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["__length", "__depth", "__digit_ratio", "__entropy", "__parameters", "__host_labels", "__suffix_rate",
            "__suffix_share"]


class Rule(NamedTuple):
    """``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else nulls; of equally long ones the first listed."""
    name = verdict = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.host + r.path))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def entropy(text: Column) -> Column:
    """Bits a character, from the text's own character frequencies."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the lexical features of ``__url`` and ``__host``, and the labelled URLs' statistics of the host's suffix."""
    url, path = F.coalesce("__url", F.lit("")), F.col("__path")
    return urls.withColumns({
        "__length": F.length(url).cast("double"),
        "__depth": (F.length(path) - F.length(F.replace(path, F.lit("/")))).cast("double"),
        "__digit_ratio": F.length(F.regexp_replace(url, r"[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "__entropy": F.when(url == "", 0.0).otherwise(entropy(url)),
        "__parameters": F.length(F.regexp_replace(url, r"[^=]", "")).cast("double"),
        "__host_labels": F.size(F.split("__host", r"\.")).cast("double"),
        "__suffix": F.substring_index("__host", ".", -1),
    }).join(suffixes, "__suffix", "left").fillna({"__suffix_rate": 0.5, "__suffix_share": 0.0})


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", max_labelled: int = 20_000,
               trees: int = 10, depth: int = 3, seed: int = 7) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to all columns of ``pages``.

    Columns of these names are replaced. The longest fitting rule decides;
    other URLs are blocked if the trees give a ``block_score`` over 0.5. A null
    URL, or one without ``://``, has an empty host and path and is judged by
    its features. If the rules' URLs don't show both verdicts there is nothing
    to learn, and URLs without a rule are allowed (score 0).

    The trees are fitted on about ``max_labelled`` of the URLs that a rule
    decides, chosen by a hash of the URL.
    """
    added = ["host", "path", "rule", "verdict", "block_score"]
    kept = pages.drop(*(c for c in added if c != url_col))
    parts = kept.withColumns({"__url": F.col(url_col), "__host": host_of(F.col(url_col)),
                              "__path": path_of(F.col(url_col))})
    rule, verdict = fitting_rule(F.col("__host"), F.col("__path"), rules)
    ruled = parts.withColumns({"__rule": rule, "__verdict": verdict})
    labelled = ruled.where(F.col("__verdict").isNotNull()).select(
        "__url", "__host", "__path", (F.col("__verdict") == BLOCK).cast("double").alias("label"))
    total, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < blocked < total:
        suffixes = labelled.groupBy(F.substring_index("__host", ".", -1).alias("__suffix")).agg(
            ((F.sum("label") + 1) / (F.count("*") + 2)).alias("__suffix_rate"),
            (F.count("*") / F.lit(total)).alias("__suffix_share"))
        chosen = labelled.where(
            F.pmod(F.xxhash64("__url"), F.lit(1_000_000)) < F.lit(1e6 * min(1.0, max_labelled / total)))
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="__features")
        training = assembler.transform(with_features(chosen, suffixes)).select("__features", "label")
        trainer = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__prediction",
                                maxIter=trees, maxDepth=depth, seed=seed)
        model = trainer.fit(training).setRawPredictionCol("__raw").setProbabilityCol("__probability")
        judged = model.transform(assembler.transform(with_features(ruled, suffixes)))
        score = vector_to_array("__probability")[1]
    else:
        judged, score = ruled, F.lit(0.0)
    return judged.select(
        *(judged[c] for c in kept.columns), F.col("__host").alias("host"), F.col("__path").alias("path"),
        F.col("__rule").alias("rule"),
        F.coalesce("__verdict", F.when(score > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        score.alias("block_score"))
