"""Document quality scoring that combines a classifier with site-level priors.

The proportion of good documents is modelled hierarchically with beta distributions: a host's
rate is centred on the corpus rate, and a path's rate on that of its host. The dispersion is
estimated from the corpus by the method of moments (empirical Bayes). Hosts and paths with few
documents are shrunk towards their parent, while large ones are dominated by their own data. The
site posterior is then used as the prior for each document and updated with its classifier score.

Site statistics use only grouped aggregations, so large hosts do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import signals
from tastemill.llm.corpus import null_to_empty, sample_labels
from tastemill.llm.expressions import logit, sigmoid
from tastemill.llm.fitting import fit_logistic
from tastemill.operators.skew import skew_join
from tastemill.scratch import materialise

# Lower and upper bounds on prior strength, as an equivalent number of documents.
STRENGTH_RANGE = (1.0, 1e6)


def split_host_and_path(url: str) -> tuple[Column, Column]:
    """Extract the lowercase host (without ``www.``) and first path directory from a URL column."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+)/", 1)


def _features() -> list[Column]:
    rates = list(signals.rate_columns().values())
    transformed = [transform(rate) for rate in rates for transform in (F.log1p, F.sqrt)]
    return [*transformed, F.log1p("n_words"), 1 / (1 + F.col("n_words"))]


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on :mod:`signals`, with the positive rate of its training labels."""

    intercept: float
    weights: np.ndarray
    base_rate: float

    def log_odds(self) -> Column:
        """Return the log odds that a document is good, based only on its text statistics."""
        terms = (
            weight * feature
            for weight, feature in zip(self.weights.tolist(), _features())
        )
        return sum(terms, F.lit(self.intercept))


def fit_classifier(
    text_stats: DataFrame, labels: DataFrame, max_labelled: int
) -> Classifier:
    """Fit a classifier on the ``quality`` labels of at most ``max_labelled`` documents."""
    matched_labels = labels.select("doc_id", "quality").join(
        text_stats.select("doc_id"), "doc_id", "semi"
    )
    sample = F.broadcast(sample_labels(matched_labels, "quality", max_labelled))
    grouped = text_stats.join(sample, "doc_id").groupBy("doc_id", "label")
    table = (
        grouped.agg(F.min(F.array(*_features())).alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = len(_features())
    if not len(table):
        return Classifier(0.0, np.zeros(n_features), 0.5)
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    targets = table["label"].to_numpy().astype(float)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    intercept, *weights = fit_logistic((features - mean) / scale, targets)
    weights = np.array(weights) / scale
    base_rate = (targets.sum() + 1) / (len(targets) + 2)
    return Classifier(float(intercept - weights @ mean), weights, float(base_rate))


def estimate_prior_strength(groups: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the parent prior's strength, in documents, from each group's ``n`` and ``good``.

    Uses Kleinman's (1973) moment estimator, pooled over parents: the more overdispersed the
    group rates are, the weaker the prior.
    """
    parent_stats = groups.groupBy(*parent_cols).agg(
        F.count("*").alias("k"),
        F.sum("n").alias("total"),
        F.expr("sum(double(n) * n) AS squares"),
        F.expr("sum(good) / sum(n) AS share"),
        F.expr("sum(good * good / n) - sum(good) * sum(good) / sum(n) AS scatter"),
    )
    excess_variance, max_excess = parent_stats.agg(
        F.expr("sum(scatter - share * (1 - share) * (k - 1))"),
        F.expr("sum(share * (1 - share) * (total - squares / total - (k - 1)))"),
    ).first()
    if excess_variance is None or min(excess_variance, max_excess) <= 1e-9:
        return STRENGTH_RANGE[1]
    return float(np.clip(max_excess / excess_variance - 1, *STRENGTH_RANGE))


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_quality``, ``path_quality`` and ``prior`` to rows of ``host``, ``path``, ``own``.

    ``own`` is a document's probability of being good. To avoid double counting, a path is shrunk
    towards the rest of its host, and a document's ``prior`` is a leave-one-out estimate.
    """
    aggregations = [F.count("*").alias("n"), F.sum("own").alias("good")]
    paths = materialise(scored.groupBy("host", "path").agg(*aggregations))
    hosts = materialise(
        paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    )
    global_rate = hosts.agg(
        F.expr("coalesce((sum(good) + 1) / (sum(n) + 2), 0.5D)")
    ).first()[0]
    host_strength = estimate_prior_strength(hosts, [])
    path_strength = estimate_prior_strength(paths, ["host"])

    def posterior_mean(
        good: str, n: str, prior_mean: Column | float, strength: float
    ) -> Column:
        return (F.expr(good) + strength * prior_mean) / (F.expr(n) + strength)

    sites = skew_join(paths, hosts.toDF("host", "host_n", "host_good"), "host")
    path_prior = posterior_mean(
        "host_good - good", "host_n - n", global_rate, host_strength
    )
    return skew_join(scored, sites, "host", "path").select(
        *scored.columns,
        posterior_mean("host_good", "host_n", global_rate, host_strength).alias(
            "host_quality"
        ),
        posterior_mean("good", "n", path_prior, path_strength).alias("path_quality"),
        posterior_mean("good - own", "n - 1", path_prior, path_strength).alias("prior"),
    )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labelled: int = 100_000,
) -> DataFrame:
    """Score each row of ``docs`` with ``quality``, the posterior probability that it is good.

    ``host`` and ``path`` identify a document's site; see :func:`split_host_and_path`. ``own`` is
    the classifier-only probability, the site columns come from :func:`with_site_priors`, and
    ``kept`` is true when ``quality >= threshold``. The classifier is fitted on at most
    ``max_labelled`` documents, while site statistics use all of them.

    A null text, host or path is treated as an empty string, and texts are never truncated.
    Duplicate rows all count towards site statistics, but only once in training. Null labels and
    ids are excluded from training, and with no labels every document scores 0.5. Other columns
    are ignored, and empty input gives an empty result.
    """
    normalised = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        null_to_empty().alias("text"),
    )
    text_stats = materialise(signals.compute_text_stats(normalised))
    classifier = fit_classifier(text_stats, labels, max_labelled)
    scored = text_stats.select(
        "doc_id", "host", "path", sigmoid(classifier.log_odds()).alias("own")
    )
    log_likelihood_ratio = logit(F.col("own")) - logit(F.lit(classifier.base_rate))
    quality = sigmoid(log_likelihood_ratio + logit(F.col("prior")))
    return with_site_priors(scored).withColumns(
        {"quality": quality, "kept": quality >= threshold}
    )
