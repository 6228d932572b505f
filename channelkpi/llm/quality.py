"""Score document quality with a hierarchical empirical Bayes model.

Each text is first scored independently, using the lower of its text-feature and n-gram fluency
scores. These scores are aggregated over the corpus into a rate of good documents per host and path.
Path rates are shrunk towards the host rate, and host rates towards the corpus rate, with the
shrinkage estimated from the variance between sites. A document's posterior odds are the classifier
odds with the corpus prior replaced by the path rate. Site statistics therefore decide borderline
texts, while sites with few documents have little effect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelkpi.llm.fluency import fit_fluency_model, fluency_log_odds
from channelkpi.llm.rows import filter_kept_documents, row_key
from channelkpi.llm.text_classifier import fit_classifier, with_features
from channelkpi.operators.joins import prepare_skew_join_lookup, join_null_safe
from channelkpi.session import write_parquet

_PRIOR_STRENGTH_BOUNDS = (2.0, 1e9)
_MIN_RATE = 1e-4


@dataclass(frozen=True)
class SiteExpressions:
    """SQL expressions for a document's ``host`` and its ``path`` within that host."""

    host: str
    path: str

    @classmethod
    def from_url(cls, column: str = "url") -> SiteExpressions:
        """Extract the host and top-level directory from a URL. Both are null if it is malformed."""
        return cls(
            f"lower(try_parse_url({column}, 'HOST'))",
            f"regexp_extract(try_parse_url({column}, 'PATH'), '^/([^/]*)/')",
        )

    def columns(self) -> list[Column]:
        """Return ``host`` and ``path`` as string columns."""
        return [
            F.expr(sql).cast("string").alias(name) for name, sql in vars(self).items()
        ]


@dataclass(frozen=True)
class Prior:
    """The corpus rate of good documents, and the host and path prior strengths as pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def score_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    site_exprs: SiteExpressions,
    threshold: float = 0.5,
    max_examples: int = 100_000,
) -> DataFrame:
    """Score ``docs_df`` (``doc_id``, ``text``) with a model trained on ``labels_df``.

    ``labels_df`` has ``doc_id`` and ``quality`` (0 or 1). The result has ``doc_id``, ``text_score``
    (the classifier probability), ``host_rate``, ``path_rate``, the posterior ``score``, ``kept``
    (``score >= threshold``) and ``row_key``. The classifier is trained on at most ``max_examples``
    labelled rows; site statistics cover the whole corpus.

    Null, empty and blank texts score 0 and are excluded from site statistics. Texts are never
    truncated. A null host or path forms its own group. Null labels are ignored and multiple labels
    for an id are averaged; if there are no labels, every text with words is kept. Each input row
    produces one output row, including duplicates and null ids. Identical texts from the same site
    get the same score, and the threshold is inclusive. Other columns are not read. Empty input
    produces an empty result.
    """
    site_cols = site_exprs.columns()
    avg_labels_df = prepare_skew_join_lookup(
        labels_df.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    )
    positives_df = (
        avg_labels_df.filter("label > 0.5")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    fluency_model = fit_fluency_model(
        docs_df.join(F.broadcast(positives_df.select("doc_id")), "doc_id", "left_semi")
    )
    texts_df = docs_df.select("doc_id", "text", *site_cols, row_key(*site_cols))
    features_df = write_parquet(with_features(texts_df, fluency_model))
    has_words = F.col("log_words") > 0
    classifier = fit_classifier(
        features_df.filter(has_words).join(avg_labels_df, "doc_id"), max_examples
    )

    min_log_odds = F.least(classifier.log_odds(), fluency_log_odds())
    log_odds = F.when(has_words, min_log_odds).alias("log_odds")
    scored_df = with_site_posteriors(
        features_df.select("doc_id", "host", "path", "row_key", log_odds)
    )
    is_kept = (F.col("score") >= threshold).alias("kept")
    return scored_df.select(
        "doc_id", "text_score", "host_rate", "path_rate", "score", is_kept, "row_key"
    )


def drop_low_quality(
    docs_df: DataFrame, labels_df: DataFrame, site_exprs: SiteExpressions
) -> DataFrame:
    """Return the rows that `score_quality` marks as ``kept``, with all their columns."""
    return filter_kept_documents(
        docs_df,
        score_quality(docs_df, labels_df, site_exprs),
        row_key(*site_exprs.columns()),
    )


def with_site_posteriors(predictions_df: DataFrame) -> DataFrame:
    """Add ``text_score``, ``host_rate``, ``path_rate`` and ``score`` to any classifier's output.

    ``predictions_df`` has ``host``, ``path`` and ``log_odds``; null log-odds score 0. Site rates
    are leave-one-out, so a document's own prediction is not counted twice.
    """
    predictions_df = predictions_df.withColumn(
        "text_score", _sigmoid(F.col("log_odds"))
    )
    path_stats_df = prepare_skew_join_lookup(
        predictions_df.groupBy("host", "path").agg(
            F.expr("double(count(text_score)) AS path_count"),
            F.expr("nvl(sum(text_score), 0) AS path_sum"),
            F.expr("nvl(sum(text_score * text_score), 0) AS path_squares"),
        )
    )
    host_stats_df = prepare_skew_join_lookup(
        path_stats_df.groupBy("host").agg(
            F.expr("sum(path_count) AS host_count"),
            F.expr("sum(path_sum) AS host_sum"),
            F.expr("sum(path_squares) AS host_squares"),
            F.expr("count_if(path_count > 0) AS paths"),
            F.expr("sum(path_count * path_count) AS count_squares"),
            F.expr("sum(try_divide(path_sum * path_sum, path_count)) AS path_fit"),
        )
    )
    prior = _estimate_prior(host_stats_df)

    own_score = F.zeroifnull("text_score")
    own_count = F.isnotnull("text_score").cast("int")

    def smoothed_rate(level: str, prior_rate: Column, strength: float) -> Column:
        smoothed_sum = F.col(f"{level}_sum") - own_score + strength * prior_rate
        return smoothed_sum / (F.col(f"{level}_count") - own_count + strength)

    host_rate = smoothed_rate("host", F.lit(prior.rate), prior.host_strength)
    path_rate = smoothed_rate("path", host_rate, prior.path_strength)
    posterior_log_odds = F.col("log_odds") + (
        _logit(path_rate) - _logit(F.lit(prior.rate))
    )
    joined_df = join_null_safe(
        join_null_safe(predictions_df, path_stats_df, ["host", "path"]),
        host_stats_df,
        ["host"],
    )
    return joined_df.select(
        *predictions_df.drop("text_score").columns,
        own_score.alias("text_score"),
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        F.zeroifnull(_sigmoid(posterior_log_odds)).alias("score"),
    )


def _estimate_prior(host_stats_df: DataFrame) -> Prior:
    """Estimate the prior from document, path and host variance components (nested ANOVA)."""
    terms = {
        "documents": "host_count",
        "paths": "paths",
        "hosts": "sign(host_count)",
        "good": "host_sum",
        "squares": "host_squares",
        "path_fit": "path_fit",
        "host_fit": "try_divide(host_sum * host_sum, host_count)",
        "path_pairs": "count_squares",
        "host_pairs": "host_count * host_count",
        "path_pairs_per_host": "try_divide(count_squares, host_count)",
    }
    sum_exprs = [f"nvl(sum({sql}), 0) AS {name}" for name, sql in terms.items()]
    sums = host_stats_df.selectExpr(*sum_exprs).first()
    num_docs = max(sums.documents, 1)

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(sum_of_squares, 0) / dof if dof > 0.5 else 0.0

    within_path_var = estimate_variance(
        sums.squares - sums.path_fit, num_docs - sums.paths
    )
    between_path_var = estimate_variance(
        sums.path_fit - sums.host_fit - (sums.paths - sums.hosts) * within_path_var,
        num_docs - sums.path_pairs_per_host,
    )
    path_contribution = (
        sums.path_pairs_per_host - sums.path_pairs / num_docs
    ) * between_path_var
    between_host_var = estimate_variance(
        sums.host_fit
        - sums.good**2 / num_docs
        - (sums.hosts - 1) * within_path_var
        - path_contribution,
        num_docs - sums.host_pairs / num_docs,
    )

    def prior_strength(between_var: float) -> float:
        lower, upper = _PRIOR_STRENGTH_BOUNDS
        return (
            min(max(within_path_var / between_var, lower), upper)
            if between_var
            else upper
        )

    return Prior(
        sums.good / num_docs,
        prior_strength(between_host_var),
        prior_strength(between_path_var),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(rate: Column) -> Column:
    clipped_rate = F.greatest(F.least(rate, F.lit(1 - _MIN_RATE)), F.lit(_MIN_RATE))
    return F.log(clipped_rate / (1 - clipped_rate))
