"""Logistic regression on triangle features for link prediction and fake vertex detection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.columns import total
from trisketch.operators.clustering import local_clustering
from trisketch.operators.graph import ENDPOINT_COLUMNS, is_valid_edge
from trisketch.operators.neighbors import add_pair_features
from trisketch.plans.scratch import materialize

# About 1 / HOLDOUT_MODULUS of the labeled examples are held out for evaluation.
HOLDOUT_MODULUS = 5
# Rounding scores masks differences from floating-point summation order and bounds the histogram size.
SCORE_DECIMALS = 6


@dataclass(frozen=True)
class ScoringResult:
    """A model's scored rows, holdout metrics and weights."""

    scores: DataFrame
    quality: DataFrame
    weights: dict[str, float]


def score_pairs(
    edges: DataFrame, pairs: DataFrame, label_col: str, seed: int = 0
) -> ScoringResult:
    """Train on the boolean ``label_col`` of ``pairs`` and add ``held_out`` and ``score`` to each valid pair.

    Duplicates of an unordered pair are assigned to the same split to prevent label leakage.
    """
    n_common = F.col("common_neighbors")
    low_degree = F.col("low_degree")
    high_degree = F.col("high_degree")
    features = {
        "closes_any": n_common > 0,
        "log_common": F.log1p(n_common),
        "jaccard": n_common / F.greatest(low_degree + high_degree - n_common, F.lit(1)),
        "overlap": n_common / F.greatest(low_degree, F.lit(1)),
        "log_low_degree": F.log1p(low_degree),
        "log_high_degree": F.log1p(high_degree),
        "already_joined": F.col("is_edge"),
    }
    examples = add_pair_features(edges, pairs.where(is_valid_edge()))
    return _fit_and_score(
        examples,
        pairs.columns,
        label_col,
        features,
        [F.least(*ENDPOINT_COLUMNS), F.greatest(*ENDPOINT_COLUMNS)],
        seed,
    )


def score_vertices(
    edges: DataFrame, labels: DataFrame, label_col: str, seed: int = 0
) -> ScoringResult:
    """Train on the boolean ``label_col`` of ``labels``, which has one row per ``vertex``.

    Every vertex that has an edge or a row in ``labels`` gets ``held_out`` and ``score``.
    """
    degree = F.col("degree")
    triangles = F.col("triangles")
    features = {
        "isolated": degree == 0,
        "leaf": degree == 1,
        "log_degree": F.log1p(degree),
        "in_no_triangle": triangles == 0,
        "log_triangles": F.log1p(triangles),
        "closed_share": F.col("clustering"),
        "root_closed_share": F.sqrt("clustering"),
    }
    examples = (
        local_clustering(edges)
        .join(labels.select("vertex", label_col), "vertex", "full")
        .fillna(0, ["degree", "triangles", "clustering"])
    )
    return _fit_and_score(
        examples, ["vertex", label_col], label_col, features, [F.col("vertex")], seed
    )


def evaluate_scores(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ``n_rows, n_true, auc, mean_score, true_share``. Ties get half credit in the ROC AUC."""
    score = F.col("score")
    n_true = F.col("n_true")
    n_false = F.col("n_false")
    histogram = scored.groupBy(F.round(score, SCORE_DECIMALS).alias("score")).agg(
        F.count_if(F.col(label_col)).alias("n_true"),
        F.count_if(~F.col(label_col)).alias("n_false"),
    )
    negatives_below = F.sum(n_false).over(Window.orderBy(score)) - n_false / 2
    n_rows = total(n_true + n_false)
    return histogram.withColumn("wins", n_true * negatives_below).agg(
        n_rows.alias("n_rows"),
        total(n_true).alias("n_true"),
        F.try_divide(
            F.sum("wins"), F.sum(n_true).cast("double") * F.sum(n_false)
        ).alias("auc"),
        F.try_divide(F.sum(score * (n_true + n_false)), n_rows).alias("mean_score"),
        F.try_divide(F.sum(n_true), n_rows).alias("true_share"),
    )


def _fit_and_score(
    examples: DataFrame,
    passthrough_cols: Sequence[str],
    label_col: str,
    features: Mapping[str, Column],
    split_keys: Sequence[Column],
    seed: int,
) -> ScoringResult:
    """Hold out a fraction of the labeled examples by hashing ``split_keys``, train on the rest and score all rows."""
    is_labeled = F.col(label_col).isNotNull()
    in_holdout_bucket = (
        F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), *split_keys), F.lit(HOLDOUT_MODULUS)
        )
        == 0
    )
    is_training = is_labeled & ~F.col("held_out")
    feature_exprs = (
        value.cast("double").alias(name) for name, value in features.items()
    )
    table = materialize(
        examples.select(
            *passthrough_cols,
            (is_labeled & in_holdout_bucket).alias("held_out"),
            *feature_exprs
        ),
        n_true=F.count_if(is_training & F.col(label_col)),
        n_false=F.count_if(is_training & ~F.col(label_col)),
    )
    n_true = table.stats["n_true"]
    n_false = table.stats["n_false"]
    if n_true and n_false:
        intercept, weights = _fit(
            table.frame.where(is_training), label_col, list(features)
        )
    else:
        # Training requires both classes, so fall back to the smoothed base rate for every row.
        intercept, weights = log((n_true + 1) / (n_false + 1)), {}
    margin = sum(
        (F.col(name) * weight for name, weight in weights.items()), F.lit(intercept)
    )
    scores = table.frame.select(
        *passthrough_cols,
        "held_out",
        F.round(1 / (1 + F.exp(-margin)), SCORE_DECIMALS).alias("score")
    )
    return ScoringResult(
        scores,
        evaluate_scores(scores.where("held_out"), label_col),
        {"intercept": intercept, **weights},
    )


def _fit(
    train_df: DataFrame, label_col: str, feature_cols: list[str]
) -> tuple[float, dict[str, float]]:
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(
        vectors.select("features", F.col(label_col).cast("double").alias("label"))
    )
    return model.intercept, dict(
        zip(feature_cols, model.coefficients.toArray().tolist())
    )
