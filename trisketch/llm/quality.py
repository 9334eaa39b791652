"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

Each text has a *strength* that is linear in its features, and one text is preferred to another with
probability ``sigmoid`` of the difference of their strengths. The weights are fitted on a bounded sample
of pairs. All documents are then ranked by strength, and those below a quantile are rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.arrays import (
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    run_starts,
)
from trisketch.llm.tasks import apply_text_udf, staged
from trisketch.llm.words import HashedWords, ngram_hashes, hash_words

QUALITY_THRESHOLD = 0.7

_WORD_BUCKETS = 128
_MAX_WORD_LENGTH = 20
_N_RATES = 12
_N_FEATURES = _N_RATES + 256 + _MAX_WORD_LENGTH + _WORD_BUCKETS
_MAX_STRENGTH = 64.0
_BINS_PER_UNIT = 128
_PAIRS_PER_DOCUMENT = 4
_PAIRS_PER_BATCH = 2048

# ASCII character classes: uppercase, lowercase, digits, sentence punctuation and other symbols.
_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
]


@dataclass(frozen=True)
class Ranker:
    """A linear ranker with strength ``features @ weights + bias``. Null and blank texts get the minimum strength."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit_pairs(
        cls,
        features: np.ndarray,
        winners: np.ndarray,
        losers: np.ndarray,
        l2: float = 1e-3,
    ) -> "Ranker":
        """Minimise the logistic loss on ``features[winners] - features[losers]`` by Newton's method."""
        if not len(winners):
            return cls(np.zeros(_N_FEATURES), 0.0)
        # Leave the histogram features unscaled: standardising would amplify the noise in sparse bins.
        scale = np.ones(_N_FEATURES, np.float32)
        scale[:_N_RATES] = features[:, :_N_RATES].std(axis=0) + 0.01
        scaled = features / scale
        weights = np.zeros(_N_FEATURES, np.float32)
        for _ in range(50):
            gradient = l2 * weights
            hessian = l2 * np.eye(_N_FEATURES)
            for pair_indices in np.array_split(
                np.arange(len(winners)), len(winners) // _PAIRS_PER_BATCH + 1
            ):
                differences = (
                    scaled[winners[pair_indices]] - scaled[losers[pair_indices]]
                )
                misrank_prob = (1 - np.tanh(differences @ weights / 2)) / 2
                gradient -= misrank_prob @ differences / len(winners)
                differences *= np.sqrt(misrank_prob * (1 - misrank_prob))[:, None]
                hessian += differences.T @ differences / len(winners)
            step = np.linalg.solve(hessian, gradient)
            weights -= step
            if np.abs(step).max() < 1e-3:
                break
        weights = (weights / scale).astype(np.float64)
        return cls(weights, -float(features.mean(axis=0) @ weights))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 10_000,
        seed: int = 0,
    ) -> "Ranker":
        """Fit on positive/negative pairs drawn from at most ``sample_size`` labelled documents.

        ``labels`` has ``doc_id, quality`` (1 or 0). Null, conflicting and unmatched labels are ignored.
        For a duplicate id, the lexicographically smallest text is used. With no pairs, all texts rank equally.
        """
        require_positive(sample_size=sample_size)
        valid_labels = _get_consistent_labels(labels).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = _sample_per_class(valid_labels, max(sample_size // 2, 1), seed)
        sample = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("good", "doc_id")
            .agg(F.min("text").alias("text"))
            .select(
                "good",
                "doc_id",
                apply_text_udf(docs.sparkSession, _feature_lists, "array<float>").alias(
                    "features"
                ),
            )
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _N_FEATURES)
        )
        is_positive = np.asarray(sample["good"], bool)
        rng = np.random.default_rng(seed)
        n_pairs = (
            _PAIRS_PER_DOCUMENT * max(len(is_positive), 1000)
            if 0 < is_positive.sum() < len(is_positive)
            else 0
        )
        winners, losers = (
            rng.permutation(np.resize(np.flatnonzero(mask), n_pairs))
            for mask in (is_positive, ~is_positive)
        )
        return cls.fit_pairs(features, winners, losers)

    def strength(self, spark: SparkSession) -> Column:
        """Return the strength of each row's full ``text``; no other column is read."""
        return apply_text_udf(spark, self._strengths, "double")

    def _strengths(self, texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        strengths = np.clip(
            (features * self.weights).sum(axis=1) + self.bias,
            1 - _MAX_STRENGTH,
            _MAX_STRENGTH,
        )
        return pa.array(np.where(features[:, 0] > 0, strengths, -_MAX_STRENGTH))


@dataclass(frozen=True)
class QualityClassifier:
    """Rejects texts with a strength below ``cutoff``, the ``quantile`` of the strengths in the fitted corpus."""

    ranker: Ranker
    cutoff: float
    quantile: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        quantile: float | None = None,
        sample_size: int = 10_000,
    ) -> "QualityClassifier":
        """Fit a :class:`Ranker` and set the cutoff at a quantile of the strengths of all ``docs``.

        The default quantile misclassifies the fewest labelled documents. Quantiles are approximated by a
        histogram with a bounded number of narrow bins. Documents in the same bin, including all ties, get
        the same prediction, and blank texts are always rejected.
        """
        if quantile is not None and not 0 <= quantile <= 1:
            raise ValueError(f"quantile must be between 0 and 1, got {quantile!r}")
        ranker = Ranker.fit(docs, labels, sample_size)
        # Cumulative counts: entry i is the number of documents below the upper edge of bin i.
        n_below, positives_below, negatives_below = _strength_histogram(
            docs, labels, ranker
        ).cumsum(axis=1)
        if quantile is not None:
            cutoff_bin = max(
                int(np.searchsorted(n_below, quantile * n_below[-1], "right")) - 1, 0
            )
        elif positives_below[-1] and negatives_below[-1]:
            n_errors = positives_below + negatives_below[-1] - negatives_below
            best_bins = np.flatnonzero(n_errors == n_errors.min())
            cutoff_bin = int(best_bins[len(best_bins) // 2])
        else:
            cutoff_bin = 0
        return cls(
            ranker,
            (cutoff_bin + 1) / _BINS_PER_UNIT - _MAX_STRENGTH,
            float(n_below[cutoff_bin] / max(n_below[-1], 1)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, predicted`` for every row; ``predicted`` is 1 if ``score >= QUALITY_THRESHOLD``.

        Scores increase with strength from 0 to 1, and the cutoff maps to ``QUALITY_THRESHOLD``. Null and blank
        texts get the lowest score. Null and duplicate ``doc_id`` values are preserved; other columns are ignored.
        """
        scored = docs.select("doc_id", self._score(docs.sparkSession).alias("score"))
        return scored.withColumn(
            "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``QUALITY_THRESHOLD``, preserving all columns."""
        return docs.where(self._score(docs.sparkSession) >= QUALITY_THRESHOLD)

    def _score(self, spark: SparkSession) -> Column:
        # The epsilon prevents rounding error from rejecting a strength equal to the cutoff.
        shift = (
            self.cutoff - math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD)) - 1e-12
        )
        return 1 / (1 + F.exp(shift - self.ranker.strength(spark)))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: log word count, repetition and character class rates, and three histograms."""
    data, offsets = flatten_bytes(texts)
    byte_counts = np.zeros((len(texts), 256))
    for row, counts in enumerate(byte_counts):
        counts += np.bincount(data[offsets[row] : offsets[row + 1]], minlength=256)
    byte_freqs = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    words = hash_words(texts)
    lines = hash_words(texts, lambda symbols: symbols == ord("\n"))
    hashes = words.hashes
    rows = offsets_to_row_indices(words.offsets)
    n_words = np.diff(words.offsets)

    def compute_word_freqs(bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            rows * n_bins + bins, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)
        return counts / np.maximum(n_words, 1)[:, None]

    length_freqs = compute_word_freqs(
        np.minimum(words.sizes, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH
    )
    rates = [
        np.log1p(n_words),
        length_freqs[:, :3].sum(axis=1),
        compute_word_freqs(~run_starts(rows, hashes), 2)[:, 1],
        _repeat_rate(words, 1),
        _repeat_rate(words, 3),
        _repeat_rate(lines, 1),
        np.sqrt(byte_freqs[:, ord("\n")]),
        *(byte_freqs[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES),
    ]
    bag_of_words = compute_word_freqs(
        (hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
    )
    return np.column_stack(
        [*rates, *map(np.sqrt, (byte_freqs, length_freqs, bag_of_words))]
    ).astype(np.float32)


def _repeat_rate(tokens: HashedWords, n: int) -> np.ndarray:
    """Return the fraction of each text's tokens that start an n-gram seen earlier in the same text."""
    rows = offsets_to_row_indices(tokens.offsets)
    ngrams = ngram_hashes(tokens.hashes, n)
    in_same_row = rows[: len(ngrams)] == rows[n - 1 :]
    keys = np.sort(
        (rows[: len(ngrams)] << 40 | (ngrams >> 24).view(np.int64))[in_same_row]
    )
    n_repeats = np.bincount(
        keys[~run_starts(keys)] >> 40, minlength=len(tokens.offsets) - 1
    )
    return n_repeats / np.maximum(np.diff(tokens.offsets), 1)


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * _N_FEATURES
    )


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id, good`` for the documents whose labels agree."""
    per_doc = labels.groupBy("doc_id").agg(
        F.min("quality").alias("lowest"), F.max("quality").alias("highest")
    )
    return per_doc.where("doc_id IS NOT NULL AND lowest = highest").selectExpr(
        "doc_id", "lowest > 0 AS good"
    )


def _sample_per_class(labels: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows per class by lowest hash. A prefilter limits the sort to about twice that many."""
    staged_labels = staged(labels, n_good=F.count_if("good"))
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), 2**52) / 2**52
    n_positives = staged_labels.stats["n_good"]
    positives, negatives = (
        staged_labels.frame.where(
            (F.col("good") == label) & (sample_key * n_rows < 2 * size + 50)
        )
        .orderBy(sample_key)
        .limit(size)
        for label, n_rows in (
            (True, n_positives),
            (False, staged_labels.n_rows - n_positives),
        )
    )
    return positives.union(negatives)


def _strength_histogram(
    docs: DataFrame, labels: DataFrame, ranker: Ranker
) -> np.ndarray:
    """Return the total, positive and negative document counts for each strength bin."""
    strength_bin = F.floor(
        (ranker.strength(docs.sparkSession) + _MAX_STRENGTH) * _BINS_PER_UNIT
    )
    binned = (
        docs.select("doc_id", strength_bin.alias("bin"))
        .groupBy("doc_id", "bin")
        .count()
    )
    counts = (
        binned.join(_get_consistent_labels(labels).hint("merge"), "doc_id", "left")
        .groupBy("bin", "good")
        .sum("count")
    )
    histogram = np.zeros((3, int(2 * _MAX_STRENGTH * _BINS_PER_UNIT) + 1), np.int64)
    for bin_index, label, count in counts.collect():
        histogram[:, bin_index] += (
            count,
            count * (label is True),
            count * (label is False),
        )
    return histogram
