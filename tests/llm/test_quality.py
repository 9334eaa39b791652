"""Tests for the quality classifier on held-out labels and edge-case inputs."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests import brute
from tests.llm.support import EDGE_CASE_TEXTS, to_row_multiset, generate_text, table
from tests.support import read_table_rows, rows
from trisketch.llm import queries
from trisketch.llm.quality import (
    QUALITY_THRESHOLD,
    QualityClassifier,
    Ranker,
    extract_text_features,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def corrupt_text(text: str, fraction: float) -> str:
    """Simulate low-quality text by uppercasing a fraction of the words and appending "!!" to them."""
    words = text.split()
    return " ".join(
        f"{word.upper()}!!" if index < fraction * len(words) else word
        for index, word in enumerate(words)
    )


CORPUS = [
    (doc_id, corrupt_text(generate_text(60, doc_id), doc_id % 4 == 0))
    for doc_id in range(100, 200)
]
LABEL_ROWS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 160)]


def test_ranker_learns_from_pairwise_preferences():
    rng = np.random.default_rng(0)
    noise_levels = rng.random(300)
    features = extract_text_features(
        pa.array(
            [
                corrupt_text(generate_text(80, seed), noise)
                for seed, noise in enumerate(noise_levels)
            ]
        )
    )
    pairs = rng.integers(200, size=(2, 2000))
    winners, losers = np.where(
        noise_levels[pairs[0]] < noise_levels[pairs[1]], pairs, pairs[::-1]
    )
    scores = features[200:] @ Ranker.fit_pairs(features, winners, losers).weights
    assert np.corrcoef(scores, noise_levels[200:])[0, 1] < -0.95


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a b c", "a b c a b c", "c"]
    assert np.array_equal(
        extract_text_features(pa.array(texts)),
        np.vstack([extract_text_features(pa.array([t])) for t in texts]),
    )


def test_handles_edge_case_rows_and_labels(spark):
    extra_rows = [
        (None, generate_text(60, 1)),
        *[(300, generate_text(60, 2))] * 2,
        (301, f"{generate_text(60, 3)} {corrupt_text(generate_text(99_000, 4), 1)}"),
    ]
    docs_df = table(spark, [*CORPUS, *enumerate(EDGE_CASE_TEXTS), *extra_rows])
    labels = [
        *LABEL_ROWS,
        *LABEL_ROWS[:9],
        (None, 0),
        (170, None),
        (171, 0),
        (171, 1),
        (999, 0),
    ]
    classifier = QualityClassifier.fit(
        docs_df, table(spark, labels, LABELS_SCHEMA), sample_size=40
    )
    scored = rows(classifier.score(docs_df).select("doc_id", "predicted", "score"))
    assert len(scored) == docs_df.count() and all(
        0 <= score <= 1 and predicted == (score >= QUALITY_THRESHOLD)
        for _, predicted, score in scored
    )
    predictions = {doc_id: predicted for doc_id, predicted, _ in scored}
    assert all(predictions[doc_id] == (doc_id % 4 > 0) for doc_id, _ in CORPUS)
    assert [predictions[doc_id] for doc_id in (0, 1, 2, None, 300, 301)] == [
        0,
        0,
        0,
        1,
        1,
        0,
    ]
    accepted_df = classifier.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert rows(accepted_df.select("doc_id")) == [
        (doc_id,) for doc_id, predicted, _ in scored if predicted
    ]


def test_explicit_quantile_is_computed_over_all_documents(spark):
    docs_df = table(spark, CORPUS)
    classifier = QualityClassifier.fit(
        docs_df, table(spark, LABEL_ROWS, LABELS_SCHEMA), quantile=0.6
    )
    assert 0.5 < classifier.quantile <= 0.6
    assert classifier.accepted(docs_df).count() == round(
        100 * (1 - classifier.quantile)
    )


@pytest.mark.parametrize("labels", [[], [(100, 0), (101, 0)]])
def test_rejects_only_blank_texts_without_preference_pairs(spark, labels):
    docs_df = table(spark, [*CORPUS, (1, None)])
    assert QualityClassifier.fit(docs_df, table(spark, labels, LABELS_SCHEMA)).accepted(
        docs_df
    ).count() == len(CORPUS)


def test_handles_empty_input(spark):
    assert not to_row_multiset(
        QualityClassifier.fit(
            table(spark, []), table(spark, LABEL_ROWS, LABELS_SCHEMA)
        ).score(table(spark, []))
    )


def test_quality_scores_query_on_held_out_labels(spark, medium_archive):
    scored = rows(queries.quality_scores(spark, medium_archive))
    doc_ids = sorted(row[0] for row in read_table_rows(medium_archive, "documents"))
    assert [row[:2] for row in scored] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in doc_ids
    ]
    labels = {
        doc_id: quality
        for doc_id, quality, _ in read_table_rows(medium_archive, "labels")
    }
    holdout = {
        doc_id: (score, predicted)
        for doc_id, held_out, score, predicted in scored
        if held_out and doc_id in labels
    }
    assert not holdout.keys() & {
        row[0] for row in rows(queries.read_training_labels(spark, medium_archive))
    }
    assert (
        np.mean(
            [predicted == labels[doc_id] for doc_id, (_, predicted) in holdout.items()]
        )
        > 0.97
    )
    assert (
        brute.area_under_curve(
            [(score, labels[doc_id] == 1) for doc_id, (score, _) in holdout.items()]
        )
        > 0.99
    )
