"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import to_row_multiset, apply_random_edits, generate_text, table
from tests.support import arrow_table
from trisketch.llm.queries import tokenizer_path

PASSAGE = generate_text(70, 1000)
ITEM = generate_text(30, 1001)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(docs, labels):
        docs_df = table(spark, docs).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
        pq.write_table(
            arrow_table(labels, "doc_id bigint, quality int"),
            tmp_path / "labels.parquet",
        )
        pq.write_table(
            arrow_table([(0, ITEM)], "item_id bigint, text string"),
            tmp_path / "benchmark.parquet",
        )
        return docs_df.dtypes

    return write


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, write_corpus, monkeypatch
):
    clean = [(n, generate_text(100 + 10 * n, n)) for n in range(40)] + [
        (None, generate_text(200, 40))
    ]
    low_quality = [
        (100 + n, generate_text(100 + 40 * n, 100 + n).upper().replace(" ", "!! "))
        for n in range(10)
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1]),
        (201, apply_random_edits(clean[30][1], 2, 0)),
    ]
    shared_passage_docs = [
        (
            300 + n,
            f"{generate_text(150, 300 + n)} {n}{PASSAGE}{n} {generate_text(20, 310 + n)}",
        )
        for n in range(3)
    ]
    contaminated_or_blank = [
        (
            400,
            f"{generate_text(99, 400)} {apply_random_edits(ITEM, 2, 0)} {generate_text(99, 401)}",
        ),
        (500, None),
        (501, ""),
    ]
    labels = [(row[0], 1) for row in clean[:40:2]] + [
        (row[0], 0) for row in low_quality[::2]
    ]
    input_dtypes = write_corpus(
        clean + low_quality + duplicates + shared_passage_docs + contaminated_or_blank,
        labels,
    )
    stage_outputs = []
    original_write = corpus_pipeline.write_table
    monkeypatch.setattr(
        corpus_pipeline,
        "write_table",
        lambda *args: stage_outputs.append(original_write(*args)) or stage_outputs[-1],
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert [df.count() for df in stage_outputs] == [48, 45, 45, 44, 44]
    assert all(df.dtypes == input_dtypes for df in stage_outputs[:-1])
    assert stage_outputs[-2].where("n_chars <> length(text)").isEmpty()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = [
        (doc_id, tuple(tokenizer.encode(text.replace(PASSAGE, "")).ids))
        for doc_id, text in clean + shared_passage_docs
    ]
    assert to_row_multiset(encoded) == Counter(
        (doc_id, len(token_ids), token_ids) for doc_id, token_ids in expected
    )


def test_handles_empty_corpus(spark, tmp_path, write_corpus):
    write_corpus([], [])
    assert not to_row_multiset(corpus_pipeline.run(spark, str(tmp_path)))
