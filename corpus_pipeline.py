"""Convert raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names.
Texts are never truncated, rows with a null id are processed normally, and every stage accepts empty
input. Duplicate rows are treated identically until deduplication keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.bpe import BytePairModel, encode_texts
from trisketch.llm.contamination import drop_contaminated
from trisketch.llm.jaccard import JaccardJoin
from trisketch.llm.quality import QualityClassifier
from trisketch.llm.queries import (
    read_corpus_table,
    tokenizer_path,
    read_training_labels,
)
from trisketch.llm.repeats import without_repeats
from trisketch.plans.scratch import resolve_output_path, scratch_scope
from trisketch.sources.files import write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts. Without usable labels, only null and blank texts are dropped."""
    return QualityClassifier.fit(docs, read_training_labels(spark, sf_dir)).accepted(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group of exact or near duplicates. Blank texts never count as duplicates."""
    return JaccardJoin(docs).first_of_each_component()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring, drop documents left blank, and update ``n_chars``."""
    cleaned = without_repeats(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id, n_tokens, ids``. Null and empty texts produce no tokens."""
    encoded = encode_texts(
        docs, BytePairModel.read(spark, tokenizer_path("byte_bpe_50k.json"))
    )
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(
                stage(spark, docs, sf_dir), resolve_output_path(spark, name)
            )
    return docs
