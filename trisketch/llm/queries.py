"""Predefined corpus jobs. Each applies one operator to a whole table ``<data_dir>/<name>.parquet``.

Vocabulary files are read from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm.bpe import BytePairModel, encode_and_decode
from trisketch.llm.contamination import find_contamination
from trisketch.llm.extraction import extract_main_text
from trisketch.llm.hamming import nearest_codes, sign_code
from trisketch.llm.jaccard import JaccardJoin
from trisketch.llm.licenses import scan_licenses
from trisketch.llm.quality import QualityClassifier
from trisketch.llm.repeats import remove_repeats
from trisketch.llm.token_counts import LongestMatchAutomaton, count_tokens
from trisketch.llm.token_files import TextEncoder, TokenFiles
from trisketch.plans.scratch import resolve_output_path
from trisketch.sources.tables import table_path

END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{tokenizer_dir.rstrip('/')}/{name}"


def is_held_out() -> Column:
    """Return true for the 25% of documents held out for evaluation, and false for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page: ``page_id, url, text, n_chars, path``."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their 5-word shingles: ``doc_id, n_shingles, component_id``."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document: ``doc_id, licenses, sentences, n_unknown``."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items that appear in documents: ``doc_id, item_id, n_words, edit_distance, end_word``."""
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by sign bits: ``query_id, rank, vec_id, distance``."""
    codes = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code("embedding").alias("code")
    )
    return nearest_codes(codes.where(F.col("vec_id") % 20 == 0), codes, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels and score every document: ``doc_id, held_out, score, predicted``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = QualityClassifier.fit(docs, read_training_labels(spark, data_dir)).score(
        docs
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read them back: ``doc_id, start, n_tokens, ids_crc32``."""
    encoder = TextEncoder.read(spark, tokenizer_path("word_bpe_49k.json"), by_word=True)
    docs = read_corpus_table(spark, data_dir, "documents")
    files = TokenFiles.write(
        docs, resolve_output_path(spark, "tokens"), encoder, END_OF_DOCUMENT
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    model = BytePairModel.read(spark, tokenizer_path("byte_bpe_50k.json"))
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word pieces in every document: ``doc_id, n_words, n_tokens, n_unknown``."""
    automaton = LongestMatchAutomaton.read(spark, tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), automaton)
