"""Store a tokenized corpus as binary shards that support random access without decoding adjacent tokens.

A corpus is a directory. ``shards/`` contains the shard files, numbered in document order.
``manifest/`` is a Parquet table with each file's name, first position and size; it is written last.
The shard layout is little-endian::

    8-byte magic "TOKDAC01", then as i64: writer partition id, shard number within it, document count, token count
    i64 id per document, i64 id validity flag per document, i64 offset per document plus the end offset
    the token ids as directly addressable codes, followed by a line feed
"""

import struct
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trisketch.arguments import require_positive
from trisketch.functions.arrays import (
    as_python,
    to_binary_array,
    sizes_to_offsets,
    slice_by_size,
)
from trisketch.llm import addressable
from trisketch.llm.tasks import (
    Batches,
    map_batches,
    read_model_file,
    split_batches,
    text_or_empty,
)
from trisketch.llm.words import WordCache, split_words
from trisketch.plans.joins import fits_broadcast, lookup_join, pruning_filter
from trisketch.plans.scratch import materialize
from trisketch.sources.files import require_path_absent

_MAGIC = b"TOKDAC01"
_HEADER = struct.Struct("<8s4q")
_MANIFEST_SCHEMA = "file string, first_token long, n_tokens long, n_docs long"
_POSITIONS_PER_PAGE = 2**20
_WORDS_PER_CALL = 256


class TextEncoder:
    """Wraps a ``tokenizers`` tokenizer with special tokens, truncation and padding disabled.

    Set ``by_word`` if the tokenizer drops whitespace and tokenizes each word independently. Each distinct
    word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: bytes, by_word: bool = False):
        self._definition = definition
        self._by_word = by_word

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, by_word: bool = False
    ) -> "TextEncoder":
        return cls(read_model_file(spark, path), by_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return self._memo.expand(split_words(texts), self._encode_words)
        return pa.array(map(self._ids, as_python(texts)), pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in batches, using character offsets to split the token ids by word."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            line = b" ".join(words[start : start + _WORDS_PER_CALL]).decode()
            if not unicodedata.is_normalized("NFKC", line):
                # Offsets are unreliable when normalization merges or reorders characters.
                yield from (
                    array("i", self._ids(word)).tobytes() for word in line.split(" ")
                )
                continue
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            word_starts = sizes_to_offsets([len(word) + 1 for word in line.split(" ")])
            byte_offsets = 4 * np.searchsorted(
                [end for _, end in encoding.offsets], word_starts, "right"
            )
            packed = array("i", encoding.ids).tobytes()
            yield from (
                packed[begin:end] for begin, end in pairwise(byte_offsets.tolist())
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    def __reduce__(self):
        return TextEncoder, (self._definition, self._by_word)


class TokenShard:
    """A shard file backed by bytes or a memory map. ``tokens.take(positions)`` provides random access."""

    def __init__(self, buffer):
        magic, self.writer, self.number, n_docs, self.n_tokens = _HEADER.unpack_from(
            buffer
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        index = np.frombuffer(buffer, "<i8", 3 * n_docs + 1, _HEADER.size)
        self.doc_ids = pa.array(index[:n_docs], mask=index[n_docs : 2 * n_docs] == 0)
        self.offsets = index[2 * n_docs :]
        self.tokens = addressable.AddressableCodes(buffer, _HEADER.size + index.nbytes)

    @staticmethod
    def serialize(
        writer_id: int, shard_number: int, docs: pa.Table, eos_id: int
    ) -> bytes:
        """Serialize ``docs``, with columns ``doc_id, ids``, to a shard, appending ``eos_id`` to each document."""
        doc_ids = docs["doc_id"].combine_chunks()
        offsets = sizes_to_offsets(pc.list_value_length(docs["ids"]).to_numpy() + 1)
        tokens = np.empty(offsets[-1], np.uint32)
        n_filled = 0
        for ids in docs["ids"].chunks:
            doc_ends = sizes_to_offsets(ids.value_lengths().to_numpy())[1:]
            ids_with_eos = np.insert(
                ids.flatten().to_numpy().view(np.uint32), doc_ends, eos_id
            )
            tokens[n_filled : n_filled + len(ids_with_eos)] = ids_with_eos
            n_filled += len(ids_with_eos)
        index = np.concatenate(
            [doc_ids.fill_null(0), doc_ids.is_valid().cast(pa.int64()), offsets]
        )
        header = _HEADER.pack(
            _MAGIC, writer_id, shard_number, len(doc_ids), len(tokens)
        )
        return header + index.astype("<i8").tobytes() + addressable.encode(tokens)


@dataclass(frozen=True)
class TokenFiles:
    """A stored tokenized corpus. Positions are zero-based token offsets across all documents."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: TextEncoder,
        eos_id: int,
        tokens_per_file: int = 2**22,
    ) -> "TokenFiles":
        """Tokenize every row, append ``eos_id``, and write the token ids to a new directory in ascending ``doc_id`` order.

        A null or empty text encodes to just ``eos_id``. Null ids sort last, and rows with duplicate ids
        are all written, ordered by text hash. Documents are never split, so a file may exceed
        ``tokens_per_file``. Other columns are ignored, and empty input produces an empty corpus.
        """
        require_positive(tokens_per_file=tokens_per_file)
        require_path_absent(docs.sparkSession, folder)
        broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

        def encode_shards(batches: Batches) -> Batches:
            encoded = (
                (batch["doc_id"], broadcast_encoder.value.encode(batch["text"]))
                for batch in split_batches(batches)
            )
            for shard_number, shard_docs in enumerate(
                _split_into_shards(encoded, tokens_per_file)
            ):
                content = TokenShard.serialize(
                    TaskContext.get().partitionId(), shard_number, shard_docs, eos_id
                )
                yield pa.record_batch({"content": [content]})

        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        rows = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        # The text sink writes each value's bytes unchanged and commits only the files of successful tasks.
        contents = map_batches(sorted_rows, encode_shards, "content binary").select(
            F.col("content").cast("string")
        )
        contents.write.options(maxRecordsPerFile=1, compression="none").text(
            f"{folder}/shards"
        )
        corpus = cls(docs.sparkSession, folder)
        corpus._locate_files().write.parquet(f"{folder}/manifest")
        return corpus

    def manifest(self) -> DataFrame:
        """Return ``file, first_token, n_tokens, n_docs`` for each shard."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each document; ``ids`` holds little-endian 32-bit integers."""
        shards = self._with_contents(self.manifest().select("file", "first_token"))
        return map_batches(
            shards,
            _read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, requests: DataFrame) -> DataFrame:
        """Return ``position, doc_id, token_id`` for each distinct, in-range ``position`` in ``requests``."""
        page = F.expr(f"position div {_POSITIONS_PER_PAGE}").alias("page")
        page_range_expr = f"sequence(first_token div {_POSITIONS_PER_PAGE}, (first_token + n_tokens) div {_POSITIONS_PER_PAGE})"
        pages = (
            self.manifest()
            .select(
                F.explode(F.expr(page_range_expr)).alias("page"),
                F.struct("file", "first_token", "n_tokens").alias("at"),
            )
            .groupBy("page")
            .agg(F.collect_list("at").alias("files"))
        )
        positions = (
            requests.select(F.col("position").cast("long"))
            .distinct()
            .select("position", page)
        )
        matching_files = F.filter(
            "files",
            lambda shard: (F.col("position") - shard.first_token).between(
                0, shard.n_tokens - 1
            ),
        )
        positions_with_file = lookup_join(
            positions, materialize(pages), ["page"], "inner"
        ).select("position", F.inline(matching_files))
        # Positions are distinct, so each collected list is bounded by the file's token count.
        positions_by_file = positions_with_file.groupBy("file", "first_token").agg(
            F.collect_list("position").alias("positions")
        )
        return map_batches(
            self._with_contents(positions_by_file),
            _read_tokens,
            "position long, doc_id long, token_id long",
        )

    def _with_contents(self, file_refs: DataFrame) -> DataFrame:
        """Join each ``file`` to its ``content``. When only a few files are referenced, the rest are pruned from the scan."""
        refs_table = materialize(file_refs)
        files = self._files().where(
            pruning_filter(refs_table.frame.select("file"))("file")
        )
        return files.join(
            (
                F.broadcast(refs_table.frame)
                if fits_broadcast(refs_table)
                else refs_table.frame.hint("merge")
            ),
            "file",
        )

    def _files(self) -> DataFrame:
        files = (
            self.spark.read.format("binaryFile")
            .load(f"{self.folder}/shards")
            .where(F.col("length") > 0)
        )
        return files.select(F.col("_metadata.file_name").alias("file"), "content")

    def _locate_files(self) -> DataFrame:
        """Build the manifest with a two-level prefix sum of token counts: within each writer task, then across tasks."""
        schema = "file string, writer long, number long, n_tokens long, n_docs long"
        headers = materialize(map_batches(self._files(), _read_headers, schema)).frame
        writer_totals = headers.groupBy("writer").agg(F.sum("n_tokens").alias("total"))
        writer_offset = F.sum("total").over(Window.orderBy("writer")) - F.col("total")
        local_offset = F.sum("n_tokens").over(
            Window.partitionBy("writer").orderBy("number")
        ) - F.col("n_tokens")
        with_offsets = headers.join(
            writer_totals.select("writer", writer_offset.alias("shift")), "writer"
        )
        return with_offsets.select(
            "file",
            (F.col("shift") + local_offset).alias("first_token"),
            "n_tokens",
            "n_docs",
        )


def _split_into_shards(
    encoded: Iterator[tuple[pa.Array, pa.ListArray]], tokens_per_file: int
) -> Iterator[pa.Table]:
    """Regroup ``doc_id, ids`` batches into shards of about ``tokens_per_file`` tokens without copying."""
    buffered = pa.table(
        {"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))}
    )
    for doc_ids, ids in encoded:
        buffered = pa.concat_tables(
            [buffered, pa.table([doc_ids, ids], buffered.column_names)]
        )
        *full_slices, remainder = slice_by_size(
            pc.list_value_length(buffered["ids"]).to_numpy() + 1, tokens_per_file
        )
        yield from (buffered[row_slice] for row_slice in full_slices)
        buffered = buffered[remainder]
    if len(buffered):
        yield buffered


def _open_shards(batches: Batches) -> Iterator[tuple[dict[str, pa.Scalar], TokenShard]]:
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.column_names, values))
            yield row, TokenShard(row["content"].as_py())


def _read_headers(batches: Batches) -> Batches:
    for row, shard in _open_shards(batches):
        header = (
            row["file"].as_py(),
            shard.writer,
            shard.number,
            shard.n_tokens,
            len(shard.doc_ids),
        )
        yield pa.record_batch(
            [[value] for value in header],
            ["file", "writer", "number", "n_tokens", "n_docs"],
        )


def _read_documents(batches: Batches) -> Batches:
    for row, shard in _open_shards(batches):
        ids = to_binary_array(
            shard.tokens.to_array().astype("<u4", copy=False).view(np.uint8),
            4 * shard.offsets,
        )
        starts = row["first_token"].as_py() + shard.offsets[:-1]
        columns = [shard.doc_ids, starts, np.diff(shard.offsets), ids.cast(pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_tokens(batches: Batches) -> Batches:
    for row, shard in _open_shards(batches):
        positions = row["positions"].values.to_numpy()
        local_positions = positions - row["first_token"].as_py()
        doc_ids = shard.doc_ids.take(
            np.searchsorted(shard.offsets, local_positions, "right") - 1
        )
        tokens = shard.tokens.take(local_positions).astype(np.int64)
        yield pa.record_batch(
            [positions, doc_ids, tokens], ["position", "doc_id", "token_id"]
        )
