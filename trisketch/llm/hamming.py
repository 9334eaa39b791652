"""Exact nearest-neighbour search on binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` segments, each with its own hash table. Two codes that differ in at most ``d``
bits differ in at most ``d // m`` bits in some segment. The search therefore increases the radius one
segment at a time: after step ``d`` it has verified every code within distance ``d``, and it stops as soon
as the k-th smallest distance is at most ``d``.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each (shard, block)
pair is searched independently, and Spark merges the per-shard results.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    run_starts,
)
from trisketch.llm.tasks import prepare_workers, staged
from trisketch.plans.joins import select_hot_keys, salted_join
from trisketch.plans.windows import top_k_per_group
from trisketch.plans.workers import shuffle_partitions

_CELLS_PER_PASS = 2**20


def sign_code(vector: Column | str) -> Column:
    """Encode each component as one bit: 1 if positive, else 0 (including null and NaN). Empty vectors yield null."""

    def hex_byte(index: Column) -> Column:
        is_set = (
            F.nanvl(F.get(vector, index * 8 + bit), F.lit(0.0)) > 0 for bit in range(8)
        )
        return F.lpad(
            F.hex(
                sum(
                    F.when(flag, 128 >> bit).otherwise(0)
                    for bit, flag in enumerate(is_set)
                )
            ),
            2,
            "0",
        )

    byte_indexes = F.sequence(F.lit(0), F.shiftright(F.array_size(vector) - 1, 3))
    return F.when(
        F.array_size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_indexes, hex_byte), "")),
    )


def nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_rows: int = 2**14,
    block_rows: int = 2**10,
) -> DataFrame:
    """Return the ``k`` nearest ``corpus`` rows for each query as ``query_id, rank, vec_id, distance``.

    Both inputs must have ``vec_id, code``. The metric is Hamming distance, with shorter codes zero-padded.
    Ties are broken by lowest ``vec_id``, and a query that is in the corpus matches itself. Rows with
    a null id or code are dropped, both inputs are deduplicated, and other columns are ignored.
    """
    require_positive(k=k, shard_rows=shard_rows, block_rows=block_rows)
    spark = corpus.sparkSession
    prepare_workers(spark)
    queries, corpus = (
        df.select(F.col("vec_id").cast("long"), "code").dropna().distinct()
        for df in (queries, corpus)
    )
    # Only the k lowest ids per code can appear in a result, and each distinct query code is searched once.
    indexed = staged(
        top_k_per_group(corpus, [F.col("vec_id")], k, by=["code"]).drop("place")
    )
    query_counts = staged(queries.groupBy("code").count())
    n_shards = indexed.n_rows // shard_rows + 1
    n_blocks = query_counts.n_rows // block_rows + 1

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("code"), n_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(
            shuffle_partitions(spark), "shard", "block"
        ).groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    blocks = replicate_and_group(
        query_counts.frame.select("code"), "block", n_blocks, "shard", n_shards
    )
    shards = replicate_and_group(indexed.frame, "shard", n_shards, "block", n_blocks)
    candidates = blocks.cogroup(shards).applyInArrow(
        search, "code binary, vec_id long, distance int"
    )
    top_matches = top_k_per_group(
        candidates, [F.col("distance"), F.col("vec_id")], k, by=["code"]
    )
    query_codes = queries.withColumnRenamed("vec_id", "query_id")
    joined = salted_join(
        query_codes,
        top_matches,
        ["code"],
        select_hot_keys(query_counts.frame, ["code"], "count"),
    )
    return joined.select("query_id", F.col("place").alias("rank"), "vec_id", "distance")


class MultiIndexHash:
    """Per-segment hash tables over ``codes``, a byte matrix with one code per row."""

    def __init__(self, codes: np.ndarray):
        self._size = len(codes)
        self._n_bits = 8 * codes.shape[1]
        # Use roughly one bucket per code to balance probing cost against verification cost.
        n_segments = -(-self._n_bits // min(max(self._size.bit_length(), 4), 16))
        self._segment_bits = np.array_split(np.arange(self._n_bits), n_segments)
        self._words = _to_uint64_words(codes)
        self._tables = [
            (
                np.argsort(values, kind="stable"),
                sizes_to_offsets(np.bincount(values, minlength=2 ** len(bits))),
            )
            for bits, values in zip(self._segment_bits, self._segments(codes))
        ]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indexes of each query's ``k`` nearest codes, breaking ties by lowest index."""
        k = min(k, self._size)
        sentinel = (self._n_bits + 1) * self._size
        top_k = np.full((len(queries), k), sentinel)
        words = _to_uint64_words(queries)
        segments = self._segments(queries)
        pending = np.arange(len(queries))
        for search_distance in range(self._n_bits + 1):
            radius, segment = divmod(search_distance, len(self._tables))
            for query, row in self._probe(segment, radius, pending, segments[segment]):
                distances = sum(
                    np.bitwise_count(a[query] ^ b[row]).astype(int)
                    for a, b in zip(words, self._words)
                )
                _merge_top_k(top_k, query, distances * self._size + row)
            pending = pending[top_k[pending, -1] // self._size > search_distance]
            if not len(pending):
                break
        return np.divmod(top_k, self._size)

    def _segments(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes, axis=1)
        return [
            bits[:, positions] @ (1 << np.arange(len(positions)))
            for positions in self._segment_bits
        ]

    def _probe(
        self, segment: int, radius: int, queries: np.ndarray, segment_values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) index pairs that differ in exactly ``radius`` bits of ``segment``."""
        rows, offsets = self._tables[segment]
        masks = _bit_flip_masks(len(self._segment_bits[segment]), radius)
        for batch in np.array_split(
            queries, len(queries) * len(masks) // _CELLS_PER_PASS + 1
        ):
            buckets = segment_values[batch, None] ^ masks
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - offsets[buckets]
            totals = sizes.sum(axis=1)
            for part in slice_by_size(totals, _CELLS_PER_PASS):
                yield np.repeat(batch[part], totals[part]), rows[
                    concat_ranges(starts[part].ravel(), sizes[part].ravel())
                ]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    distances = rows = np.empty((0, 0), np.int64)
    shard = shard.sort_by("vec_id")
    if block.num_rows and shard.num_rows:
        data, offsets = flatten_bytes(
            pa.concat_arrays([*block["code"].chunks, *shard["code"].chunks])
        )
        data_mask = (
            np.arange(max(np.diff(offsets).max(), 1)) < np.diff(offsets)[:, None]
        )
        codes = np.zeros(data_mask.shape, np.uint8)
        codes[data_mask] = data
        distances, rows = MultiIndexHash(codes[block.num_rows :]).nearest(
            codes[: block.num_rows], k
        )
    query_rows = np.repeat(np.arange(len(rows)), rows.shape[1])
    columns = [
        block["code"].take(query_rows),
        shard["vec_id"].take(rows.ravel()),
        distances.ravel().astype(np.int32),
    ]
    return pa.table(columns, ["code", "vec_id", "distance"])


def _merge_top_k(top_k: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Merge ``values`` into the given ``rows`` of ``top_k`` in place, keeping rows sorted and skipping duplicates."""
    is_better = values < top_k[rows, -1]
    affected_rows = np.unique(rows[is_better])
    k = top_k.shape[1]
    rows = np.concatenate([np.repeat(affected_rows, k), rows[is_better]])
    values = np.concatenate([top_k[affected_rows].ravel(), values[is_better]])
    order = np.lexsort((values, rows))
    order = order[run_starts(rows[order], values[order])]
    rows, values = rows[order], values[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_k[rows[ranks < k], ranks[ranks < k]] = values[ranks < k]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Pack the codes into 64-bit words, returning an array of shape ``(n_words, n_codes)``."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64).T.copy()


@cache
def _bit_flip_masks(n_bits: int, radius: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(2**n_bits)) == radius)
