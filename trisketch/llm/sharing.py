"""Find shingles that occur in multiple sets without shuffling one row per shingle.

Shingles are shuffled twice as packed arrays: first bucketed by shingle hash to count their owners, and
then, if they have more than one, bucketed by owner. Bucket size is bounded. Hot shingles would skew their
buckets, so they are salted across all buckets and ranked by an estimated count.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.arrays import to_list_array, run_starts, fibonacci_hash
from trisketch.llm.shingles import contains
from trisketch.llm.tasks import Batches, map_batches
from trisketch.plans.joins import select_hot_keys, rows_per_key, sample_by_hash
from trisketch.plans.workers import map_groups, shuffle_partitions

_PACKED_BUCKETS_SCHEMA = "bucket int, entries binary"
_SAMPLES_PER_COMMON_SHINGLE = 25


def find_shared_shingles(
    sets: DataFrame, n_shingles: int, bucket_size: int
) -> DataFrame:
    """Return ``owner, shared``: each owner's shingles that other owners also have, in a global rarest-first order.

    ``sets`` has columns ``owner, shingles`` with about ``n_shingles`` in total, and may contain duplicate rows.
    Owners with no shared shingles are omitted. The shingles of a heavily duplicated row may be reported as shared.
    """
    spark = sets.sparkSession
    sample_interval = max(rows_per_key(spark) // _SAMPLES_PER_COMMON_SHINGLE, 1)
    sampled = sample_by_hash(
        sets.withColumn("row", F.monotonically_increasing_id()), sample_interval
    )
    frequencies = (
        sampled.selectExpr("explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.expr(f"count(*) * {sample_interval} AS n"))
    )
    hot_keys = np.array(
        sorted(select_hot_keys(frequencies, ["shingle"], "n").collect()), np.int64
    ).reshape(-1, 2)
    common, estimates = np.ascontiguousarray(hot_keys.T)

    n_buckets = n_shingles // bucket_size + 2
    n_tasks = min(n_buckets, shuffle_partitions(spark))
    bucketed = map_batches(
        sets,
        partial(
            _partition_shingles, common=common, n_buckets=n_buckets, at_once=bucket_size
        ),
        _PACKED_BUCKETS_SCHEMA,
    )
    count_owners = partial(
        _count_owners, common=common, estimates=estimates, n_buckets=n_buckets
    )
    owner_counts = map_groups(
        bucketed, "bucket", n_tasks, count_owners, _PACKED_BUCKETS_SCHEMA
    )
    return map_groups(
        owner_counts,
        "bucket",
        n_tasks,
        _list_by_owner,
        "owner long, shared array<long>",
    )


def _partition_shingles(
    batches: Batches, common: np.ndarray, n_buckets: int, at_once: int
) -> Batches:
    for batch in _coalesce_batches(batches, at_once):
        owners, first_rows = np.unique(batch["owner"].to_numpy(), return_index=True)
        sets = batch["shingles"].take(first_rows)
        owners = np.repeat(owners, sets.value_lengths().to_numpy())
        shingles = sets.flatten().to_numpy()
        yield _pack_buckets(
            np.where(contains(common, shingles), shingles ^ owners, shingles),
            n_buckets,
            owners,
            shingles,
        )


def _coalesce_batches(batches: Batches, target_size: int) -> Batches:
    buffered, buffered_size = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_size += batch.num_rows + len(batch["shingles"].flatten())
        if buffered_size >= target_size:
            yield pa.concat_batches(buffered)
            buffered, buffered_size = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _count_owners(
    parcels: pa.Table, common: np.ndarray, estimates: np.ndarray, n_buckets: int
) -> pa.Table:
    owners, shingles = _entries(parcels, 2)
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_run_start = run_starts(sorted_shingles)
    order = order[
        ~(is_run_start & np.append(is_run_start[1:], True))
        | contains(common, sorted_shingles)
    ]
    order = order[np.argsort(owners[order], kind="stable")]
    order = order[run_starts(owners[order], shingles[order])]
    owners, shingles = owners[order], shingles[order]
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    counts, is_common = counts[inverse], contains(common, shingles)
    counts[is_common] = estimates[np.searchsorted(common, shingles[is_common])]
    owners, shingles, counts = (
        column[counts > 1] for column in (owners, shingles, counts)
    )
    return pa.table(_pack_buckets(owners, n_buckets, owners, shingles, counts))


def _list_by_owner(parcels: pa.Table) -> pa.Table:
    owners, shingles, counts = _entries(parcels, 3)
    order = np.argsort(shingles)
    order = order[np.lexsort((counts[order], owners[order]))]
    starts = np.flatnonzero(run_starts(owners[order]))
    return pa.table(
        {
            "owner": owners[order[starts]],
            "shared": to_list_array(shingles[order], np.append(starts, len(order))),
        }
    )


def _pack_buckets(
    keys: np.ndarray, n_buckets: int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition ``columns`` by ``keys`` and return one packed row per non-empty bucket."""
    buckets = (fibonacci_hash(keys, 32) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_starts(buckets[order]))
    parts = np.split(np.column_stack([column[order] for column in columns]), starts)[1:]
    entries = pa.array([part.tobytes() for part in parts], pa.binary())
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), "entries": entries}
    )


def _entries(parcels: pa.Table, n_columns: int) -> np.ndarray:
    pa.default_memory_pool().release_unused()
    return (
        np.frombuffer(b"".join(parcels["entries"].to_pylist()), np.int64)
        .reshape(-1, n_columns)
        .T.copy()
    )
