"""Test multi-index hashing against brute-force nearest-neighbor search."""

import random

import numpy as np
import pytest

from tests.llm import brute
from tests.llm.support import table
from tests.support import read_table_rows, rows
from trisketch.llm import queries
from trisketch.llm.hamming import MultiIndexHash, nearest_codes, sign_code

CODES_SCHEMA = "vec_id bigint, code binary"


@pytest.mark.parametrize(
    "n_codes, n_bytes, k",
    [(1, 1, 3), (40, 1, 10), (700, 3, 1), (3000, 8, 10), (300, 33, 5)],
)
def test_index_matches_brute_force(n_codes, n_bytes, k):
    codes = np.random.default_rng(n_codes).integers(
        256, size=(n_codes + 20, n_bytes), dtype=np.uint8
    )
    distance_matrix = np.bitwise_count(codes[-30:, None] ^ codes[:n_codes]).sum(axis=2)
    distances, indices = MultiIndexHash(codes[:n_codes]).nearest(codes[-30:], k)
    assert np.array_equal(indices, np.argsort(distance_matrix, kind="stable")[:, :k])
    assert np.array_equal(distances, np.sort(distance_matrix)[:, :k])


def test_search_stops_once_radius_covers_kth_distance(monkeypatch):
    codes = np.random.default_rng(0).integers(256, size=(5000, 8), dtype=np.uint8)
    index = MultiIndexHash(codes)
    radii = []
    original_probe = MultiIndexHash._probe
    monkeypatch.setattr(
        MultiIndexHash,
        "_probe",
        lambda *args: radii.append(args[2]) or original_probe(*args),
    )
    distances, _ = index.nearest(
        codes[:50] ^ np.array([1, 0, 0, 0, 0, 0, 0, 1], np.uint8), 1
    )
    assert set(distances.ravel()) == {2} and radii == [0, 0, 0]


def test_handles_edge_case_rows_across_shards_and_blocks(spark, either_plan):
    rng = random.Random(0)
    data = [
        (i - 50, b"\x0f\xf0" if i % 3 == 0 else rng.randbytes(2)) for i in range(400)
    ]
    data += [(1000, b""), (1001, b"\x0f"), (1002, b"\x0f\xf0\x00\x01")]
    codes_df = table(
        spark, [*data, *data[:30], (None, b"\x0f\xf0"), (2000, None)], CODES_SCHEMA
    )
    neighbors = nearest_codes(
        codes_df.where("vec_id % 2 = 0"), codes_df, k=4, shard_rows=100, block_rows=50
    )
    assert rows(neighbors) == brute.nearest(
        [row for row in data if row[0] % 2 == 0], data, 4
    )


def test_handles_empty_and_single_row_inputs(spark):
    single_row_df = table(spark, [(7, b"a")], CODES_SCHEMA)
    empty_df = table(spark, [], CODES_SCHEMA)
    assert rows(nearest_codes(single_row_df, single_row_df)) == [(7, 1, 7, 0)]
    assert (
        rows(nearest_codes(single_row_df, empty_df))
        == rows(nearest_codes(empty_df, single_row_df))
        == []
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = spark.sql(
        "VALUES (NULL), (array()), (array(1F, -1F, 0F, NULL, float('NaN'), 2F, 0F, 0F, 3F)) AS t(v)"
    )
    assert [code for (code,) in vectors.select(sign_code("v")).collect()] == [
        None,
        None,
        b"\x84\x80",
    ]


def test_nearest_embeddings_query(spark, small_archive):
    codes = [
        (row[0], np.packbits(np.array(row[1]) > 0).tobytes())
        for row in read_table_rows(small_archive, "embeddings")
    ]
    expected = brute.nearest([row for row in codes if row[0] % 20 == 0], codes, 10)
    assert rows(queries.nearest_embeddings(spark, small_archive)) == expected
