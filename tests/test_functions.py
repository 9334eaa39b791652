"""Tests for hash functions, parsers and column expressions."""

import re
from dataclasses import asdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from tests.archives import (
    MALFORMED_EDGES,
    MALFORMED_ITEMS,
    UNUSUAL_VALID_EDGES,
    UNUSUAL_VALID_ITEMS,
)
from tests.support import MAX, MIN, frame, rows
from trisketch.functions.columns import array_median, floor_median
from trisketch.functions.hashing import MAX_PRIME, ModularHash, SeededHash, draw_hashes
from trisketch.functions.interval import Interval
from trisketch.functions.sampling import EdgeSplit, draw_colorings
from trisketch.functions.sketching import SketchSpec
from trisketch.sources.edge_files import parse_edge_lines
from trisketch.streaming.items import parse_item_lines

VALUES = [MIN, -8192, -7, 0, 1, 8190, 8191, 3_000_000, 2**31 - 1, MAX]


def integer_or_none(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d{1,4000}\s*", text, re.ASCII):
        return None
    return int(text) if MIN <= int(text) <= MAX else None


def edge_or_nones(text):
    endpoints = tuple(map(integer_or_none, (text or "").split(",")))
    return endpoints if len(endpoints) == 2 and None not in endpoints else (None, None)


def check_parsers(spark, lines):
    df = frame(spark, enumerate(lines), "id bigint, line string")
    assert [row[1] for row in rows(parse_item_lines(df).select("id", "item"))] == list(
        map(integer_or_none, lines)
    )
    edges = rows(parse_edge_lines(df).select("id", "src", "dst"))
    assert [row[1:] for row in edges] == list(map(edge_or_nones, lines))


def test_parsers_accept_valid_and_reject_malformed_lines(spark):
    assert not any(map(integer_or_none, MALFORMED_ITEMS)) and None not in map(
        integer_or_none, UNUSUAL_VALID_ITEMS
    )
    check_parsers(
        spark,
        MALFORMED_ITEMS + UNUSUAL_VALID_ITEMS + MALFORMED_EDGES + UNUSUAL_VALID_EDGES,
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0179+-, \t\r.e\x1c", max_size=5), min_size=100, max_size=200))
def test_parsers_on_random_text(spark, lines):
    check_parsers(spark, lines)


@pytest.mark.parametrize(
    "hashed",
    [
        ModularHash(8190, 8190),
        ModularHash(-3, MAX),
        ModularHash(MAX_PRIME - 1, 5, MAX_PRIME),
    ],
)
def test_modular_hash_is_exact_and_non_negative(spark, hashed):
    df = frame(spark, [(value,) for value in VALUES], "x bigint")
    assert rows(df.selectExpr("x", hashed.sql("x", 30))) == [
        (x, brute.modular_hash(hashed, x, 30)) for x in VALUES
    ]


def test_seeded_hash_distributes_values_that_collide_under_modular_hash(spark):
    bucket_counts = [
        F.count_distinct(F.expr(hash_fn.sql("id", 8)))
        for hash_fn in (ModularHash(5, 7), SeededHash(1))
    ]
    assert tuple(spark.range(0, 200 * 8191, 8191).agg(*bucket_counts).first()) == (1, 8)


def test_drawn_hashes_are_reproducible_and_non_constant():
    assert draw_hashes(5, seed=3) == draw_hashes(5, seed=3) != draw_hashes(5, seed=4)
    hashes = draw_hashes(200, seed=0, prime=3)
    assert ({h.a for h in hashes}, {h.b for h in hashes}) == ({1, 2}, {0, 1, 2})


def test_medians(spark):
    large_values = F.array(F.lit(MAX), F.lit(MAX - 3))
    medians_df = spark.range(1).select(
        array_median(F.lit([9, 1, 2]), 3),
        array_median(F.lit([9, 1, 2, -4]), F.lit(4)),
        floor_median(large_values, 2),
    )
    assert tuple(medians_df.first()) == (2.0, 1.5, MAX - 2)


@pytest.mark.parametrize("prime", [8191, None])
def test_sketch_spec_dict_round_trip(prime):
    spec = SketchSpec.draw(3, 10, seed=1, prime=prime)
    assert SketchSpec.from_dict(asdict(spec)) == spec


@pytest.mark.parametrize(
    "build",
    [
        lambda: ModularHash(1, 0, prime=8192),
        lambda: ModularHash(1, 0, prime=2**61 - 1),
        lambda: Interval(5, 4),
        lambda: EdgeSplit(0),
        lambda: draw_colorings(0, 1),
        lambda: draw_colorings(2.5, 1),
        lambda: draw_colorings(2, 0),
        lambda: SketchSpec.draw(0, 10),
        lambda: SketchSpec.draw(3, 0),
        lambda: SketchSpec.draw(9, 2**24, prime=None),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()
