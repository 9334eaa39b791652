"""Test benchmark decontamination against exact edit distances."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import read_table_rows, arrow_table, rows
from trisketch.llm import queries
from trisketch.llm.cgk import find_best_match
from trisketch.llm.contamination import (
    BenchmarkBlock,
    MatchTolerance,
    find_contamination,
    drop_contaminated,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.lists(st.integers(0, 3), max_size=80)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(SYMBOLS.filter(len), SYMBOLS)
def test_best_match_agrees_with_brute_force(pattern, text):
    assert find_best_match(pattern, text) == brute.substring_distance(pattern, text)


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(edit_rate=0.25, recall=0.95)]
)
def test_meets_recall_target_at_max_allowed_edits(tolerance):
    items = [
        (item_id, generate_text(8 + item_id % 140, item_id)) for item_id in range(280)
    ]
    texts = [
        f"{generate_text(15, 1000 + n)} {apply_random_edits(item, tolerance.edits(len(item.split())), n)} {generate_text(n % 9, 2000 + n)}"
        for n, item in items
    ]
    matches_per_text = (
        BenchmarkBlock(arrow_table(items, ITEMS_SCHEMA), tolerance)
        .search(pa.array(texts))
        .to_pylist()
    )
    assert sum(map(len, matches_per_text)) >= tolerance.recall * len(items)
    for (item_id, item), text, matches in zip(items, texts, matches_per_text):
        expected = (
            item_id,
            len(item.split()),
            *brute.substring_distance(item.split(), text.split()),
        )
        assert [tuple(match.values()) for match in matches] in ([], [expected])


@pytest.mark.parametrize("block_bytes", [200, 2**22])
def test_handles_edge_case_rows(spark, block_bytes):
    item = f"Straße {generate_text(19, 0)}"
    words = f"Straße {generate_text(19, 0)}".split()
    benchmark = table(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "?!"), (None, "tiny odd item")],
        ITEMS_SCHEMA,
    )
    contaminated = [
        ((20, item), (1, 20, 0, 20)),
        *[((21, "“" + ",\n".join(words).upper() + "”"), (1, 20, 0, 20))] * 2,
        ((None, " ".join(words[:17])), (1, 20, 3, 17)),
        (
            (
                22,
                f"{generate_text(200_000, 1)} {' '.join(words[1:])} and {item} {item}",
            ),
            (1, 20, 0, 200_040),
        ),
        ((23, "a tiny, odd item."), (None, 3, 0, 4)),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, " ".join(words[:16])),
        (31, " ".join(words[16:])),
        (32, " ".join(words[::-1])),
    ]
    docs = table(spark, [row for row, _ in contaminated] + clean).coalesce(1)
    matches = find_contamination(docs, benchmark, block_bytes=block_bytes)
    assert to_row_multiset(matches) == Counter(
        (row[0], *match) for row, match in contaminated
    )
    assert to_row_multiset(
        drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    ) == to_row_multiset(table(spark, clean))


def test_handles_invalid_utf8(spark):
    # The last byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, 'an item ' || string(X'FF') AS text")
    assert rows(
        find_contamination(docs, table(spark, [(7, "an item")], ITEMS_SCHEMA))
    ) == [(1, 7, 2, 0, 2)]


def test_handles_empty_inputs(spark):
    assert not to_row_multiset(
        find_contamination(
            table(spark, []), table(spark, [(1, "an item")], ITEMS_SCHEMA)
        )
    )
    assert (
        drop_contaminated(
            table(spark, [(1, "an item")]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_benchmark_leaks_query(spark, medium_archive):
    def normalize_texts(table_rows):
        return [
            (key, re.sub(r"[\W_]+", " ", f" {text.casefold()} "))
            for key, text, *_ in table_rows
        ]

    docs, items = (
        normalize_texts(read_table_rows(medium_archive, name))
        for name in ("documents", "benchmark")
    )
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    )
    exact_matches = queries.benchmark_leaks(spark, medium_archive).where(
        "edit_distance = 0"
    )
    assert expected and rows(exact_matches.select("doc_id", "item_id")) == expected
