"""Test BWT merging against sorted suffixes, and repeat removal against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute
from tests.llm.support import EDGE_CASE_TEXTS, to_row_multiset, generate_text, table
from tests.support import read_table_rows, rows
from trisketch.llm import bwt, queries, repeats
from trisketch.llm.repeats import remove_repeats, without_repeats

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(2, 50))
def test_merge_sorts_suffixes_across_shards(shards, depth):
    transforms, prefixes = [], []
    for strings in shards:
        symbols, _ = bwt.encode_with_terminators(pa.array(strings, pa.binary()))
        transform, suffix_array = bwt.transform(symbols)
        suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
        transforms.append(transform)
        prefixes += [suffixes[start][:depth] for start in suffix_array]
    merged = bwt.merge(transforms, depth)
    ordered = [prefixes[row] for row in merged.interleave]
    assert ordered == sorted(prefixes)
    assert (merged.common[1:] >= depth).tolist() == [
        a == b for a, b in zip(ordered, ordered[1:])
    ]


def test_full_depth_merge_matches_bwt_of_union():
    strings = [generate_text(8, seed % 7).encode() for seed in range(12)]
    expected, *shards = (
        bwt.transform(bwt.encode_with_terminators(pa.array(s))[0])[0]
        for s in (strings, strings[:5], strings[5:])
    )
    assert (
        np.concatenate(shards)[bwt.merge(shards, 200).interleave].tolist()
        == expected.tolist()
    )


def test_handles_edge_case_rows_and_boundary_lengths(spark):
    shared = random.Random(0).randbytes(300).hex()
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"<{shared[:199]}>"),
        (21, f"({shared[:199]})"),
        (22, shared[200:400]),
        (23, f"x{shared[200:400]}{shared[200:400]}y"),
        (24, shared[400:500]),
        (25, shared[500:]),
        (26, shared[400:]),
        (27, "z" * 200),
        (28, "y" * 201),
        *[(29, generate_text(50, 1))] * 2,
        (29, generate_text(50, 2)),
        (None, generate_text(60, 2)),
        (30, f"{generate_text(12_000, 3)} {'la ' * 20_000} {generate_text(100, 3)}"),
    ]
    assert to_row_multiset(remove_repeats(table(spark, data))) == Counter(
        brute.repeats_removed(data, 200)
    )


def test_two_letter_alphabet_with_small_group_size(spark):
    rng = random.Random(1)
    data = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert to_row_multiset(
        remove_repeats(table(spark, data), 12, group_size=3)
    ) == Counter(brute.repeats_removed(data, 12))


def test_frequent_passage_is_split_into_bounded_groups(spark, as_if_huge, monkeypatch):
    groups, original_split = [], repeats._split_crowds
    monkeypatch.setattr(
        repeats,
        "_split_crowds",
        lambda *args: groups.extend(original_split(*args)) or groups,
    )
    data = [
        (
            doc_id,
            f"{generate_text(40, doc_id)} {generate_text(60, -1000)} {generate_text(40, 500 + doc_id)}",
        )
        for doc_id in range(150)
    ]
    assert to_row_multiset(
        remove_repeats(table(spark, data), group_size=20)
    ) == Counter(brute.repeats_removed(data, 200))
    assert len(groups) > 1 and not any(
        df.groupBy("anchor").count().where("count > 20").count() for df in groups
    )


def test_without_repeats_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(50, 0)
    docs_df = table(
        spark,
        [
            (1, f"one á{passage}é two"),
            (2, f"six š{passage}è ten"),
            (3, passage),
            (4, None),
            (5, " "),
        ],
    )
    cleaned_df = without_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert rows(cleaned_df.select("doc_id", "text")) == [
        (1, "one  two"),
        (2, "six  ten"),
        (4, None),
        (5, " "),
    ]


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert not to_row_multiset(remove_repeats(table(spark, [])))
    with pytest.raises(ValueError):
        remove_repeats(table(spark, []), length=1)


def test_repeated_passages_query_matches_brute_force(spark, small_archive):
    deduplicated = brute.repeats_removed(
        [row[:2] for row in read_table_rows(small_archive, "documents")], 200
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned in deduplicated
    ]
    assert rows(queries.repeated_passages(spark, small_archive)) == sorted(expected)
