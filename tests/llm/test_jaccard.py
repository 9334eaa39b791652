"""Test the Jaccard join against a brute-force comparison of all documents that share a shingle."""

from collections import Counter

import pytest

from tests.llm import brute
from tests.llm.support import to_row_multiset, apply_random_edits, generate_text, table
from tests.support import read_table_rows, rows
from trisketch.llm import queries
from trisketch.llm.jaccard import JaccardJoin, PartitionConfig

TINY_CONFIG = PartitionConfig(family_size=3, tile_size=4, long_list=5)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near duplicates above and below the threshold, overlapping windows, and texts sharing only a passage."""
    texts = [
        apply_random_edits(generate_text(120, base), 1 + seed % 4, 100 * base + seed)
        for base in range(3)
        for seed in range(30)
    ]
    words = generate_text(500, 7).split()
    texts += [
        " ".join(words[start : start + 100 + start % 7]) for start in range(0, 400, 8)
    ]
    texts += [
        f"{generate_text(100, 8)} {generate_text(8 + seed % 14, 50 + seed)}"
        for seed in range(30)
    ]
    return [(i * 7919 % 1009, text) for i, text in enumerate(texts + texts[::9])]


def check_links_and_components(spark, data, threshold_pct, n_words, partition_config):
    join = JaccardJoin(
        table(spark, data), threshold_pct / 100, n_words, partition_config
    )
    assert rows(join.components()) == brute.jaccard_components(
        data, threshold_pct, n_words
    )
    min_id_by_shingles = {
        brute.shingles(text, n_words): doc_id
        for doc_id, text in sorted(data, reverse=True)
    }
    shingle_sets = [
        (doc_id, brute.shingles(text, n_words)) for doc_id, text in sorted(data)
    ]
    assert rows(join.members()) == [
        (doc_id, len(shingles), min_id_by_shingles[shingles])
        for doc_id, shingles in shingle_sets
    ]
    representatives = [row for row in data if row[0] in min_id_by_shingles.values()]
    assert rows(join.links()) == brute.jaccard_links(
        representatives, threshold_pct, n_words
    )


def test_matches_brute_force_with_small_family_and_tile_sizes(spark):
    check_links_and_components(spark, make_near_duplicate_corpus(), 80, 5, TINY_CONFIG)


def test_custom_threshold_without_broadcast_joins(spark, as_if_huge):
    check_links_and_components(
        spark, make_near_duplicate_corpus(), 90, 2, PartitionConfig()
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(60_000, 0)
    cases = [
        ((1, None), (0, 1)),
        ((2, ""), (0, 2)),
        ((3, " \n"), (0, 3)),
        ((5, "Few  WORDS"), (1, 4)),
        *[((4, "few\twords\n"), (1, 4))] * 2,
        ((None, "few words"), (1, 4)),
        ((None, "alone"), (1, None)),
        ((6, "É few"), (1, 6)),
        ((7, "é few"), (1, 7)),
        ((8, "a b c d e f g h i"), (5, 8)),
        ((9, "a b c d e f g h"), (4, 8)),
        ((10, "a b c d e f g"), (3, 10)),
        ((10, "la " * 500), (1, 10)),
        ((11, long_text), (59_996, -1)),
        ((-1, f"{long_text} more"), (59_997, -1)),
    ]
    docs = table(spark, [row for row, _ in cases])
    join = JaccardJoin(docs)
    assert to_row_multiset(join.components()) == Counter(
        (row[0], *expected) for row, expected in cases
    )
    deduplicated = join.first_of_each_component()
    assert deduplicated.columns == docs.columns
    assert to_row_multiset(deduplicated.select("doc_id", "text")) == Counter(
        {row for row, (_, component_id) in cases if row[0] == component_id}
    )


def test_clusters_large_near_duplicate_group_without_materializing_all_pairs(
    spark, rows_written
):
    data = [
        (doc_id, apply_random_edits(generate_text(300, 0), 1, doc_id))
        for doc_id in range(1500)
    ]
    join = JaccardJoin(table(spark, data), layout=PartitionConfig(family_size=1))
    n_entries = rows_written[-1]
    rows_written.clear()
    assert rows(join.components().select("component_id").distinct()) == [(0,)]
    assert max(rows_written) < n_entries < 1500 * 1499 / 20


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert not to_row_multiset(JaccardJoin(table(spark, [])).components())
    with pytest.raises(ValueError):
        JaccardJoin(table(spark, []), threshold=0)


def test_near_duplicate_groups_query(spark, medium_archive):
    expected = brute.jaccard_components(
        [row[:2] for row in read_table_rows(medium_archive, "documents")]
    )
    assert rows(queries.near_duplicate_groups(spark, medium_archive)) == expected


def test_matches_brute_force_with_small_bucket_and_block_sizes(spark, as_if_huge):
    data = make_near_duplicate_corpus()
    join = JaccardJoin(
        table(spark, data),
        layout=PartitionConfig(family_size=20, block_size=300, bucket_size=200),
    )
    assert rows(join.components()) == brute.jaccard_components(data)


def test_avoids_writing_a_row_per_shingle_and_shuffling_output_texts(
    spark, rows_written
):
    texts = [generate_text(400, seed) for seed in range(10)]
    data = list(
        enumerate([*texts, *(apply_random_edits(text, 2, 0) for text in texts)])
    )
    deduplicated = JaccardJoin(
        table(spark, data), layout=PartitionConfig(family_size=1)
    ).first_of_each_component()
    assert rows(deduplicated.select("doc_id", "text")) == data[:10]
    assert max(rows_written) < 10 * 400 / 2
    assert (
        "Exchange hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
