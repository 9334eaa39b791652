"""Test WordPiece token counts against greedy matching and the ``tokenizers`` library."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm import brute
from tests.llm.support import to_row_multiset, table
from tests.support import read_table_rows, rows
from trisketch.llm import queries
from trisketch.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)

PIECES = st.tuples(
    st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=4)
).map("".join)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.sets(PIECES, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=12), min_size=5),
)
def test_automaton_counts_match_greedy_reference(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count_pieces, words)) == [
        brute.greedy_piece_count(word, vocabulary) for word in words
    ]


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n##a\n,\n")
    automaton = LongestMatchAutomaton.read(spark, f"file://{tmp_path}/vocab.txt")
    cases = [
        ((1, None), (0, 0, 0)),
        ((2, " \n"), (0, 0, 0)),
        ((None, "abcdz"), (1, 4, 0)),
        *[((3, "abcdx,abcd\xa0a?"), (5, 5, 2))] * 2,
        ((4, "a" * 300_000), (1, 300_000, 0)),
    ]
    counts_df = count_tokens(table(spark, [row for row, _ in cases]), automaton)
    assert to_row_multiset(counts_df) == Counter(
        (row[0], *counts) for row, counts in cases
    )
    assert not to_row_multiset(count_tokens(table(spark, []), automaton))


def test_word_piece_counts_query_matches_tokenizers_library(spark, small_archive):
    vocabulary = [
        "[UNK]",
        *read_vocabulary(spark, queries.tokenizer_path("piece_bpe_32k.model")),
    ]
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary)}
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**9)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = (
        (doc_id, tokenizer.encode(text))
        for doc_id, text, *_ in read_table_rows(small_archive, "documents")
    )
    expected = [
        (doc_id, len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0))
        for doc_id, encoding in encodings
    ]
    assert rows(queries.word_piece_counts(spark, small_archive)) == sorted(expected)
