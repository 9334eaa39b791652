"""Test BPE encoding against the ``tokenizers`` library and check that round trips are lossless."""

import json
from collections import Counter
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, to_row_multiset, generate_text, table
from tests.support import read_table_rows, rows
from trisketch.llm import queries
from trisketch.llm.bpe import (
    BytePairModel,
    encode_and_decode,
    encode_texts,
    with_decoded_text,
)


@pytest.fixture(scope="module")
def definition():
    return Path(queries.tokenizer_path("byte_bpe_50k.json")).read_text()


@pytest.fixture(scope="module")
def model(definition):
    return BytePairModel(definition)


@pytest.fixture(scope="module")
def library_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


TEXT_FRAGMENTS = st.sampled_from(
    [
        "the",
        "a",
        "aa",
        "S",
        "'s",
        "'",
        ".",
        "!",
        "1",
        " ",
        "\n",
        "\xa0",
        "\u2028",
        "<|endoftext|>",
    ]
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=15).map("".join),
        max_size=5,
    )
)
def test_random_texts_match_library_encoding_and_round_trip(model, library_ids, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library_ids(text) for text in texts]
    assert model.decode(ids).to_pylist() == texts


def test_encodes_words_that_are_prefixes_of_each_other(model, library_ids):
    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("aeln", repeat=size)
    ]
    assert model.encode(pa.array(words)).to_pylist() == [
        library_ids(word) for word in words
    ]


def test_full_cache_does_not_change_encoding(model, library_ids, monkeypatch):
    monkeypatch.setattr("trisketch.llm.words._MEMO_BYTES", 2000)
    for text in (generate_text(200, seed) for seed in range(3)):
        assert model.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_handles_edge_case_rows_and_empty_input(spark, model, library_ids):
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, generate_text(300, 0) * 200),
    ]
    expected = Counter(
        (doc_id, tuple(library_ids(text)), text or "") for doc_id, text in data
    )
    assert (
        to_row_multiset(
            with_decoded_text(
                encode_texts(table(spark, data).coalesce(1), model), model
            )
        )
        == expected
    )
    assert not to_row_multiset(encode_and_decode(table(spark, []), model))


def test_decoding_handles_invalid_ids_and_partial_characters(spark, model, library_ids):
    partial_char_id = library_ids("👩")[0]
    encoded = spark.sql(
        f"VALUES (NULL), (array(64, NULL, -5, 999999, 65)), (array({partial_char_id})) AS t(ids)"
    )
    assert rows(with_decoded_text(encoded.coalesce(1), model).select("text")) == [
        ("",),
        ("ab",),
        ("\ufffd",),
    ]


def test_rejects_unsupported_tokenizer(definition):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "NFC"}})
        )


def test_bpe_round_trip_query(spark, small_archive, library_ids):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, text, library_ids(text))
        for doc_id, text, *_ in read_table_rows(small_archive, "documents")
    )
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, text, ids in encoded
    ]
    assert rows(queries.bpe_round_trip(spark, small_archive)) == sorted(expected)
