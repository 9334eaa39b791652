"""Round-trip tests for addressable codes and token files."""

import mmap
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests import support
from tests.llm.support import EDGE_CASE_TEXTS, to_row_multiset, generate_text, table
from trisketch.llm import addressable, queries
from trisketch.llm.__main__ import main
from trisketch.llm.token_files import TextEncoder, TokenFiles, TokenShard


@pytest.fixture(scope="module")
def definition():
    return Path(queries.tokenizer_path("word_bpe_49k.json")).read_bytes()


@pytest.fixture(scope="module")
def encoder(definition):
    return TextEncoder(definition, by_word=True)


@pytest.fixture(scope="module")
def library_ids(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_stored_rows(data, tokenize):
    """Return the expected ``(doc_id, start, n_tokens, ids)`` rows in file order."""

    def hash_text(text):
        return int.from_bytes(
            xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
        )

    sorted_rows = sorted(
        data, key=lambda row: (row[0] is None, row[0], hash_text(row[1]))
    )
    ids_per_doc = [np.array([*tokenize(text), 1], "<u4") for _, text in sorted_rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(sorted_rows, offsets, ids_per_doc)
    ]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 512, 513, 20_000])
@pytest.mark.parametrize("skew", [1.05, 1.5, 4])
def test_codes_support_sequential_and_random_access(size, skew):
    rng = np.random.default_rng(size)
    values = np.minimum(rng.zipf(skew, size) - 1, 2**32 - 1)
    codes = addressable.AddressableCodes(addressable.encode(values))
    positions = rng.permutation(size)
    assert len(codes) == size and codes.to_array().tolist() == values.tolist()
    assert codes.take(positions).tolist() == values[positions].tolist()
    with pytest.raises(IndexError):
        codes.take([size])


def test_small_values_are_encoded_compactly():
    values = np.where(np.arange(100_000) % 100, 3, 2**31)
    assert len(addressable.encode(values)) < len(values) / 2


TEXT_FRAGMENTS = st.sampled_from(
    [
        "The",
        "É",
        "İ",
        "Σ",
        "\u0301",
        "'s",
        ".",
        "12",
        " ",
        "\n",
        "\xa0",
        "\x1c",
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
def test_per_word_encoding_matches_tokenizers_library(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, definition, library_ids
):
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-9, "b"),
        (-9, "a"),
        (-9, "a"),
        (2**62, generate_text(20_000, 0)),
    ]
    data += [(1000 - i, generate_text(i, i)) for i in range(60)]
    with support.settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"},
    ):
        files = TokenFiles.write(
            table(spark, data),
            str(tmp_path / "corpus"),
            TextEncoder(definition),
            1,
            500,
        )
    expected = get_stored_rows(data, library_ids)
    assert to_row_multiset(files.documents()) == Counter(expected)

    tokens = [
        (doc_id, token)
        for doc_id, _, _, ids in expected
        for token in np.frombuffer(ids, "<u4").tolist()
    ]
    valid_positions = [*range(0, len(tokens) - 1, 97), len(tokens) - 1]
    requests_df = table(
        spark,
        [(position,) for position in (*valid_positions, 0, -1, None, len(tokens))],
        "position bigint",
    )
    assert to_row_multiset(files.tokens_at(requests_df)) == Counter(
        (position, *tokens[position]) for position in valid_positions
    )

    mmap_tokens = []
    for path in sorted((tmp_path / "corpus" / "shards").glob("part-*")):
        with path.open("rb") as file:
            mmap_tokens += (
                TokenShard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
                .tokens.to_array()
                .tolist()
            )
    assert (
        mmap_tokens == [token for _, token in tokens] and files.manifest().count() > 5
    )


def test_handles_empty_input_and_rejects_existing_directory(spark, tmp_path, encoder):
    assert not to_row_multiset(
        TokenFiles.write(
            table(spark, []), str(tmp_path / "corpus"), encoder, 1
        ).documents()
    )
    with pytest.raises(FileExistsError):
        TokenFiles.write(table(spark, []), str(tmp_path / "corpus"), encoder, 1)


def test_token_file_digests_query_via_cli(spark, small_archive, tmp_path, library_ids):
    main(["token_file_digests", small_archive, str(tmp_path)])
    stored_rows = get_stored_rows(
        [row[:2] for row in support.read_table_rows(small_archive, "documents")],
        library_ids,
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in stored_rows]
    assert support.rows(spark.read.parquet(f"{tmp_path}/result")) == expected
    assert (
        support.rows(TokenFiles(spark, f"{tmp_path}/tokens").documents()) == stored_rows
    )
