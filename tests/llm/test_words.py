"""Test the word cache against uncached per-word computation."""

import weakref
from array import array
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from trisketch.llm import words
from trisketch.llm.bpe import BytePairModel
from trisketch.llm.queries import tokenizer_path
from trisketch.llm.token_files import TextEncoder


def odd_bytes(word: bytes) -> list[int]:
    return [byte for byte in word if byte % 2]


def packed(new: list[bytes]) -> list[bytes]:
    return [array("i", odd_bytes(word)).tobytes() for word in new]


@pytest.mark.parametrize("memo_bytes", [50, 3000, 2**20])
def test_earlier_results_remain_valid_after_cache_growth_and_eviction(
    monkeypatch, memo_bytes
):
    monkeypatch.setattr(words, "_MEMO_BYTES", memo_bytes)
    batches = [
        [],
        [""],
        *([generate_text(200, seed), generate_text(5, 0)] for seed in range(8)),
        EDGE_CASE_TEXTS,
        [generate_text(200, 3)],
    ]
    cache = words.WordCache()
    results = [
        cache.expand(words.split_words(pa.array(texts, pa.string())), packed)
        for texts in batches
    ]
    for texts, result in zip(batches, results):
        assert result.to_pylist() == [
            odd_bytes(b"".join((text or "").encode().split())) for text in texts
        ]


def test_cached_words_are_not_recomputed():
    cache, computed = words.WordCache(), []
    for text in ("b a b", "c a", "a b c"):
        cache.expand(
            words.split_words(pa.array([text])),
            lambda new: computed.extend(new) or packed(new),
        )
    assert computed == [b"a", b"b", b"c"]


@pytest.mark.parametrize(
    ("load", "name"),
    [
        (BytePairModel, "byte_bpe_50k.json"),
        (partial(TextEncoder, by_word=True), "word_bpe_49k.json"),
    ],
)
def test_used_model_is_freed_when_last_reference_is_deleted(load, name):
    model = load(Path(tokenizer_path(name)).read_bytes())
    model.encode(pa.array([generate_text(20, 0)]))
    model_ref = weakref.ref(model)
    del model
    assert model_ref() is None
