"""Byte-level BPE encoding and decoding. Encoding traverses a trie of distinct words.

Dropping the last token of a BPE encoding leaves the encoding of the remaining prefix. An encoding is
therefore determined by the last token of each prefix: the only token that ends at that position and
forms a valid pair with the preceding token. Each task builds a trie of its distinct words and propagates
this last-token state down it, so shared prefixes are encoded once. No shuffle is required.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, cached_property, lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from trisketch.functions.arrays import (
    as_python,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_size,
    to_struct_array,
)
from trisketch.llm.tasks import make_arrow_udf, apply_text_udf, read_model_file
from trisketch.llm.words import WordCache, Words, is_space

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SPLIT_PUNCTUATION = ".,!"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_NO_TOKEN = -1
_IDS_PER_SLICE = 2**20


class BytePairModel:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON definition.

    Truncation, padding and post-processing are ignored. Other options that change the ids raise ``ValueError``.
    """

    def __init__(self, definition: str | bytes):
        spec = json.loads(definition)
        _require_plain_byte_level(spec)
        self._vocabulary: dict[str, int] = spec["model"]["vocab"]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._ranks: dict[tuple[int, int], int] = {}
        # Maps each token that encoding can produce to (merge rank, left token, right token).
        self._origins = {
            token: (-1, token, token)
            for text, token in self._vocabulary.items()
            if len(text) == 1
        }
        merge_inputs = set()
        is_valid_pair = partial(_is_valid_token_pair, self._ranks, self._origins)
        for rank, merge in enumerate(spec["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                self._vocabulary[text] for text in (*pair, "".join(pair))
            )
            if (
                left in self._origins
                and right in self._origins
                and is_valid_pair(left, right)
            ):
                if token in merge_inputs:
                    raise ValueError(
                        f"merge {rank} makes a token that an earlier merge uses"
                    )
                self._origins[token] = (rank, left, right)
            self._ranks[left, right] = rank
            merge_inputs.update((left, right))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "BytePairModel":
        return cls(read_model_file(spark, path))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.expand(
            _split_chunks(texts, set(_SPLIT_PUNCTUATION).difference(*self._added)),
            self._encode_chunks,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        unk_id = len(self._token_bytes) - 1
        data, offsets = flatten_bytes(
            self._token_bytes.take(np.where((flat < 0) | (flat > unk_id), unk_id, flat))
        )
        texts = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in as_python(texts)], pa.string()
        )

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        chunk_words = [self._pre_tokenize(chunk.decode()) for chunk in chunks]
        encoded = self._encode_words(
            {word for words in chunk_words for word in words if isinstance(word, str)}
        )
        encoded.update(
            (token, array("i", [token]).tobytes()) for token in self._added.values()
        )
        return (b"".join([encoded[word] for word in words]) for words in chunk_words)

    def _pre_tokenize(self, chunk: str) -> list[str | int]:
        """Split a chunk into words in the byte-level alphabet, interleaved with the ids of added tokens."""
        if _PLAIN_WORD.fullmatch(chunk) and not self._added_pattern.search(chunk):
            return [chunk.encode().decode("latin-1").translate(_build_byte_alphabet())]
        words = []
        for index, part in enumerate(self._added_pattern.split(chunk)):
            words += (
                [self._added[part]]
                if index % 2
                else [word for word, _ in self._split(part)]
            )
        return words

    def _encode_words(self, words: Iterable[str]) -> dict[str | int, bytes]:
        """Encode words with a depth-first traversal of their trie.

        ``last_tokens[n]`` and ``token_starts[n]`` hold the id and start of the last token in the length-``n`` prefix.
        """
        suffixes = self._endings
        is_valid_pair = self._remembered_may_follow
        encoded = {}
        last_tokens = [_NO_TOKEN]
        token_starts = [0]
        stack = [(0, node) for node in _build_trie(words).children.values()]
        while stack:
            depth, node = stack.pop()
            prefix = node.prefix
            del last_tokens[depth + 1 :], token_starts[depth + 1 :]
            for end in range(depth + 1, len(prefix) + 1):
                candidates, begin = [], end - 1
                while (
                    begin >= 0
                    and (token := suffixes.get(prefix[begin:end])) is not None
                ):
                    if token != _NO_TOKEN:
                        candidates.append((begin, token))
                    begin -= 1
                begin, token = candidates.pop()
                while (
                    candidates
                    and begin
                    and not is_valid_pair(last_tokens[begin], token)
                ):
                    begin, token = candidates.pop()
                last_tokens.append(token)
                token_starts.append(begin)
            if node.is_word:
                tokens, end = array("i"), len(prefix)
                while end:
                    tokens.append(last_tokens[end])
                    end = token_starts[end]
                encoded[prefix] = tokens[::-1].tobytes()
            for child in node.children.values():
                stack.append((len(prefix), child))
        return encoded

    @cached_property
    def _remembered_may_follow(self):
        return lru_cache(2**17)(
            partial(_is_valid_token_pair, self._ranks, self._origins)
        )

    @cached_property
    def _endings(self) -> dict[str, int]:
        """A mapping from every token suffix to its id, or to ``_NO_TOKEN`` if the suffix is not itself a token."""
        tokens = {
            text: token
            for text, token in self._vocabulary.items()
            if token in self._origins
        }
        return {
            text[start:]: _NO_TOKEN for text in tokens for start in range(1, len(text))
        } | tokens

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    @cached_property
    def _split(self):
        return ByteLevel(add_prefix_space=False).pre_tokenize_str

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        return re.compile(f"({longest_first or '(?!)'})")

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """A lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        symbol_to_byte = {
            symbol: byte for byte, symbol in enumerate(_build_byte_alphabet())
        }
        base_tokens = (
            (token, text)
            for text, token in self._vocabulary.items()
            if text not in self._added
        )
        id_to_bytes = {
            token: bytes(symbol_to_byte[symbol] for symbol in text)
            for token, text in base_tokens
        }
        id_to_bytes.update(
            (token, text.encode()) for text, token in self._added.items()
        )
        return pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in ("_vocabulary", "_added", "_ranks", "_origins")
        }


def encode_texts(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Tokenize each row and return ``doc_id, ids``, matching ``tokenizers`` without adding special tokens.

    Null or empty text produces no ids, and texts and words are never truncated. Added tokens in the text
    map to their ids. Null and duplicate ``doc_id`` values pass through, and other columns are ignored.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    ids = apply_text_udf(
        docs.sparkSession, lambda texts: model_bc.value.encode(texts), "array<int>"
    )
    return docs.select("doc_id", ids.alias("ids"))


def encode_and_decode(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Round-trip each text to audit a tokenizer, returning ``doc_id, ids, text``.

    Combines :func:`encode_texts` and :func:`with_decoded_text` in a single pass.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = model_bc.value.encode(texts)
        return to_struct_array(ids=ids, text=model_bc.value.decode(ids))

    result_col = apply_text_udf(
        docs.sparkSession, round_trip, "ids array<int>, text string"
    )
    return docs.select("doc_id", result_col.alias("found")).select("doc_id", "found.*")


def with_decoded_text(encoded: DataFrame, model: BytePairModel) -> DataFrame:
    """Add or replace the ``text`` column by decoding each row's ``ids``, including added tokens.

    Null lists, null ids and unknown ids decode to the empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    model_bc = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(ids: pa.ListArray) -> pa.Array:
        batches = slice_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_SLICE
        )
        return pa.concat_arrays(
            [model_bc.value.decode(ids[batch]) for batch in batches]
        )

    decode_udf = make_arrow_udf(encoded.sparkSession, decode, "string")
    return encoded.withColumn("text", decode_udf(F.col("ids")))


def _is_valid_token_pair(
    ranks: dict[tuple, int], origins: dict[int, tuple], left: int, right: int
) -> bool:
    """Return whether BPE keeps two adjacent tokens separate.

    Undoes their merges one at a time, checking for a higher-priority merge across the token boundary.
    """
    rank_limit = float("inf")
    while ranks.get((left, right), rank_limit) >= rank_limit:
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
            origins[left],
            origins[right],
        )
        if left_rank > right_rank:
            rank_limit, left = left_rank, left_suffix
        elif right_rank >= 0:
            # Merges of equal rank are applied left to right.
            rank_limit, right = right_rank + 1, right_prefix
        else:
            return True
    return False


class _Branch:
    """A node of a path-compressed trie."""

    __slots__ = ("children", "is_word", "prefix")

    def __init__(self, prefix: str, children: dict[str, "_Branch"]):
        self.prefix = prefix
        self.children = children
        self.is_word = False


def _build_trie(words: Iterable[str]) -> _Branch:
    root = _Branch("", {})
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            child = node.children.get(word[depth])
            if child is None:
                child = node.children[word[depth]] = _Branch(word, {})
            elif not word.startswith(child.prefix):
                split_pos = depth + 1
                while (
                    split_pos < len(word) and word[split_pos] == child.prefix[split_pos]
                ):
                    split_pos += 1
                child = node.children[word[depth]] = _Branch(
                    word[:split_pos], {child.prefix[split_pos]: child}
                )
            node, depth = child, len(child.prefix)
        node.is_word = True
    return root


def _split_chunks(texts: pa.Array, punctuation: Iterable[str]) -> Words:
    """Split texts into chunks without breaking any word.

    Splits before each whitespace run that starts with an ASCII character, and between a-z and ``punctuation``.
    """
    data, offsets = flatten_bytes(texts)
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    tails = sum(
        data.take(multibyte_ends - lag, mode="clip").astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    utf8_spaces = [
        int.from_bytes(chr(code_point).encode()) for code_point in _UNICODE_SPACES
    ]
    is_boundary[
        multibyte_ends[
            np.isin(tails, utf8_spaces) | np.isin(tails & 0xFFFF, utf8_spaces)
        ]
    ] = False
    is_letter = data[:-1] - np.uint8(ord("a")) < 26
    for char in punctuation:
        is_boundary[1:-1] |= is_letter & (data[1:] == ord(char))
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Words.of(to_binary_array(data, bounds), np.searchsorted(bounds, offsets))


@cache
def _build_byte_alphabet() -> str:
    """Return the symbol for each byte. Visible Latin-1 characters map to themselves, the rest to U+0100 onwards."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    extra_code_points = count(256)
    return "".join(
        chr(byte if byte in visible else next(extra_code_points)) for byte in range(256)
    )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type", "BPE") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or not set(_build_byte_alphabet()) <= model["vocab"].keys()
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    for token in spec["added_tokens"]:
        if (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"\s", token["content"])
        ):
            raise ValueError(f"added token {token['content']!r} depends on white space")
