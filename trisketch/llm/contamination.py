"""Benchmark contamination detection: find benchmark items in documents within a word-level edit distance.

Every window of roughly an item's length is a candidate, unless it shares too few word bigrams with the
benchmark to match any item. Candidates and items are embedded with CGK walks and hashed on sampled
steps, with enough repetitions to reach the target recall. Each collision is verified by exact edit
distance, so there are no false positives. Exact matches are always found.

The benchmark is broadcast in blocks of bounded size, so documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.arrays import sizes_to_offsets, concat_ranges, run_starts
from trisketch.llm.cgk import find_best_match, calibrated_hashes
from trisketch.llm.tasks import apply_text_udf, staged
from trisketch.llm.words import ngram_hashes, hash_words

# Unicode ranges containing Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_MATCH_FIELDS = ("item_id", "n_words", "edit_distance", "end_word")
_PIECE_WORDS = 64


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching settings. An item of ``n`` words matches within ``floor(edit_rate * n)`` word edits.

    ``recall`` is the target fraction of occurrences found at the maximum allowed edit distance.
    """

    edit_rate: float = 0.15
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.edit_rate <= 0.25 and 0 < self.recall < 1):
            raise ValueError(
                "edit_rate must be between 0 and 0.25, and recall strictly between 0 and 1"
            )

    def edits(self, n_words: int) -> int:
        return int(self.edit_rate * n_words + 1e-9)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return ``doc_id, item_id, n_words, edit_distance, end_word`` for each benchmark item found in a document.

    ``benchmark`` has columns ``item_id, text``. Matching ignores case, punctuation and whitespace. The
    occurrence with the lowest edit distance is reported, with ties going to the earliest. ``end_word`` is
    its exclusive end offset in the document, in words. Texts that are null or have no words never match.
    Benchmark items are deduplicated, while duplicate documents each produce their own rows. Null ids
    pass through, and other columns are ignored.
    """
    match_dfs = (
        docs.select("doc_id", matches.alias("matches")).select(
            "doc_id", F.inline("matches")
        )
        for matches in _matches_by_block(benchmark, tolerance, block_bytes)
    )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 2**22,
) -> DataFrame:
    """Filter out rows where :func:`find_contamination` finds a match, preserving all columns."""
    for matches in _matches_by_block(benchmark, tolerance, block_bytes):
        docs = docs.where(F.size(matches) == 0)
    return docs


def _matches_by_block(
    benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> Iterator[Column]:
    require_positive(block_bytes=block_bytes)
    spark = benchmark.sparkSession
    items = staged(
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where("text <> ''")
        .distinct()
    )
    n_blocks = items.n_bytes // block_bytes + 1
    result_type = (
        f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
    )
    for block_id in range(n_blocks):
        block = items.frame.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        block_bc = spark.sparkContext.broadcast(BenchmarkBlock(block, tolerance))
        yield apply_text_udf(
            spark,
            lambda texts, block_bc=block_bc: block_bc.value.search(texts),
            result_type,
        )


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased alphanumeric words, and return the hashes and each text's offset into them."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")

    def is_separator(data: np.ndarray) -> np.ndarray:
        return (
            (data < 0x80)
            & (data - np.uint8(ord("a")) >= 26)
            & (data - np.uint8(ord("0")) >= 10)
        )

    words = hash_words(
        pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION, " "), is_separator
    )
    return words.hashes, words.offsets


class _Piece(NamedTuple):
    """A benchmark item, or a segment of a long one.

    By the pigeonhole principle, at least one segment has no more than its proportional share of the edits.
    """

    item: int
    offset: int
    words: np.ndarray


class _WindowIndex:
    """An LSH index of all pieces that are matched against windows of a given ``width``."""

    def __init__(self, width: int, pieces: list[_Piece], tolerance: MatchTolerance):
        self.width = width
        self.max_edits = max(tolerance.edits(len(piece.words)) for piece in pieces)
        self._hashes = calibrated_hashes(
            width, self.max_edits, tolerance.recall, tolerance.seed
        )
        windows = np.stack([piece.words[:width] for piece in pieces])
        keys = np.hstack(
            [
                self._hashes.keys(windows[batch])
                for batch in self._hashes.passes(len(pieces))
            ]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._pieces = (order % len(pieces)).astype(np.int32)
        self._has_key = _HashFilter(self._keys)
        self._origins = np.array([(piece.item, piece.offset) for piece in pieces])

    def collisions(
        self, words: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of ``window start, item, piece offset`` rows for windows and pieces that share a key."""
        for batch in self._hashes.passes(len(window_starts)):
            starts = window_starts[batch]
            keys = self._hashes.keys(
                words[starts[:, None] + np.arange(self.width)]
            ).ravel()
            hits = np.flatnonzero(self._has_key(keys))
            bucket_starts = np.searchsorted(self._keys, keys[hits])
            counts = np.searchsorted(self._keys, keys[hits], "right") - bucket_starts
            pieces = self._pieces[concat_ranges(bucket_starts, counts)].astype(np.int64)
            piece, window = np.divmod(
                np.unique(pieces * len(starts) + np.repeat(hits % len(starts), counts)),
                len(starts),
            )
            yield np.column_stack([starts[window], self._origins[piece]])


class _HashFilter:
    """An approximate membership filter for 64-bit hashes, with no false negatives and about 2% false positives."""

    def __init__(self, hashes: np.ndarray):
        bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = 64 - bits
        self._seen = np.zeros(2**bits, bool)
        self._seen[hashes >> self._shift] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self._seen.take((hashes >> self._shift).view(np.int64))


class BenchmarkBlock:
    """A partition of the benchmark items. The index is built lazily on the worker at the first search."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._item_ids = items["item_id"].to_pylist()
        self._words, self._offsets = hash_normalized_words(
            items["text"].combine_chunks()
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = hash_normalized_words(texts)
        best_matches: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
        for row, item, begin, end in self._regions(words, offsets):
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            distance, match_end = find_best_match(pattern, words[begin:end].tolist())
            if distance <= self._tolerance.edits(len(pattern)):
                match = (distance, begin + match_end - int(offsets[row]))
                best_matches[row][item] = min(match, best_matches[row].get(item, match))
        matches = [
            [(self._item_ids[i], self._sizes[i], *match) for i, match in row.items()]
            for row in best_matches
        ]
        return pa.array(
            matches, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )

    def _regions(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``row, item, begin, end`` for the candidate word range around each cluster of hash collisions."""
        hit_prefix_sums = sizes_to_offsets(
            self._has_pair(ngram_hashes(words, 2))
        ).astype(np.uint8)
        batches = [np.empty((0, 3), np.int64)]
        for index in self._indexes:
            # An edit changes at most two bigrams in a window. Prefix sum differences stay exact despite uint8 overflow.
            n_windows = max(len(words) - index.width + 1, 0)
            n_hits = (
                hit_prefix_sums[index.width - 1 :][:n_windows]
                - hit_prefix_sums[:n_windows]
            )
            batches += index.collisions(
                words,
                np.flatnonzero(n_hits >= max(index.width - 1 - 2 * index.max_edits, 0)),
            )
        window_starts, items, piece_offsets = np.concatenate(batches).T
        rows = np.searchsorted(offsets, window_starts, "right") - 1
        item_starts = window_starts - piece_offsets
        order = np.lexsort((item_starts, items, rows))
        rows = rows[order]
        items = items[order]
        item_starts = item_starts[order]
        is_cluster_start = run_starts(rows, items) | (
            np.diff(item_starts, prepend=0) > self._sizes[items]
        )
        for first, stop in pairwise(
            [*np.flatnonzero(is_cluster_start).tolist(), len(rows)]
        ):
            row, item = int(rows[first]), int(items[first])
            margin = 2 * self._tolerance.edits(self._sizes[item])
            begin = item_starts[first] - margin
            end = item_starts[stop - 1] + self._sizes[item] + margin
            yield row, item, int(max(begin, offsets[row])), int(
                min(end, offsets[row + 1])
            )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.diff(self._offsets)

    @cached_property
    def _has_pair(self) -> _HashFilter:
        return _HashFilter(ngram_hashes(self._words, 2))

    @cached_property
    def _indexes(self) -> list[_WindowIndex]:
        pieces_by_width = defaultdict(list)
        for item, (start, end) in enumerate(pairwise(self._offsets.tolist())):
            bounds = (
                np.linspace(start, end, -(-(end - start) // _PIECE_WORDS) + 1)
                .round()
                .astype(int)
            )
            for piece_start, piece_end in pairwise(bounds.tolist()):
                width = _window_width(
                    piece_end
                    - piece_start
                    - self._tolerance.edits(piece_end - piece_start)
                )
                pieces_by_width[width].append(
                    _Piece(
                        item, piece_start - start, self._words[piece_start:piece_end]
                    )
                )
        return [
            _WindowIndex(width, pieces, self._tolerance)
            for width, pieces in pieces_by_width.items()
        ]


def _window_width(min_match_length: int) -> int:
    """Round down to a width bucket. Widths grow by about 25%, so items of similar length share the same windows."""
    width = 1
    while (next_width := width + max(width // 4, 1)) <= min_match_length:
        width = next_width
    return width
