"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def jaccard_links(
    docs: list[tuple], threshold_pct: int = 80, n: int = 5
) -> list[tuple]:
    """Return ``doc_a, doc_b, n_common, n_union`` for pairs that meet the Jaccard threshold. Ids must be unique."""
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    candidates = (
        (a, b, n_common, len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
        for (a, b), n_common in overlaps.items()
    )
    return sorted(
        link for link in candidates if 100 * link[2] >= threshold_pct * link[3]
    )


def jaccard_components(
    docs: list[tuple], threshold_pct: int = 80, n: int = 5
) -> list[tuple]:
    parent = {doc_id: doc_id for doc_id, _ in docs}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for a, b, _, _ in jaccard_links(docs, threshold_pct, n):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return sorted(
        (doc_id, len(shingles(text, n)), find_root(doc_id)) for doc_id, text in docs
    )


def repeats_removed(docs: list[tuple], length: int) -> list[tuple]:
    """Remove repeated ``length``-byte substrings and return ``doc_id, n_bytes, spans, kept`` in input order."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = (
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple((run[0], run[-1] + 1) for run in runs),
                kept_bytes,
            )
        )
    return results


def substring_distance(pattern: list, text: list) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and its earliest end offset."""
    row = [0] * (len(text) + 1)
    for index, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [index]
        for column, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (pattern_symbol != text_symbol),
                    prev_row[column + 1] + 1,
                    row[column] + 1,
                )
            )
    return min(row), row.index(min(row))


def nearest(queries: list[tuple], corpus: list[tuple], k: int) -> list[tuple]:
    """Find each query's ``k`` nearest neighbors by Hamming distance.

    Takes rows of ``vec_id, code`` and returns ``query_id, rank, vec_id, distance``.
    """

    def hamming_distance(left: bytes, right: bytes) -> int:
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    return sorted(
        (query_id, rank, vec_id, distance)
        for query_id, code in queries
        for rank, (distance, vec_id) in enumerate(
            sorted((hamming_distance(code, c), i) for i, c in corpus)[:k], 1
        )
    )


def greedy_piece_count(word: str, vocabulary: set[str]) -> int | None:
    count = start = 0
    while start < len(word):
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * bool(start) + word[start:end] in vocabulary
        ]
        if not ends:
            return None
        count, start = count + 1, ends[-1]
    return count
