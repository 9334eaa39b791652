"""Count WordPiece tokens in linear time without materializing the pieces (Song et al., 2021).

Greedy WordPiece matches the longest piece that starts the word, then the longest continuation, and so
on. A vocabulary trie does this without backtracking: when the next character has no edge, a failure
link points to the node for the unmatched suffix, and a precomputed count gives the number of pieces
completed by that transition. No shuffle is required.
"""

from array import array
from collections import deque
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from trisketch.functions.arrays import to_struct_array, sums_by_row
from trisketch.llm.tasks import apply_text_udf, read_model_file
from trisketch.llm.words import WordCache, split_words

CONTINUATION_PREFIX = "##"

# A word is a single punctuation mark or ASCII symbol, or a run of other non-whitespace characters.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+")
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_START, _PIECE_START, _STUCK = 0, 1, -1


class LongestMatchAutomaton:
    """Counts WordPiece tokens per word. Continuation pieces in ``vocabulary`` start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(piece)
            for piece in vocabulary
            if piece and piece != CONTINUATION_PREFIX
        }
        self._links = [_STUCK] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for symbol, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._popped[node] = _PIECE_START, 1
                elif self._links[parent] != _STUCK:
                    self._links[node], n_popped = self._advance(
                        self._links[parent], symbol
                    )
                    self._popped[node] = self._popped[parent] + n_popped
                queue.append(node)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LongestMatchAutomaton":
        """Build an automaton from a text file with one piece per line, or from a SentencePiece ``.model``."""
        return cls(read_vocabulary(spark, path))

    def count_pieces(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching fails."""
        node, count = self._advance(_WORD_START, word)
        while node not in (_PIECE_START, _STUCK):
            node, count = self._links[node], count + self._popped[node]
        return None if node == _STUCK else count

    def count(self, texts: pa.Array) -> pa.StructArray:
        chunk_counts = self._memo.expand(
            split_words(texts), lambda chunks: map(self._count_chunk, chunks)
        )
        counts = chunk_counts.values.to_numpy().reshape(-1, len(_COUNT_COLUMNS))
        offsets = np.asarray(chunk_counts.offsets) // len(_COUNT_COLUMNS)
        return to_struct_array(
            **{
                name: sums_by_row(counts[:, index], offsets)
                for index, name in enumerate(_COUNT_COLUMNS)
            }
        )

    def _insert(self, piece: str) -> int:
        node = _PIECE_START if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for symbol in piece.removeprefix(CONTINUATION_PREFIX):
            node = self._edges[node].setdefault(symbol, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _advance(self, node: int, symbols: str) -> tuple[int, int]:
        """Consume ``symbols`` and return the resulting node and the number of pieces completed."""
        edges, count = self._edges, 0
        for symbol in symbols:
            while symbol not in edges[node]:
                node, count = self._links[node], count + self._popped[node]
                if node == _STUCK:
                    return _STUCK, 0
            node = edges[node][symbol]
        return node, count

    def _count_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        counts = [
            self.count_pieces(word)
            for word in ([text] if text.isalnum() else _WORD.findall(text))
        ]
        n_unknown = counts.count(None)
        return array(
            "i", (len(counts), sum(filter(None, counts)) + n_unknown, n_unknown)
        ).tobytes()

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_memo"}


def read_vocabulary(spark: SparkSession, path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``.

    SentencePiece pieces are word-initial if they start with the whitespace marker, and continuations
    otherwise. Single characters can be both.
    """
    content = read_model_file(spark, path)
    if not str(path).endswith(".model"):
        return content.decode().split()
    model = SentencePieceProcessor(model_proto=content)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = [
        piece for piece in map(model.id_to_piece, regular_ids) if piece.strip("▁")
    ]
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece for piece in pieces if not piece.startswith("▁")
    }
    return sorted(
        piece for piece in initial_pieces if not piece.startswith(CONTINUATION_PREFIX)
    ) + sorted(continuation_pieces)


def count_tokens(docs: DataFrame, automaton: LongestMatchAutomaton) -> DataFrame:
    """Return ``doc_id, n_words, n_tokens, n_unknown`` for every row.

    Words are split on whitespace, and each punctuation mark is a word. An unmatched word counts as one
    unknown token. Words and texts are never truncated; a null or empty text has zero counts. Null and
    duplicate ``doc_id`` values are passed through, and other columns are ignored.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = apply_text_udf(
        docs.sparkSession, lambda texts: broadcast_automaton.value.count(texts), schema
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
