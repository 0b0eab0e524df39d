"""Count tokens in linear time using greedy longest-match WordPiece tokenization.

The automaton is LinMaxMatch from X. Song et al., "Fast WordPiece Tokenization", EMNLP 2021,
with each list of popped tokens reduced to its length. The pieces are never materialized.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost.llm.batches import BoundedCache, array_udf, lengths_to_offsets
from milepost.llm.columns import text_or_empty, with_struct_fields
from milepost.llm.tokens.vocabularies import read_word_pieces

_ROOT = 0


def count_tokens(
    docs: DataFrame, vocabulary_path: str | Path | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` counts for each text, without a shuffle.

    Words are split on whitespace and have no length limit. A word that cannot be tokenized is
    unknown and counts as one token. Null, empty and blank texts have counts of 0. With a BPE
    vocabulary, the greedy count only approximates the count produced by the model's merges.
    """
    count_cache = BoundedCache(
        LongestMatchAutomaton(read_word_pieces(vocabulary_path)).count
    )

    def count_word_pieces(texts: pa.Array) -> pa.Array:
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary.cast(pa.large_binary())
        piece_counts = np.array(
            [count_cache[word] for word in unique_words.to_pylist()], np.int64
        )
        is_word = pc.binary_length(unique_words).to_numpy() > 0
        metrics = {
            "n_words": is_word,
            "n_tokens": is_word * np.maximum(piece_counts, 1),
            "n_unknown": is_word & (piece_counts == 0),
        }
        indices = words.indices.to_numpy()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        totals = [
            pa.array(np.diff(lengths_to_offsets(metric[indices])[offsets]))
            for metric in metrics.values()
        ]
        return pa.StructArray.from_arrays(totals, list(metrics))

    count_udf = array_udf(
        count_word_pieces, "n_words long, n_tokens long, n_unknown long"
    )
    return with_struct_fields(docs, count_udf(text_or_empty(text)))


class LongestMatchAutomaton:
    """A byte-level trie of pieces, in which a leading space marks the start of a word.

    When a node has no edge for the next byte, greedy matching emits ``pops`` pieces from the
    matched prefix and follows the ``failure`` link to the node for the remaining suffix.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.failure: list[int | None] = [None] * len(self.edges)
        self.pops = [0] * len(self.edges)

        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.edges[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _ROOT, 1
                else:
                    self._link(parent, byte, node)
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, count = _ROOT, 0
        for byte in b" " + word:
            while byte not in edges[node]:
                count += pops[node]
                if (node := failure[node]) is None:
                    return 0
            node = edges[node][byte]
        while node != _ROOT:
            count += pops[node]
            if (node := failure[node]) is None:
                return 0
        return count

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self.edges[node].setdefault(byte, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, parent: int, byte: int, node: int) -> None:
        fallback = self.failure[parent]
        n_pops = self.pops[parent]
        while fallback is not None and byte not in self.edges[fallback]:
            fallback, n_pops = self.failure[fallback], n_pops + self.pops[fallback]
        if fallback is not None:
            self.failure[node], self.pops[node] = self.edges[fallback][byte], n_pops
