"""Executor-side inverted index over a block of vectors, used to sum their weights for many sites' words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of most frequent words whose weights are stored in a dense matrix.
_DENSE_WORDS = 128
# Approximate number of postings accumulated per step for the remaining words.
_MATCHES_PER_STEP = 1 << 17


class InvertedIndex:
    """Per-word posting lists for sparse vectors given as ``words`` and ``weights``."""

    def __init__(self, vectors: pa.Table):
        words = pc.list_flatten(vectors["words"]).to_numpy()
        order = np.argsort(words)
        self._size = len(vectors)
        self._owners = (
            pc.list_parent_indices(vectors["words"]).to_numpy().astype(np.int32)[order]
        )
        self._weights = pc.list_flatten(vectors["weights"]).to_numpy()[order]
        self._words, self._counts = np.unique(words, return_counts=True)
        self._starts = self._counts.cumsum() - self._counts
        frequent_word_ids = np.argsort(-self._counts)[:_DENSE_WORDS]
        self._dense_row = np.full(len(self._words), -1)
        self._dense_row[frequent_word_ids] = np.arange(len(frequent_word_ids))
        self._dense = np.zeros((len(frequent_word_ids), self._size))
        self._add(self._dense, np.arange(len(frequent_word_ids)), frequent_word_ids)

    def sums(self, word_sets: pa.Array) -> np.ndarray:
        """Sum each vector's weights over each list of distinct words, returning a (lists, vectors) matrix."""
        if not len(self._words):
            return np.zeros((len(word_sets), self._size))
        words = word_sets.flatten().to_numpy()
        word_ids = np.searchsorted(self._words, words).clip(max=len(self._words) - 1)
        is_indexed = self._words[word_ids] == words
        rows = pc.list_parent_indices(word_sets).to_numpy()[is_indexed]
        word_ids = word_ids[is_indexed]
        is_dense = self._dense_row[word_ids] >= 0
        indicators = np.zeros((len(word_sets), len(self._dense)))
        indicators[rows[is_dense], self._dense_row[word_ids[is_dense]]] = 1
        totals = indicators @ self._dense
        self._add(totals, rows[~is_dense], word_ids[~is_dense])
        return totals

    def _add(self, totals: np.ndarray, rows: np.ndarray, word_ids: np.ndarray) -> None:
        """Add the weights for ``word_ids`` to ``totals`` in place, at ``rows``, which must be ascending."""
        if not len(rows):
            return
        split_points = (
            np.flatnonzero(
                np.diff(self._counts[word_ids].cumsum() // _MATCHES_PER_STEP)
            )
            + 1
        )
        for chunk_rows, chunk_word_ids in zip(
            np.split(rows, split_points), np.split(word_ids, split_points)
        ):
            counts = self._counts[chunk_word_ids]
            chunk_totals = totals[chunk_rows[0] : chunk_rows[-1] + 1]
            offsets = self._starts[chunk_word_ids] + counts - counts.cumsum()
            posting_indices = np.arange(counts.sum()) + offsets.repeat(counts)
            flat_indices = ((chunk_rows - chunk_rows[0]) * self._size).repeat(
                counts
            ) + self._owners[posting_indices]
            chunk_totals += np.bincount(
                flat_indices, self._weights[posting_indices], chunk_totals.size
            ).reshape(chunk_totals.shape)
