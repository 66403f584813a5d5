"""Exact top-k dot-product search over sparse vectors using a block-max inverted index.

Indexed vectors are grouped into blocks, and each term's posting list stores its maximum weight per block
(Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011). These maxima give an upper bound
on each block's scores, so a search scans blocks by descending bound and prunes those below the k-th best score.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fibrescout.llm import arrays


class SparseVectors(NamedTuple):
    """Sparse vectors with positive weights, stored contiguously. ``sizes`` holds each vector's term count."""

    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the terms and weights of each vector."""
        for start, end in pairwise(arrays.offsets(self.sizes).tolist()):
            yield self.terms[start:end], self.weights[start:end]

    def take(self, rows: np.ndarray) -> "SparseVectors":
        """Select vectors by row index."""
        entry_indices = arrays.concat_ranges(
            arrays.offsets(self.sizes)[rows], self.sizes[rows]
        )
        return SparseVectors(
            self.sizes[rows], self.terms[entry_indices], self.weights[entry_indices]
        )

    def to_unit_length(self, factors: np.ndarray) -> "SparseVectors":
        """Scale weights by per-term factors, drop terms with factor 0, and L2-normalize each vector."""
        weights = self.weights * factors[self.terms]
        rows = arrays.run_indices(self.sizes)
        mask = weights > 0
        norms = np.sqrt(np.bincount(rows, weights**2))
        return SparseVectors(
            arrays.sum_runs(mask, self.sizes),
            self.terms[mask],
            weights[mask] / norms[rows[mask]],
        )


class BlockMaxIndex:
    """Inverted index with postings grouped into segments, one per (term, block) pair."""

    def __init__(self, vectors: SparseVectors, n_terms: int, block_size: int = 64):
        rows = arrays.run_indices(vectors.sizes)
        # Cluster vectors into blocks by their highest-weighted term to keep other blocks' upper bounds low.
        weight_order = np.lexsort((-vectors.weights, rows))
        top_entries = weight_order[arrays.flag_run_starts(rows[weight_order])]
        sorted_rows = rows[
            top_entries[
                np.lexsort((vectors.weights[top_entries], vectors.terms[top_entries]))
            ]
        ]
        row_to_block = np.zeros(len(vectors.sizes), np.int64)
        row_to_block[sorted_rows] = np.arange(len(sorted_rows)) // block_size

        order = np.lexsort((row_to_block[rows], vectors.terms))
        terms = vectors.terms[order]
        blocks = row_to_block[rows[order]]
        self._rows = rows[order].astype(np.int32)
        self._weights = vectors.weights[order]
        self._segment_starts, self._segment_sizes = arrays.find_runs(
            arrays.flag_run_starts(terms, blocks)
        )
        self._segment_blocks = blocks[self._segment_starts]
        self._segment_maxima = np.maximum.reduceat(self._weights, self._segment_starts)
        self._term_sizes = np.bincount(terms[self._segment_starts], minlength=n_terms)
        self._term_starts = arrays.offsets(self._term_sizes)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` vectors that share a term with the query.

        Ties are broken by the lowest row index.
        """
        top_rows = np.empty(0, np.int32)
        top_scores = np.empty(0)
        if not len(terms):
            return top_rows, top_scores
        segments = arrays.concat_ranges(
            self._term_starts[terms], self._term_sizes[terms]
        )
        query_weights = np.repeat(weights, self._term_sizes[terms])
        blocks = self._segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._segment_maxima[segments]
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        batch_size = 4
        while len(pending_blocks):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            rows, scores = self._scores(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.concatenate([top_rows, rows])
            scores = np.concatenate([top_scores, scores])
            top_indices = np.lexsort((rows, -scores))[:k]
            top_rows = rows[top_indices]
            top_scores = scores[top_indices]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_indices) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_rows, top_scores

    def _scores(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._segment_sizes[segments]
        postings = arrays.concat_ranges(self._segment_starts[segments], sizes)
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, np.repeat(query_weights, sizes) * self._weights[postings]
        )
