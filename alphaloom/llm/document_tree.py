"""An FP-tree of documents (after Han et al. 2000) with branch-and-bound top-k search.

A document's path is its terms in descending frequency order, so documents share long prefixes.
Non-branching chains are compressed, and documents are attached as leaves where their paths end.

Each node stores the maximum count of every term and the minimum length norm in its subtree. Scores
increase with counts and decrease with the norm, so scoring a node as if it were a document gives an
upper bound for its whole subtree. At a leaf, that bound is the exact score.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from alphaloom.llm.arrays import (
    sizes_to_offsets,
    build_binary_array,
    offsets_to_segment_ids,
    ranges,
    common_prefix_lengths,
)

_GAINS_PER_BATCH = 1 << 17


class TermVectors(NamedTuple):
    """Sparse term counts. Document i's `terms` and `counts` span `bounds[i]` to `bounds[i + 1]`."""

    doc_ids: np.ndarray
    norms: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


class QueryBatch(NamedTuple):
    """Query `terms` and their `weights`, delimited by `bounds`. Each query has at least one term."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class TopKResults:
    """The current top-k documents per query. The k-th best is the threshold for new candidates."""

    def __init__(self, n_queries: int, k: int):
        self._n_best = k
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_queries)]
        self._last_score = np.zeros(n_queries, np.int64)
        self._last_id = np.full(n_queries, np.iinfo(np.int64).min)

    def would_take(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_id: int
    ) -> np.ndarray:
        """Return a mask of queries whose top k the document would enter. Lower ids win ties."""
        return (
            scores + (doc_id < self._last_id[query_ids]) > self._last_score[query_ids]
        )

    def take(self, query_ids: np.ndarray, scores: np.ndarray, doc_id: int) -> None:
        for query_id, score in zip(query_ids.tolist(), scores.tolist()):
            heap = self._heaps[query_id]
            push = heapq.heappush if len(heap) < self._n_best else heapq.heapreplace
            push(heap, (score, -doc_id))
            if len(heap) == self._n_best:
                self._last_score[query_id], self._last_id[query_id] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """Yield all results as (query id, document id, score) tuples."""
        for query_id, heap in enumerate(self._heaps):
            yield from ((query_id, -negated_id, score) for score, negated_id in heap)


class DocumentTree:
    """An FP-tree over terms numbered by descending frequency.

    Documents are the first nodes, and the root is the last.
    """

    def __init__(self, docs: TermVectors, n_terms: int):
        self._n_docs = len(docs.doc_ids)
        self._forks = _forks(docs)
        shape = (self._n_docs + len(self._forks), n_terms)
        self._max_counts = np.zeros(
            shape, np.min_scalar_type(docs.counts.max(initial=0))
        )
        self._max_counts[offsets_to_segment_ids(docs.bounds), docs.terms] = docs.counts
        min_norms = docs.norms.tolist()
        self._min_ids = docs.doc_ids.tolist()
        for node, children in enumerate(self._forks, self._n_docs):
            self._max_counts[children].max(axis=0, out=self._max_counts[node])
            min_norms.append(min(min_norms[child] for child in children))
            self._min_ids.append(min(self._min_ids[child] for child in children))
        self._min_norms = np.array(min_norms)

    def search(self, queries: QueryBatch, top_k: TopKResults) -> int:
        """Update `top_k` with this tree's documents and return the number of bounds evaluated.

        All queries share one depth-first traversal, but each prunes subtrees using its own bound.
        """
        root = len(self._min_ids) - 1
        all_query_ids = np.arange(len(queries.bounds) - 1)
        stack = [(root, all_query_ids, self._bounds([root], queries, all_query_ids)[0])]
        n_bounds = 0
        while stack:
            node, active_ids, upper_bounds = stack.pop()
            n_bounds += len(active_ids)
            is_candidate = top_k.would_take(
                active_ids, upper_bounds, self._min_ids[node]
            )
            active_ids = active_ids[is_candidate]
            if not len(active_ids):
                continue
            if node < self._n_docs:
                top_k.take(active_ids, upper_bounds[is_candidate], self._min_ids[node])
                continue
            children = self._forks[node - self._n_docs]
            upper_bounds = self._bounds(children, queries, active_ids)
            most_promising_last = np.argsort(upper_bounds.sum(axis=1)).tolist()
            stack += [
                (children[child], active_ids, upper_bounds[child])
                for child in most_promising_last
            ]
        return n_bounds

    def _bounds(
        self, nodes: list[int], queries: QueryBatch, active_ids: np.ndarray
    ) -> np.ndarray:
        """Compute an upper bound on the scores in each node's subtree for each active query."""
        n_terms = queries.bounds[active_ids + 1] - queries.bounds[active_ids]
        term_indices = ranges(queries.bounds[active_ids], n_terms)
        query_starts = np.cumsum(n_terms) - n_terms
        terms = queries.terms[term_indices]
        weights = queries.weights[term_indices]
        upper_bounds = np.empty((len(nodes), len(active_ids)), np.int64)
        batch_size = max(1, _GAINS_PER_BATCH // len(term_indices))
        for start in range(0, len(nodes), batch_size):
            batch = nodes[start : start + batch_size]
            counts = self._max_counts[batch].take(terms, axis=1).astype(np.int64)
            gains = 10**9 * counts // (1_000 * counts + self._min_norms[batch, None])
            upper_bounds[start : start + batch_size] = np.add.reduceat(
                weights * gains, query_starts, axis=1
            )
        return upper_bounds


def _forks(docs: TermVectors) -> list[list[int]]:
    """Return the children of each internal node (where paths branch or end), in bottom-up order."""
    sorted_terms = np.sort(
        offsets_to_segment_ids(docs.bounds) << 32 | docs.terms
    ).astype(np.uint32)
    paths = build_binary_array(
        sorted_terms.astype(">u4").view(np.uint8), docs.bounds * sorted_terms.itemsize
    )
    order = np.asarray(pc.sort_indices(paths))
    sizes = np.diff(docs.bounds)[order]
    prefix_lengths = common_prefix_lengths(
        sorted_terms[ranges(docs.bounds[order], sizes)], sizes_to_offsets(sizes)
    )

    internal_nodes, stack = [], [(-1, [])]
    for node, depth in zip(order.tolist(), [*prefix_lengths[1:].tolist(), -1]):
        while stack[-1][0] > depth:
            internal_nodes.append([*stack.pop()[1], node])
            node = len(order) + len(internal_nodes) - 1
        if stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return internal_nodes
