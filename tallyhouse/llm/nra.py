"""Top-k retrieval over impact-sorted posting lists with No Random Access (NRA; Fagin, Lotem and Naor, 2003).

A query's posting lists are only read sequentially. A document's *lower bound* is the sum of its gains read so far.
Its *upper bound* adds the gain at the cursor of each list in which it has not yet been seen. A document is pruned
when its upper bound falls below the k-th highest lower bound. The scan stops when the two bounds are equal for
every remaining candidate, so membership, ties and scores are all exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, positions_in_runs


class TopKResult(NamedTuple):
    """Top-k documents, their exact scores, and the number of postings read to find them."""

    documents: np.ndarray
    scores: np.ndarray
    postings_read: int


class ImpactLists:
    """Concatenated lists of (document, gain) postings over ``document_count`` documents, each by descending gain."""

    def __init__(
        self,
        lengths: np.ndarray,
        documents: np.ndarray,
        gains: np.ndarray,
        document_count: int,
    ):
        self.offsets = lengths_to_offsets(lengths)
        self.documents = documents
        self.document_count = document_count
        self.gains = np.append(gains, 0)
        # The keys are sorted across all lists, so one searchsorted call finds how far to read in each.
        self._stride = int(self.gains.max()) + 1
        self._keys = np.repeat(np.arange(len(lengths)) * self._stride, lengths) - gains

    def best(self, list_ids: np.ndarray, k: int, floor: int = 1) -> TopKResult:
        """Return the top ``k`` documents by total gain over the given lists, including ties with the k-th.

        Scores below ``floor``, which must be at least 1, are excluded. A higher floor stops the scan earlier.
        """
        cursors = self.offsets[list_ids]
        ends = self.offsets[list_ids + 1]
        lower = np.zeros(self.document_count, np.int64)
        is_candidate = np.ones(self.document_count, bool)
        seen_docs = seen_lists = np.empty(0, np.int64)
        while True:
            frontier = np.where(cursors < ends, self.gains[cursors], 0)
            upper = lower + frontier.sum()
            np.subtract.at(upper, seen_docs, frontier[seen_lists])
            is_candidate &= upper >= max(
                np.partition(lower, -k)[-k] if k <= len(lower) else 0, floor
            )
            candidates = np.flatnonzero(is_candidate)
            if np.array_equal(lower[candidates], upper[candidates]):
                return TopKResult(
                    candidates,
                    lower[candidates],
                    int((cursors - self.offsets[list_ids]).sum()),
                )

            affects_bound = is_candidate[seen_docs] & (frontier[seen_lists] > 0)
            seen_docs = seen_docs[affects_bound]
            seen_lists = seen_lists[affects_bound]
            # Read each list with an unseen candidate down to half the highest gain remaining in those lists.
            is_active = (frontier > 0) & (
                np.bincount(seen_lists, minlength=len(list_ids)) < len(candidates)
            )
            stops = self._keys.searchsorted(
                list_ids * self._stride - frontier[is_active].max() // 2, side="right"
            )
            counts = np.where(is_active, stops - cursors, 0)
            positions = np.repeat(cursors, counts) + positions_in_runs(counts)
            documents = self.documents[positions].astype(np.int64)
            cursors = cursors + counts
            np.add.at(lower, documents, self.gains[positions])
            seen_docs = np.append(seen_docs, documents)
            seen_lists = np.append(
                seen_lists, np.repeat(np.arange(len(list_ids)), counts)
            )
