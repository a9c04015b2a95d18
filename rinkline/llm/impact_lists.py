"""Top-k search over impact-sorted posting lists without random access (NRA; Fagin, Lotem and Naor 2003).

The posting lists of a query's terms are only read sequentially. The postings read so far give a lower bound on each
document's score. Adding the next impact of every list in which it hasn't been seen yet gives an upper bound.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rinkline.llm.words import concat_ranges

INITIAL_READ_SIZE = 32
READ_GROWTH_FACTOR = 3


class Ranking(NamedTuple):
    """The top documents' `slots` and `scores` in descending score order, and the number of postings read."""

    slots: np.ndarray
    scores: np.ndarray
    postings_read: int


@dataclass(frozen=True)
class ImpactLists:
    """Posting lists, where list t holds the documents `slots[bounds[t]:bounds[t + 1]]` by descending `impacts`.

    `floors[d]` is a lower bound on document d's impacts, so once a list's next impact is below it, the rest of that
    list cannot contain d.
    """

    bounds: np.ndarray
    slots: np.ndarray
    impacts: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(
        cls,
        lengths: np.ndarray,
        slots: np.ndarray,
        impacts: np.ndarray,
        floors: np.ndarray,
    ) -> "ImpactLists":
        """Build from concatenated posting lists of the given `lengths`, sorting each by descending impact."""
        list_ids = np.repeat(np.arange(len(lengths)), lengths)
        order = np.argsort(list_ids * (impacts.max(initial=0) + 1) - impacts)
        return cls(
            np.append(0, np.cumsum(lengths)), slots[order], impacts[order], floors
        )

    def best(self, terms: np.ndarray, weights: np.ndarray, top_k: int) -> Ranking:
        """Return the `top_k` documents with a positive score, the sum of weight times impact over `terms`.

        Ties go to the lower slot. Reading stops once every document that could still reach the top k, even by a tie,
        has its final score.
        """
        cursors = self.bounds[terms]
        ends = self.bounds[terms + 1]
        read_size = INITIAL_READ_SIZE
        lower_bounds = np.zeros(len(self.floors), np.int64)
        all_slots = np.arange(len(self.floors))
        seen_slots = seen_lists = np.zeros(0, np.int64)
        while True:
            counts = np.minimum(ends - cursors, read_size)
            posting_idx = concat_ranges(cursors, counts)
            list_idx = np.repeat(np.arange(len(terms)), counts)
            np.add.at(
                lower_bounds,
                self.slots[posting_idx],
                weights[list_idx] * self.impacts[posting_idx],
            )
            seen_slots = np.append(seen_slots, self.slots[posting_idx])
            seen_lists = np.append(seen_lists, list_idx)
            cursors = cursors + counts
            read_size = read_size * READ_GROWTH_FACTOR

            next_impacts = np.zeros(len(terms), np.int64)
            next_impacts[cursors < ends] = self.impacts[cursors[cursors < ends]]
            upper_bounds = lower_bounds + self._unread(
                next_impacts, weights, seen_slots, seen_lists
            )
            top_slots = np.argsort(-lower_bounds, kind="stable")[
                : min(top_k, np.count_nonzero(lower_bounds))
            ]
            threshold, kth_slot = (
                (lower_bounds[top_slots[-1]], top_slots[-1])
                if len(top_slots) == top_k
                else (0, -1)
            )
            is_candidate = (upper_bounds > threshold) | (
                (upper_bounds == threshold) & (all_slots <= kth_slot)
            )
            if not (is_candidate & (upper_bounds > lower_bounds)).any():
                return Ranking(top_slots, lower_bounds[top_slots], len(seen_slots))

    def _unread(
        self,
        next_impacts: np.ndarray,
        weights: np.ndarray,
        seen_slots: np.ndarray,
        seen_lists: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the score each document can still gain, given each list's next impact."""
        gains = weights * next_impacts
        order = np.argsort(-next_impacts)
        eligible_list_counts = np.searchsorted(
            -next_impacts[order], -self.floors, side="right"
        )
        max_remaining = np.append(0, np.cumsum(gains[order]))[eligible_list_counts]
        np.subtract.at(
            max_remaining,
            seen_slots,
            gains[seen_lists] * (next_impacts[seen_lists] >= self.floors[seen_slots]),
        )
        return max_remaining
