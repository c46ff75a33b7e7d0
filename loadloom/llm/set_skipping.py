"""The two skipping techniques for set similarity joins from Wang, Qin, Lin, Zhang and Chang (2017).

``probe_lists`` skips inverted index entries, and ``Family`` skips intersections by deriving a set's
results from those of a similar set. Each operates on one bounded partition of the join.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from loadloom.llm.arrays import (
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    mark_run_starts,
)

_PAIRS_PER_BATCH = 1 << 15
_TOKENS_PER_BATCH = 2_048


def probe_lists(
    is_list_start: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each candidate pair of entries that share a posting list, exactly once.

    Each entry has its set's size and a maximum match size: the largest set it can still match, given that
    the tokens before its position cannot overlap. Within a list, entries are grouped into blocks by ascending
    set size, and each block is sorted by position, i.e. by descending maximum match size. A probe scans only the
    blocks up to its maximum match size, and stops in each at the first entry that fails the positional filter,
    since all later entries fail too. Pairs are yielded in bounded batches, regardless of the list's length.
    """
    is_block_start = is_list_start | mark_run_starts(sizes)
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    list_keys = np.cumsum(is_list_start) << 32
    block_keys = (list_keys + sizes)[block_starts]
    entry_keys = (block_ids << 32) - max_match_sizes
    probes = np.flatnonzero(~is_list_start[1:])
    stop_blocks = np.searchsorted(
        block_keys, list_keys[probes] + max_match_sizes[probes], "right"
    )
    for probe_indices, probed_blocks in _batched_ranges(block_ids[probes], stop_blocks):
        probe_entries = probes[probe_indices]
        stop_entries = np.searchsorted(
            entry_keys, (probed_blocks << 32) - sizes[probe_entries], "right"
        )
        for scan_indices, candidates in _batched_ranges(
            np.maximum(block_starts[probed_blocks], probe_entries + 1), stop_entries
        ):
            yield probe_entries[scan_indices], candidates


def _batched_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``ranges`` in batches of about ``_PAIRS_PER_BATCH`` values, without splitting a range."""
    batch_starts = np.flatnonzero(
        mark_run_starts(
            lengths_to_offsets(np.maximum(stops - starts, 0))[:-1] // _PAIRS_PER_BATCH
        )
    )
    for batch_start, batch_end in zip(batch_starts, [*batch_starts[1:], len(starts)]):
        range_indices, values = ranges(
            starts[batch_start:batch_end], stops[batch_start:batch_end]
        )
        yield range_indices + batch_start, values


class Family(NamedTuple):
    """A group of similar sets, delta-encoded against one reference set, the ``leader``.

    Delta ``i`` adds token ``tokens[i]`` to member ``owners[i]`` if ``signs[i]`` is 1, and removes it if -1.
    """

    leader: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> "Family":
        """Build a family from sorted, non-empty sets. The leader is the member that minimises the number of deltas."""
        sizes = np.array([len(tokens) for tokens in sets])
        if len(sets) == 1:
            return cls(sets[0], sizes, *np.zeros((3, 0), np.int64))
        _, inverse, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        leader = sets[
            np.add.reduceat(
                2 * token_counts[inverse] - len(sets), lengths_to_offsets(sizes)[:-1]
            ).argmax()
        ]
        deltas = [np.setxor1d(tokens, leader, assume_unique=True) for tokens in sets]
        tokens = np.concatenate(deltas)
        owners = offsets_to_row_indices(
            lengths_to_offsets([len(delta) for delta in deltas])
        )
        return cls(
            leader, sizes, owners, tokens, np.where(_isin_sorted(leader, tokens), -1, 1)
        )

    def links(self, other: "Family", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of which members match which of ``other``, at Jaccard similarity >= ``threshold``."""
        # overlap / (size + other size - overlap) >= numerator / denominator, rearranged to update one matrix in place.
        numerator, denominator = threshold.as_integer_ratio()
        weighted = self.overlaps(other)
        weighted *= numerator + denominator
        weighted -= self.sizes[:, None] * numerator
        return weighted >= other.sizes * numerator

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the matrix of intersection sizes between this family's members and those of ``other``.

        Only the two leaders are fully intersected. This leader's overlap with every member of ``other`` is derived
        from that, and each member's overlaps are then computed by adjusting the leader's for its few deltas.
        """
        leader_overlaps = _isin_sorted(other.leader, self.leader).sum() + other._gains(
            self.leader
        )
        overlaps = leader_overlaps + self._gains(other.leader)[:, None]
        shared_delta_tokens = np.intersect1d(self.tokens, other.tokens)
        for start in range(0, len(shared_delta_tokens), _TOKENS_PER_BATCH):
            batch = shared_delta_tokens[start : start + _TOKENS_PER_BATCH]
            overlaps += (self._changes_of(batch) @ other._changes_of(batch).T).astype(
                np.int64
            )
        return overlaps

    def _gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``tokens`` minus the leader's overlap with them."""
        return np.bincount(
            self.owners, self.signs * _isin_sorted(tokens, self.tokens), len(self.sizes)
        ).astype(np.int64)

    def _changes_of(self, tokens: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        mask = _isin_sorted(tokens, self.tokens)
        matrix[self.owners[mask], np.searchsorted(tokens, self.tokens[mask])] = (
            self.signs[mask]
        )
        return matrix


def _isin_sorted(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )
