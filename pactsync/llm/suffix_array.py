"""Non-recursive suffix array construction (Baier, "Linear-Time Suffix Sorting", 2016).

Phase one groups suffixes by their longest Lyndon prefix. It processes groups in descending order,
appending each group's prefix to that of its members' previous smaller suffixes. Phase two processes
groups in ascending order and sorts each one by the suffixes that follow the prefix.

The algorithm is vectorized across texts: each step processes the current group of every text with
a few array operations. Positions and suffix array slots are relative to the concatenated texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pactsync.llm.arrays import (
    get_lengths,
    get_sequence_indices,
    expand_ranges,
    find_runs,
    get_start_offsets,
)

# Sentinel for a position outside a text. Used as an index, it selects an extra trailing element.
_NONE = -1


class _FinalGroups(NamedTuple):
    """One group per text. Each member is ``repeats`` copies of its Lyndon prefix, then ``rest``."""

    slots: np.ndarray
    members: np.ndarray
    group: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


class _Grouping:
    """Ordered suffix groups. Each group is a range of slots, identified by its first slot."""

    def __init__(self, keys: np.ndarray):
        self.suffix_at = np.argsort(keys)
        self._slot_of = np.empty(len(keys), np.int64)
        self._slot_of[self.suffix_at] = np.arange(len(keys))
        starts, sizes = find_runs(keys[self.suffix_at])
        self.group_of = np.append(np.repeat(starts, sizes)[self._slot_of], _NONE)
        self._sizes = np.repeat(sizes, sizes)

    def promote(self, suffixes: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move suffixes into new groups directly after their current ones, one per chain length."""
        order = np.argsort(self.group_of[suffixes] * len(self._sizes) + chain_lengths)
        suffixes = suffixes[order]
        chain_lengths = chain_lengths[order]
        old_groups = self.group_of[suffixes]
        starts, moved_counts = find_runs(old_groups)
        self._sizes[old_groups[starts]] -= moved_counts
        group_ends = old_groups + self._sizes[old_groups]
        target_slots = expand_ranges(group_ends[starts], moved_counts)

        starts, sizes = find_runs(old_groups, chain_lengths)
        self.group_of[suffixes] = np.repeat(target_slots[starts], sizes)
        self._sizes[target_slots[starts]] = sizes

        displaced = self.suffix_at[target_slots]
        old_slots = self._slot_of[suffixes]
        self._place(
            displaced[self.group_of[displaced] < group_ends],
            old_slots[old_slots < group_ends],
        )
        self._place(suffixes, target_slots)

    def _place(self, suffixes: np.ndarray, slots: np.ndarray) -> None:
        self.suffix_at[slots] = suffixes
        self._slot_of[suffixes] = slots


def suffix_arrays(texts: list[bytes]) -> np.ndarray:
    """Return the concatenated per-text suffix arrays, as offsets into the concatenated texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = get_lengths(texts)
    suffixes = np.empty(len(data), np.int64)
    ranks = np.full(len(data) + 1, _NONE)
    for groups in reversed(list(_group_by_lyndon_prefix(data, sizes[sizes > 0]))):
        # The suffix after the repeated prefix is in a lower group, so its rank is already known.
        sorted_members = groups.members[
            np.lexsort((ranks[groups.rest], groups.repeats, groups.group))
        ]
        suffixes[groups.slots] = sorted_members
        ranks[sorted_members] = groups.slots
    return suffixes


def _group_by_lyndon_prefix(
    data: np.ndarray, sizes: np.ndarray
) -> Iterator[_FinalGroups]:
    """Yield the final groups of all texts in descending order."""
    grouping = _Grouping(get_sequence_indices(sizes) << 8 | data)
    lower_bounds = get_start_offsets(sizes)
    upper_bounds = lower_bounds + sizes
    # For each suffix, track the nearest preceding suffix in an unfinished group and the prefix end.
    previous = np.arange(-1, len(data))
    prefix_end = np.arange(1, len(data) + 2)
    previous[lower_bounds] = prefix_end[upper_bounds - 1] = _NONE

    while len(upper_bounds):
        current = grouping.group_of[grouping.suffix_at[upper_bounds - 1]]
        slots = expand_ranges(current, upper_bounds - current)
        members = np.sort(grouping.suffix_at[slots])
        group_ids = np.repeat(current, upper_bounds - current)

        # Consecutive members form a chain that shares the same previous smaller suffix.
        chain_starts = np.flatnonzero(grouping.group_of[previous[members]] != group_ids)
        chain_stops = np.append(chain_starts[1:], len(members))
        chain_lengths = chain_stops - chain_starts
        prev_smaller = previous[members[chain_starts]]
        ends = prefix_end[members[chain_stops - 1]]
        previous[ends], prefix_end[prev_smaller] = prev_smaller, ends
        grouping.promote(
            prev_smaller[prev_smaller != _NONE], chain_lengths[prev_smaller != _NONE]
        )

        repeats = np.repeat(chain_stops, chain_lengths) - np.arange(len(members))
        yield _FinalGroups(
            slots, members, group_ids, repeats, np.repeat(ends, chain_lengths)
        )
        upper_bounds = current[current > lower_bounds]
        lower_bounds = lower_bounds[current > lower_bounds]
