"""Deep-shallow sorting of selected suffixes of a text.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004): multikey
quicksort orders the suffixes by their leading bytes, and a blind trie orders each group that is still tied.
Every step is vectorised across all groups, and a symbol is eight bytes.
"""

import numpy as np

from crosstally.llm.arrays import (
    PREFIX_MASKS,
    sizes_to_offsets,
    change_mask,
    sliding_uint64,
    parent_indices,
    concat_ranges,
)

SHALLOW_SYMBOLS = 2

_NO_DIFFERENCE = np.iinfo(np.int64).max


class Suffixes:
    """The suffixes of ``text`` at ``starts``, each truncated to its byte length in ``depths``."""

    def __init__(self, text: bytes, starts: np.ndarray, depths: np.ndarray):
        self.words = sliding_uint64(text)
        self.starts = starts
        self.depths = depths

    def symbol(self, suffix_ids: np.ndarray, index: np.ndarray | int) -> np.ndarray:
        """Return each suffix's symbol at ``index``, zero-padded beyond the suffix's depth."""
        positions = np.minimum(self.starts[suffix_ids] + 8 * index, len(self.words) - 1)
        return self.words[positions] & PREFIX_MASKS.take(
            self.depths[suffix_ids] - 8 * index, mode="clip"
        )

    def bit(self, suffix_ids: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Return each suffix's bit at ``index``."""
        return (
            self.symbol(suffix_ids, index >> 6).view(np.int64) >> (63 - (index & 63))
        ) & 1

    def first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first differing bit for each pair of suffixes, or ``_NO_DIFFERENCE`` if equal."""
        diff_bits = np.full(len(left), _NO_DIFFERENCE)
        pending, index = np.arange(len(left)), 0
        while len(pending):
            xor = self.symbol(left[pending], index) ^ self.symbol(right[pending], index)
            differs = xor != 0
            diff_bits[pending[differs]] = 64 * index + _count_leading_zeros(
                xor[differs]
            )
            index += 1
            pending = pending[~differs & (self.depths[left[pending]] > 8 * index)]
        return diff_bits


def sort_suffixes(
    suffixes: Suffixes, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated per-bucket suffix arrays and a mask of entries that differ from their predecessor.

    Entries are indices into ``suffixes.starts``. All suffixes in a bucket must have the same depth.
    """
    rng = np.random.default_rng(0)
    order = np.argsort(buckets)
    is_group_start = change_mask(buckets[order])
    group_starts, sizes = _multikey_quicksort(suffixes, order, is_group_start, rng)
    tied_positions = concat_ranges(group_starts, sizes)
    ranks = _BlindTries(suffixes, order[tied_positions], sizes).ranks(rng)
    by_rank = np.argsort(ranks)
    order[tied_positions] = order[tied_positions[by_rank]]
    is_group_start[tied_positions] = change_mask(ranks[by_rank])
    return order, is_group_start


def has_earlier_duplicate(suffixes: Suffixes, buckets: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that equal an earlier-starting suffix in the same bucket."""
    order, is_group_start = sort_suffixes(suffixes, buckets)
    starts = suffixes.starts[order]
    min_starts = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = starts > min_starts[np.cumsum(is_group_start) - 1]
    return is_duplicate


def _multikey_quicksort(
    suffixes: Suffixes,
    order: np.ndarray,
    is_group_start: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine ``order`` and ``is_group_start`` in place. Return starts and sizes of groups tied at the shallow depth."""
    group_starts = np.flatnonzero(is_group_start)
    sizes = np.diff(group_starts, append=len(order))
    depths = np.zeros(len(group_starts), np.int64)
    while (unsorted := (sizes > 1) & (depths < SHALLOW_SYMBOLS)).any():
        group_starts = group_starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        members = order[concat_ranges(group_starts, sizes)]
        group_ids = parent_indices(sizes)
        symbols = suffixes.symbol(members, depths[group_ids])
        pivots = symbols[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partitions = []
        for selected, depth_step in (
            (symbols < pivots, 0),
            (symbols == pivots, 1),
            (symbols > pivots, 0),
        ):
            selected = np.flatnonzero(selected)
            counts = np.bincount(group_ids[selected], minlength=len(sizes))
            order[concat_ranges(group_starts, counts)] = members[selected]
            is_group_start[group_starts[counts > 0]] = True
            partitions.append((group_starts, counts, depths + depth_step))
            group_starts = group_starts + counts
        group_starts, sizes, depths = map(np.concatenate, zip(*partitions))
    group_starts = np.flatnonzero(is_group_start)
    sizes = np.diff(group_starts, append=len(order))
    return group_starts[sizes > 1], sizes[sizes > 1]


class _BlindTries:
    """One binary blind trie per group of ``members``. Each node stores only the index of the bit it branches on.

    ``links`` holds each trie's root, followed by two child slots per member for the node created by its insertion.
    A link is a member's index (pointing to that node) or its bitwise complement (pointing to the member's leaf).
    """

    def __init__(self, suffixes: Suffixes, members: np.ndarray, sizes: np.ndarray):
        self.suffixes, self.members = suffixes, members
        self.root = parent_indices(sizes)
        self.heads = sizes_to_offsets(sizes)[:-1]
        self.links = np.concatenate((~self.heads, np.zeros(2 * len(members), np.int64)))
        self.branch_bit = np.zeros(len(members), np.int64)

    def ranks(self, rng: np.random.Generator) -> np.ndarray:
        """Insert all members and return their sort ranks. Equal members of a group share a rank.

        Each member descends by branch bits alone, then a single comparison with the leaf it reaches gives its branch
        point. When several members branch at the same link, one is inserted and the rest retry in the next round.
        """
        leaf_ids = np.arange(len(self.members))
        pending = rng.permutation(np.delete(leaf_ids, self.heads))
        while len(pending):
            reached_leaves = ~self.links[
                self._descend(pending, np.full(len(pending), _NO_DIFFERENCE))
            ]
            diff_bits = self.suffixes.first_difference(
                self.members[pending], self.members[reached_leaves]
            )
            is_equal = diff_bits == _NO_DIFFERENCE
            leaf_ids[pending[is_equal]] = reached_leaves[is_equal]
            pending = pending[~is_equal]
            diff_bits = diff_bits[~is_equal]
            slots, selected = np.unique(
                self._descend(pending, diff_bits), return_index=True
            )
            self._branch(slots, pending[selected], diff_bits[selected])
            pending = np.delete(pending, selected)
        return self._leaf_ranks()[leaf_ids]

    def _left_child(self, nodes: np.ndarray) -> np.ndarray:
        return len(self.heads) + 2 * nodes

    def _descend(self, member_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the first slot on each member's path that points to a leaf or to a node at or past its bit limit."""
        slots = self.root[member_ids]
        active = np.arange(len(member_ids))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bit[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            directions = self.suffixes.bit(
                self.members[member_ids[active]], self.branch_bit[nodes]
            )
            slots[active] = self._left_child(nodes) + directions
        return slots

    def _branch(
        self, slots: np.ndarray, member_ids: np.ndarray, diff_bits: np.ndarray
    ) -> None:
        left = self._left_child(member_ids)
        directions = self.suffixes.bit(self.members[member_ids], diff_bits)
        self.branch_bit[member_ids] = diff_bits
        self.links[left + directions] = ~member_ids
        self.links[left + 1 - directions] = self.links[slots]
        self.links[slots] = member_ids

    def _leaf_ranks(self) -> np.ndarray:
        """Count the leaves in each subtree bottom-up, then assign their ranks top-down."""
        levels = []
        leaf_slots = [np.zeros(0, np.int64)]
        slots = np.arange(len(self.heads))
        while len(slots):
            leaf_slots.append(slots[self.links[slots] < 0])
            parents = slots[self.links[slots] >= 0]
            left = self._left_child(self.links[parents])
            levels.append((parents, left))
            slots = np.concatenate((left, left + 1))
        leaf_counts = np.ones(len(self.links), np.int64)
        for parents, left in reversed(levels):
            leaf_counts[parents] = leaf_counts[left] + leaf_counts[left + 1]
        min_rank = np.concatenate(
            (self.heads, np.zeros(2 * len(self.members), np.int64))
        )
        for parents, left in levels:
            min_rank[left], min_rank[left + 1] = (
                min_rank[parents],
                min_rank[parents] + leaf_counts[left],
            )
        leaf_slots = np.concatenate(leaf_slots)
        ranks = np.zeros(len(self.members), np.int64)
        ranks[~self.links[leaf_slots]] = min_rank[leaf_slots]
        return ranks


def _count_leading_zeros(words: np.ndarray) -> np.ndarray:
    return 64 - np.searchsorted(
        np.uint64(1) << np.arange(64, dtype=np.uint64), words, "right"
    )
