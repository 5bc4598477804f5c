"""Find windows (fixed-length byte substrings of passages) that duplicate an earlier window.

A window's anchor is its minimizer: the lowest hash among its short substrings. Equal windows have equal anchors, so
only windows with the same anchor need to be sorted together, and adjacent windows usually share an anchor.
"""

from typing import NamedTuple

import numpy as np

from crosstally.llm.arrays import (
    PREFIX_MASKS,
    change_mask,
    sliding_uint64,
    concat_ranges,
)
from crosstally.llm.suffix_sort import Suffixes, has_earlier_duplicate

_ANCHOR_BYTES = 32
_WINDOWS_PER_TILE = 2**15


class Segments(NamedTuple):
    """Runs of ``size`` consecutive windows from ``start`` whose ``anchor`` first occurs at the same text position.

    That position is at a different offset in each window, so the windows within a segment are all distinct.
    """

    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> "Segments":
        """Return the segments selected by ``mask``."""
        return Segments(*(column[mask] for column in self))

    def sharing_anchors(self) -> tuple["Segments", np.ndarray]:
        """Return the segments whose anchor is not unique, and a small integer id for each one's anchor."""
        _, anchor_ids, counts = np.unique(
            self.anchor, return_inverse=True, return_counts=True
        )
        is_shared = counts[anchor_ids] > 1
        return self.where(is_shared), anchor_ids[is_shared]


def substring_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. Hashes only group windows for comparison and never decide equality."""
    span = min(length, 8)
    hashes = (sliding_uint64(text)[:-span] & PREFIX_MASKS[span]) + 1
    while True:
        hashes ^= hashes >> 29
        hashes *= 0x9E3779B97F4A7C15
        if span == length:
            return hashes
        step = min(span, length - span)
        hashes = hashes[:-step] * 0xD6E8FEB86659FD93 + hashes[step:]
        span += step


def build_segments(text: bytes, offsets: np.ndarray, length: int) -> Segments:
    """Group all windows that do not cross a passage boundary into segments of at most ``length`` windows."""
    n_windows = max(len(text) - length + 1, 0)
    is_start = np.zeros(len(text) + 1, bool)
    is_start[offsets] = is_start[np.maximum(offsets[1:] - length + 1, offsets[:-1])] = (
        True
    )
    anchors = [np.zeros(0, np.uint64)]
    for tile_start in range(0, n_windows, _WINDOWS_PER_TILE):
        min_hashes, anchor_moved = _compute_anchors(
            text[tile_start : tile_start + _WINDOWS_PER_TILE + length - 1], length
        )
        tile_mask = is_start[tile_start : tile_start + len(min_hashes)]
        tile_mask |= anchor_moved
        anchors.append(min_hashes[tile_mask])
    starts = np.flatnonzero(is_start[:n_windows])
    segments = Segments(
        starts,
        np.diff(starts, append=n_windows),
        np.concatenate(anchors).view(np.int64),
    )
    return segments.where(
        starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    )


def find_repeated_windows(text: bytes, segments: Segments, length: int) -> np.ndarray:
    """Return a mask over ``text`` marking the start of each window in ``segments`` that duplicates an earlier one.

    A sparse suffix array, with one suffix per segment, finds the segments that are duplicated in full. A full suffix
    array is needed only for segments that share an anchor but differ, which occur at the edges of repeats.
    """
    is_repeated = np.zeros(len(text), bool)
    shared, anchor_ids = segments.sharing_anchors()
    is_full_match = has_earlier_duplicate(
        Suffixes(text, shared.start, shared.size + length - 1),
        anchor_ids * length + shared.size,
    )
    is_repeated[
        concat_ranges(shared.start[is_full_match], shared.size[is_full_match])
    ] = True
    edges, anchor_ids = shared.where(~is_full_match).sharing_anchors()
    starts = concat_ranges(edges.start, edges.size)
    is_repeated[starts] = has_earlier_duplicate(
        Suffixes(text, starts, np.full(len(starts), length)),
        anchor_ids.repeat(edges.size),
    )
    return is_repeated


def _compute_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether its position differs from that of the previous window's anchor."""
    anchor_bytes = min(_ANCHOR_BYTES, (length + 1) // 2)
    hashes = substring_hashes(text, anchor_bytes)
    min_hashes = hashes
    span = 1
    hashes_per_window = length - anchor_bytes + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    anchor_moved = change_mask(min_hashes)
    anchor_moved[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    return min_hashes, anchor_moved
