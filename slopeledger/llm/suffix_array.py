"""Suffix array construction by Lyndon grouping, and duplicate window detection built on it.

Construction uses Baier's (2016) linear-time, non-recursive algorithm. It is applied to a
content-defined sample of the suffixes, so identical passages are sampled identically. Every window
contains a sample near its start, whose rank in the array is used to derive its equivalence class.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slopeledger.llm.tasks import find_run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SAMPLE_NGRAM_SIZE = 4
_SAMPLE_WINDOW_SIZE = 28


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. A prefix sorts before its extensions."""
    group, prev_smaller = _build_lyndon_groups(symbols)

    # A suffix's Lyndon prefix is followed by a smaller suffix, which is ranked first and determines
    # the order within the group. Previous-smaller pointers link all Lyndon prefixes that end there.
    order = [0] * len(symbols)
    next_free = list(range(len(symbols)))
    for next_suffix in chain([len(symbols)], order):
        suffix = next_suffix - 1
        while (start := group[suffix]) >= 0:
            order[next_free[start]] = suffix
            next_free[start] += 1
            group[suffix] = -1
            suffix = prev_smaller[suffix]
    return np.array(order, np.int64)


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Group suffixes by longest Lyndon prefix, and find the previous smaller suffix of each.

    A group's id is its start index in the suffix array. Suffixes are initially grouped by first
    symbol, and groups are processed in descending order. A group's prefix is appended to that of
    its members' previous smaller suffixes, which move to new groups at the upper end of their old
    ones. The more times the prefix is appended, the higher the new group ranks.
    """
    by_symbol = np.argsort(symbols, kind="stable")
    starts = find_run_starts(symbols[by_symbol])
    counts = np.diff(starts, append=len(symbols))
    # The extra last entry is a sentinel group for position -1, which sorts below all others.
    groups = np.full(len(symbols) + 1, -1)
    sizes = np.zeros(len(symbols), np.int64)
    groups[by_symbol], sizes[starts] = np.repeat(starts, counts), counts
    group, size, initial_size, initial_members = (
        array.tolist() for array in (groups, sizes, sizes, by_symbol)
    )
    prev_smaller = [-1] * len(symbols)
    new_members = {}

    for start in reversed(range(len(symbols))):
        if not size[start]:
            continue
        child_counts = {}
        for suffix in (
            new_members.pop(start, 0)
            or initial_members[start : start + initial_size[start]]
        ):
            if group[suffix] == start:
                parent = suffix - 1
                while group[parent] >= start:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1

        moves = {}
        for parent, child_count in child_counts.items():
            if parent >= 0:
                moves.setdefault((child_count, group[parent]), []).append(parent)
        for (_, old_group), parents in sorted(moves.items(), reverse=True):
            size[old_group] -= len(parents)
            new_group = old_group + size[old_group]
            size[new_group], new_members[new_group] = len(parents), parents
            for parent in parents:
                group[parent] = new_group
    return group, prev_smaller


def hash_ngrams(data: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` bytes."""
    num_ngrams = len(data) - length + 1
    words = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,)).copy()
    if length < 8:
        words &= (1 << 8 * length) - 1
    hashes = _HASH_MULTIPLIER
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes = (hashes ^ words[offset : offset + num_ngrams]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes * _HASH_MULTIPLIER


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's leftmost minimum, comparing the upper 32 bits."""
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def find_min_window_owners(
    passages: Sequence[bytes], owners: Sequence[int], length: int
) -> list[np.ndarray]:
    """For each ``length``-byte window of each passage, return the minimum owner of an equal window.

    Every passage must be at least ``length`` bytes long.
    """
    ngram_size = min(_SAMPLE_NGRAM_SIZE, length)
    sample_window = min(_SAMPLE_WINDOW_SIZE, length - ngram_size + 1)
    data = b"".join(
        [bytes(sample_window), *passages, bytes(length + sample_window + ngram_size)]
    )
    text = np.frombuffer(data + bytes(length + sample_window), np.uint8)
    minimizers = find_minimizers(hash_ngrams(data, ngram_size), sample_window)
    change_points = find_run_starts(minimizers)
    samples = minimizers[change_points]

    # These prefixes determine the distance to the next sample, so the suffixes of their rank
    # sequence sort in the same order as the sampled suffixes of the text.
    prefixes = _as_byte_strings(
        sliding_window_view(text, sample_window + ngram_size)[samples]
    )
    suffix_order = build_suffix_array(np.unique(prefixes, return_inverse=True)[1])
    forward_lcp = _LcpIntervals(
        suffix_order, sliding_window_view(text, length)[samples]
    )
    preceding = sliding_window_view(text, sample_window)[samples - sample_window, ::-1]
    backward_lcp = _LcpIntervals(np.argsort(_as_byte_strings(preceding)), preceding)

    counts = np.array([len(passage) - length + 1 for passage in passages])
    window_starts = np.arange(counts.sum()) + np.repeat(
        np.arange(len(counts)) * (length - 1), counts
    )
    window_starts += sample_window
    sample_ids = np.repeat(
        np.arange(len(samples)), np.diff(change_points, append=len(minimizers))
    )[window_starts]
    sample_offsets = (samples[sample_ids] - window_starts).astype(np.uint8)
    min_owners = np.repeat(np.array(owners, np.int64), counts)

    # Equal windows have their sample at the same offset, and match both before and from that offset.
    for offset in range(sample_window):
        indices = np.flatnonzero(sample_offsets == offset)
        classes = forward_lcp.at_depth(length - offset, sample_ids[indices]) * (
            len(samples) + 1
        )
        classes += backward_lcp.at_depth(offset, sample_ids[indices])
        order = np.argsort(classes)
        indices = indices[order]
        class_starts = find_run_starts(classes[order])
        class_minima = np.minimum.reduceat(min_owners[indices], class_starts)
        min_owners[indices] = np.repeat(
            class_minima, np.diff(class_starts, append=len(indices))
        )
    return np.split(min_owners, np.cumsum(counts)[:-1])


class _LcpIntervals:
    """Ranks of sorted strings, with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, order: np.ndarray, strings: np.ndarray):
        self._place = np.empty_like(order)
        self._place[order] = np.arange(len(order))
        sorted_strings = strings[order]
        mismatches = sorted_strings[1:] != sorted_strings[:-1]
        lcp = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
        )
        self._shared = np.concatenate([[0], lcp])

    def at_depth(self, depth: int, string_indices: np.ndarray) -> np.ndarray:
        """Return interval ids, which are equal for strings that share their first ``depth`` bytes."""
        return np.cumsum(self._shared < depth)[self._place[string_indices]]


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
