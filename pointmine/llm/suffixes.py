"""Maximal repeats from an enhanced suffix array of short texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def common_prefixes(strings: list[bytes]) -> np.ndarray:
    """Length of the common prefix of each string with the next one."""
    if len(strings) < 2:
        return np.empty(0, np.int64)
    width = max(1, max(map(len, strings)))
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    differs = padded[1:] != padded[:-1]
    first = np.where(differs.any(1), differs.argmax(1), width)
    return np.minimum(first, np.minimum(sizes[1:], sizes[:-1]))


def intervals(common: Sequence[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The tree of common prefixes: (first, end, length) of every largest run of sorted strings with one prefix.

    common holds the prefix that each string shares with the next.  One scan with
    a stack finds the runs, inner ones before those around them; only prefixes of
    at least `least` bytes count.
    """
    stack: list[tuple[int, int]] = []  # (first string, length) of open runs
    for i, length in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][1] > length:
            first, own = stack.pop()
            yield first, i + 1, own
        if length >= least and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def maximal_repeats(texts: Sequence[bytes], starts: Sequence[tuple[int, int]], least: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Repeats of at least `least` bytes that no byte on either side extends for all their occurrences.

    starts lists the suffixes to sort, as (text, position): all of them, or those
    at which such repeats can start.  Returns the sorted suffixes and (first, end,
    length) per repeat: order[first:end] are all its occurrences.  A run of the
    prefix tree is a repeat if different bytes come before its suffixes; the start
    of a text differs from everything.
    """
    suffixes = [texts[text][at:] for text, at in starts]
    sorted_places = sorted(range(len(starts)), key=suffixes.__getitem__)
    order = [starts[i] for i in sorted_places]
    common = common_prefixes([suffixes[i] for i in sorted_places])
    before = np.array([texts[text][at - 1] if at else -1 - i for i, (text, at) in enumerate(order)], np.int64)
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    return order, [(a, b, n) for a, b, n in intervals(common.tolist(), least) if changes[b - 1] > changes[a]]


def shared_starts(texts: Sequence[bytes], anchors: Sequence[int], groups: Sequence[int], least: int) -> list[tuple[int, int]]:
    """Where repeats can start in texts that are aligned at an anchor.

    Texts of one group (groups come in order) hold the same bytes at their
    anchor.  Read backwards from there, they form a tree; a repeat that cannot be
    extended to the left starts where this tree branches or a text starts.
    """
    lefts = [text[:at][::-1] for text, at in zip(texts, anchors, strict=True)]
    order = sorted(range(len(texts)), key=lambda i: (groups[i], lefts[i]))
    common = common_prefixes([lefts[i] for i in order])
    common[np.diff(np.array(groups)[order]) != 0] = -1
    out = []
    for first, end, length in intervals(common.tolist(), 0):
        out += [(i, anchors[i] - length) for i in order[first:end] if length + len(texts[i]) - anchors[i] >= least]
    return out


def repeated_parts(texts: Sequence[bytes], starts: Sequence[tuple[int, int]], least: int) -> dict[int, list[tuple[int, int]]]:
    """For each text, the (start, end) of its maximal repeats; the longest one for each start."""
    order, repeats = maximal_repeats(texts, starts, least)
    longest = np.zeros(len(order), np.int64)
    for first, end, length in reversed(repeats):  # inner runs share more, and overwrite those around them
        longest[first:end] = length
    out: dict[int, list[tuple[int, int]]] = {}
    for i in np.flatnonzero(longest).tolist():
        text, at = order[i]
        out.setdefault(text, []).append((at, at + int(longest[i])))
    return out
