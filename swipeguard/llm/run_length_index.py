"""Matching statistics of a text against itself, from a run-length compressed Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions sorted by the suffix that starts there.

    Ranks of prefixes double in length until all differ. Two ranks and the position
    share one integer, so each round is one plain sort; a text has less than 2 MB.
    """
    n = len(text)
    bits = int(n + 1).bit_length()
    place, low = np.arange(n, dtype=np.uint64), np.uint64((1 << bits) - 1)
    # The first round ranks as many letters as fit beside the position.
    codes = np.zeros(256, np.uint64)
    used = np.flatnonzero(np.bincount(text, minlength=256))
    codes[used] = np.arange(1, len(used) + 1, dtype=np.uint64)
    width = int(len(used)).bit_length()
    step = max(1, (64 - bits) // width)
    letters = np.concatenate((codes[text], np.zeros(step, np.uint64)))
    key = np.zeros(n, np.uint64)
    for i in range(step):
        key = key << np.uint64(width) | letters[i:i + n]
    key = np.sort(key << np.uint64(bits) | place)
    while True:
        order = (key & low).astype(np.int64)
        key >>= np.uint64(bits)
        names = np.zeros(n, np.uint64)
        np.cumsum(key[1:] != key[:-1], out=names[1:])
        if names[-1] == n - 1:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = names
        key = rank << np.uint64(bits)
        key[:max(0, n - step)] |= rank[step:] + np.uint64(1)
        key = np.sort(key << np.uint64(bits) | place)
        step *= 2


def run_ends(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ends of the runs of the text's transform, in text order.

    For each run: where the suffix at its start lies in the text, where the last one
    of the run before lies, and how many letters the two share. The order of all
    other suffixes is not kept.
    """
    order = suffix_order(text)
    letters = text[order - 1]
    first = (letters[1:] != letters[:-1]) | (order[1:] == 0) | (order[:-1] == 0)
    rows = np.flatnonzero(first) + 1
    starts = np.append(order[rows], order[0])
    before = np.append(order[rows - 1], -1)
    by_place = np.argsort(starts)
    starts, before = starts[by_place], before[by_place]
    common = np.zeros(len(starts), np.int64)
    common[before >= 0] = _common(text, starts[before >= 0], before[before >= 0])
    return starts, before, common


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Where a stretch of ``length`` bytes starts that also starts elsewhere in the text; no stretch holds a zero.

    Neighbours in suffix order share the longest matches. Within a run, a match is
    the one a byte earlier in the text less its first letter, and so is its partner.
    The matching statistics of the whole text thus stream from the run ends. The text
    holds no byte 254.
    """
    if len(text) < 2:
        return np.zeros(0, np.int64)
    starts, before, common = run_ends(text)
    # So many places from each run's end on match for the whole length.
    long = np.maximum(np.minimum(common - length + 1, np.diff(np.append(starts, len(text)))), 0)
    own = np.flatnonzero(long)
    shift = np.arange(long.sum()) - np.repeat(np.cumsum(long[own]) - long[own], long[own])
    found = np.zeros(len(text), bool)
    found[np.repeat(starts[own], long[own]) + shift] = True
    found[np.repeat(before[own], long[own]) + shift] = True
    found = np.flatnonzero(found)
    # A match ends at the next zero.
    zeros = np.append(np.flatnonzero(text == 0), len(text))
    return found[zeros[np.searchsorted(zeros, found)] - found >= length]


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The common length of the suffixes at a and b."""
    padded = np.concatenate((text, np.full(8, 254, np.uint8)))
    words = np.lib.stride_tricks.as_strided(padded, (len(text) + 1, 8), (1, 1)).copy().view(np.uint64)[:, 0]
    found, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        differs = words[a[open_] + found[open_]] ^ words[b[open_] + found[open_]]
        # The lowest set bit lies in the first byte that differs.
        lowest = (differs & (~differs + np.uint64(1))).astype(np.float64)
        same = np.where(differs == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        found[open_] += same
        open_ = open_[(same == 8) & (np.maximum(a[open_], b[open_]) + found[open_] < len(text))]
    return found
