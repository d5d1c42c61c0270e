"""Suffix arrays of short texts by two-stage sorting, with whole arrays at every step."""

from __future__ import annotations

import numpy as np


def _words_at(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    windows = np.lib.stride_tricks.sliding_window_view(padded, 8)
    return np.ascontiguousarray(windows[at]).view(">u8").ravel().astype(np.uint64)


def _falls(text: np.ndarray) -> np.ndarray:
    """Which suffixes are greater than the suffix after them."""
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    falls = np.append(text[ends[:-1]] > text[ends[:-1] + 1], True)
    return np.repeat(falls, np.diff(np.append(-1, ends)))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly. The
    others are induced: going through the array from its start, each suffix
    places the one before it at the next free place among those with the same
    first byte.
    """
    falls = _falls(text)
    direct = np.flatnonzero(~falls)
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    direct = direct[np.lexsort([_words_at(padded, direct + k) for k in range(0, depth, 8)][::-1])]
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[falls[before]]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            edges = np.flatnonzero(np.append(True, np.diff(first[order]) != 0))
            for group in np.split(before[order], edges[1:]):
                induced[text[group[0]]].append(group)

    place(np.array([len(text)]))
    done = []
    for byte in range(256):
        k = 0
        while k < len(induced[byte]):
            waiting = np.concatenate(induced[byte][k:])
            k = len(induced[byte])
            done.append(waiting)
            place(waiting)
        done.append(direct[cuts[byte] : cuts[byte + 1]])
        place(done[-1])
    return np.concatenate(done)


def shares_prefix(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has at least ``length`` leading bytes in common with the one before it in order."""
    padded = np.concatenate([text, np.zeros(length + 16, np.uint8)])
    same = np.ones(len(suffixes), bool)
    same[:1] = False
    for k in [*range(0, length - 8, 8), length - 8]:
        words = _words_at(padded, suffixes + k)
        same[1:] &= words[1:] == words[:-1]
    return same
