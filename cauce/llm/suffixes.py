"""Sorting suffixes with long common prefixes: deep-shallow sorting on numpy arrays."""

from __future__ import annotations

import numpy as np

#: Bytes that the multikey sort looks at before blind tries take over.
SHALLOW = 16


def _word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like the bytes."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(">u8").ravel().astype(np.uint64)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order ``starts`` by the ``depth`` bytes of ``data`` that follow each.

    Returns the ordered starts, and for each whether its bytes equal those of the one
    before. ``depth`` is a multiple of 8 and over SHALLOW; ``data`` goes on for ``depth``
    bytes after each start.

    First a multikey sort, eight bytes at a key, orders the suffixes to a shallow depth;
    each key only sorts those that all keys before left equal. The groups that remain share
    long prefixes, so each grows a blind trie: its first member is the path, every other one
    is compared with it once, and hangs where it first differs, known only by that depth
    and its byte there. Members at one place are a smaller group with a trie of its own.
    All groups of a level are worked on together.
    """
    order = np.array(starts, np.int64)
    group = np.zeros(len(order), np.int64)  # the first place of each suffix's group
    same = np.zeros(len(order), bool)
    place = np.arange(len(order))
    for k in range(0, SHALLOW, 8):
        order, group, place = _refine(order, group, place, _word(data, order[place] + k))
    while len(place):
        suffix, own = order[place], group[place]
        path = order[own]
        depth_at, byte, side = np.full(len(place), depth), np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        alike = np.flatnonzero(suffix != path)
        for k in range(SHALLOW, depth, 8):
            a, b = _word(data, suffix[alike] + k), _word(data, path[alike] + k)
            apart = a != b
            if apart.any():
                out, x, y = alike[apart], a[apart], b[apart]
                first = (63 - np.floor(np.log2(_top_byte(x ^ y)))).astype(np.int64) // 8
                depth_at[out], side[out] = k + first, np.where(x > y, 1, -1)
                byte[out] = (x >> (np.uint64(56) - 8 * first.astype(np.uint64))).astype(np.int64) & 255
                alike = alike[~apart]
            if not len(alike):
                break
        # Smaller suffixes come first, the earliest to differ foremost; larger ones mirror that.
        branch = np.where(side < 0, depth_at, np.where(side > 0, 2 * depth + 1 - depth_at, depth)) * 256 + byte
        equal = np.zeros(len(order), bool)
        by = np.lexsort((branch, own))
        equal[place] = (side == 0)[by]
        order, group, place = _refine(order, group, place, branch)
        done = equal[place]
        same[place[done]] = place[done] != group[place[done]]
        place = place[~done]
    return order, same


def _top_byte(x: np.ndarray) -> np.ndarray:
    """The highest non-zero byte of each number, in place, as a float that is exact enough
    to name its byte."""
    for shift in (56, 48, 40, 32, 24, 16, 8):
        high = x >> np.uint64(shift)
        x = np.where((high > 0) & (high < 256), high << np.uint64(shift), x)
    return x.astype(np.float64)


def _refine(order: np.ndarray, group: np.ndarray, place: np.ndarray,
            key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes at ``place`` by ``key`` inside their groups and split the groups
    where it changes. Returns the places that still share a group."""
    own = group[place]
    by = np.lexsort((key, own))
    order[place] = order[place][by]
    own, key = own[by], key[by]
    new = np.ones(len(place), bool)
    new[1:] = (own[1:] != own[:-1]) | (key[1:] != key[:-1])
    group[place] = place[new][np.cumsum(new) - 1]
    alone = new & np.append(new[1:], True)
    return order, group, place[~alone]
