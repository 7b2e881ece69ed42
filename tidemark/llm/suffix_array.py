"""Suffix arrays by induced sorting, and permuted common prefixes, with array operations.

Both work on whole buckets at a time, so a shard of a few megabytes takes a few
hundred array operations instead of a loop over its bytes.
"""

from __future__ import annotations

import numpy as np


def _induce(s: np.ndarray, is_s: np.ndarray, ends: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Suffix array induced from ``lms``, the leftmost-smaller positions in sorted order within each symbol."""
    n, symbols = len(s), len(ends)
    starts = np.r_[0, ends[:-1]]
    sa = np.full(n, -1, dtype=np.int32)
    by_symbol = s[lms]
    cuts = np.searchsorted(by_symbol, np.arange(symbols + 1))

    def put(before: np.ndarray, at: np.ndarray, step: int) -> None:
        """Append positions to the buckets of their symbols, keeping their order; ``at``: next free places."""
        symbol = s[before]
        order = np.argsort(symbol, kind="stable")
        count = np.bincount(symbol, minlength=symbols)
        within = np.arange(len(before)) - np.repeat(np.cumsum(count) - count, count)
        sa[np.repeat(at, count) + step * within] = before[order]
        at += step * count

    # Larger-than-next suffixes, from the smallest symbol up.
    heads = starts.copy()
    for c in range(symbols):
        read = starts[c]
        while read < heads[c]:
            found = sa[read:heads[c]] - 1
            read = heads[c]
            found = found[found >= 0]
            put(found[~is_s[found]], heads, 1)
        found = lms[cuts[c]:cuts[c + 1]] - 1
        found = found[found >= 0]
        put(found[~is_s[found]], heads, 1)
    # Smaller-than-next suffixes, from the largest symbol down.
    tails = ends - 1
    for c in range(symbols - 1, -1, -1):
        read = ends[c] - 1
        while read > tails[c]:
            found = sa[tails[c] + 1:read + 1][::-1] - 1
            read = tails[c]
            found = found[found >= 0]
            put(found[is_s[found]], tails, -1)
        found = sa[starts[c]:heads[c]][::-1] - 1
        found = found[found >= 0]
        put(found[is_s[found]], tails, -1)
    sa[0] = n - 1  # the end sign
    return sa


def eight_bytes(s: np.ndarray) -> np.ndarray:
    """At each place the eight bytes from there on as one number, the first byte lowest."""
    padded = np.r_[s, np.zeros(16, np.uint8)]
    out = np.empty(len(s) + 8, dtype=np.uint64)
    for i in range(8):
        part = padded[i:i + (len(padded) - i) // 8 * 8].view("<u8")
        out[i::8] = part[:len(out[i::8])]
    return out


def common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Common prefix lengths of the suffixes at ``a`` and ``b``, eight bytes at a time, up to ``most``."""
    length = np.zeros(len(a), dtype=np.int64)
    active = np.arange(len(a))
    last = len(words) - 1
    while len(active) and length[active[0]] < most:
        at = length[active]
        differ = words[np.minimum(a[active] + at, last)] ^ words[np.minimum(b[active] + at, last)]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8)
        length[active] += same
        active = active[same == 8]
    return length


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Suffix array of bytes ``s`` that end with their only zero.

    Suffixes are classified as smaller or larger than the next one.  The leftmost of
    each smaller run are sorted by the text up to the next of them (an induced sort),
    then by ever longer sequences of these substrings; all other suffixes follow.
    """
    n = len(s)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    ends = np.cumsum(np.bincount(s, minlength=int(s.max()) + 1))
    change = np.r_[np.flatnonzero(s[1:] != s[:-1]), n - 1]
    runs = np.diff(np.r_[-1, change])
    smaller = np.r_[s[change[:-1]] < s[change[:-1] + 1], True]
    is_s = np.repeat(smaller, runs)
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]).astype(np.int32) + 1
    sa = _induce(s, is_s, ends, lms[np.argsort(s[lms], kind="stable")])
    is_lms = np.zeros(n, dtype=bool)
    is_lms[lms] = True
    order = sa[is_lms[sa]]
    # Name the substrings: neighbours in order get the same name if they are equal.
    size = np.zeros(n, dtype=np.int32)
    size[lms] = np.r_[np.diff(lms) + 1, 1]
    same = np.flatnonzero(size[order[1:]] == size[order[:-1]])
    words = eight_bytes(s)
    longest = int(size.max())
    equal = common_prefixes(words, order[same], order[same + 1], longest) >= size[order[same]]
    new = np.ones(len(order), dtype=np.int64)
    new[same[equal] + 1] = 0
    name = np.zeros(n, dtype=np.int64)
    name[order] = np.cumsum(new)
    rank, reach, most = name[lms], 1, len(lms) + 1
    while (distinct := int(rank.max())) < len(lms):  # sort sequences of substrings, three times as long each pass
        following = np.r_[rank, np.zeros(2 * reach, dtype=np.int64)]
        if most < 1 << 21:
            key = (rank * most + following[reach:reach + len(rank)]) * most + following[2 * reach:2 * reach + len(rank)]
            reach *= 3
        else:
            key = rank * most + following[reach:reach + len(rank)]
            reach *= 2
        by_key = np.argsort(key, kind="stable")
        key = key[by_key]
        rank = np.empty_like(rank)
        rank[by_key] = np.cumsum(np.r_[1, key[1:] != key[:-1]])
        assert rank.max() >= distinct
    order = np.empty_like(lms)
    order[rank - 1] = lms
    return _induce(s, is_s, ends, order)


def permuted_common_prefixes(s: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """For each place the common prefix length of its suffix and the one before it in ``sa``.

    Only places whose preceding byte differs from that of the other suffix are
    compared; each place after them has one byte less in common than the last.
    """
    n = len(s)
    before = np.full(n, -1, dtype=np.int64)
    before[sa[1:]] = sa[:-1]
    places = np.arange(n)
    fresh = (before <= 0) | (places == 0) | (s[places - 1] != s[np.maximum(before - 1, 0)])
    at = places[fresh & (before >= 0)]
    value = np.full(n, -1, dtype=np.int64)
    value[at] = common_prefixes(eight_bytes(s), at, before[at], n) + at
    value[sa[0]] = sa[0]
    return np.maximum.accumulate(value) - places
