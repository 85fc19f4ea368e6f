"""Simple-8b coding of token ids: each 64-bit word packs as many ids as fit.

The top four bits of a word are a selector, which says how many ids of how
many bits share the other 60. An id of more than 60 bits is an escape: its
word holds a position in the block's list of escaped values. Packing restarts
at every ``GROUP_IDS`` ids, and ``offsets`` holds the first word of each such
group, so a reader can decode any range of ids, and all groups at once in numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GROUP_IDS = 1024
#: Ids per word by selector; the bits of each id are 60 // count.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = 15


class Packed(NamedTuple):
    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray


def _narrowest(ids: np.ndarray) -> np.ndarray:
    """The selector with the fewest bits that hold each id; one past the last if none does."""
    fitting = np.searchsorted(BITS, np.arange(65)).astype(np.uint8)
    low = np.frexp((ids & np.uint64(2**32 - 1)).astype(np.float64))[1]
    high = np.frexp((ids >> np.uint64(32)).astype(np.float64))[1]
    return fitting[np.where(high > 0, high + 32, low)]


def pack(ids: np.ndarray) -> Packed:
    """Pack unsigned ids of up to 64 bits."""
    ids = ids.astype(np.uint64)
    total = len(ids)
    groups = -(-total // GROUP_IDS)
    ends = np.minimum(np.arange(1, groups + 1) * GROUP_IDS, total)
    # The widest id in the next `count` ids decides whether a selector applies there.
    selector = np.full(total, ESCAPE, np.uint8)
    widest = np.zeros(total + int(COUNTS[0]), np.uint8)
    widest[:total] = _narrowest(ids)
    run = 1
    for choice in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[choice])
        while run < count:
            step = min(run, count - run)
            widest[: len(widest) - step] = np.maximum(widest[: len(widest) - step], widest[step:])
            run += step
        selector = np.where(widest[:total] <= choice, np.uint8(choice), selector)
    taken = np.append(COUNTS, [1, 1])
    places, owners = [], []
    at, group = np.arange(groups) * GROUP_IDS, np.arange(groups)
    while len(at):
        places.append(at)
        owners.append(group)
        at = at + taken[selector[at]]
        going = at < ends[group]
        at, group = at[going], group[going]
    if not places:
        return Packed(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64))
    at, group = np.concatenate(places), np.concatenate(owners)
    order = np.argsort(at)
    at, group = at[order], group[order]
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for choice, (count, width) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        mine = np.flatnonzero(chosen == choice)
        if len(mine):
            last = ends[group[mine]]
            for i in range(count):
                place = at[mine] + i
                value = np.where(place < last, ids[np.minimum(place, total - 1)], 0).astype(np.uint64)
                words[mine] |= value << np.uint64(i * width)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return Packed(words, np.searchsorted(group, np.arange(groups)).astype(np.int32), ids[at[escaped]])


def unpack(packed: Packed, total: int) -> np.ndarray:
    """The ``total`` ids that :func:`pack` was given."""
    words, offsets, escapes = packed
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [1, 1])[selector]
    group = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    before = np.cumsum(counts) - counts
    start = before - before[offsets][group] + group * GROUP_IDS if len(words) else before
    end = np.minimum((group + 1) * GROUP_IDS, total)
    ids = np.zeros(total, np.uint64)
    for choice, (count, width) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        mine = np.flatnonzero(selector == choice)
        for i in range(count if len(mine) else 0):
            place = start[mine] + i
            held = place < end[mine]
            value = (words[mine] >> np.uint64(i * width)) & np.uint64(2**width - 1)
            ids[place[held]] = value[held]
    escaped = np.flatnonzero(selector == ESCAPE)
    ids[start[escaped]] = escapes[(words[escaped] & np.uint64(2**60 - 1)).astype(np.int64)]
    return ids


def unpack_range(packed: Packed, total: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive), decoding only the groups that hold them."""
    if last <= first:
        return np.zeros(0, np.uint64)
    low, high = first // GROUP_IDS, -(-last // GROUP_IDS)
    bounds = np.append(packed.offsets, len(packed.words))
    part = Packed(packed.words[bounds[low] : bounds[high]], packed.offsets[low:high] - bounds[low], packed.escapes)
    ids = unpack(part, min(total, high * GROUP_IDS) - low * GROUP_IDS)
    return ids[first - low * GROUP_IDS : last - low * GROUP_IDS]
