"""Keys under which any two similar sets meet.

Two sets with a Jaccard similarity of at least ``percent`` / 100 differ in few
elements. A small set lists every subset that is large enough to be such an
intersection, so two similar small sets always share one. The subsets of a
large set are too many; it enters inverted lists instead. Its elements are
dealt by hash into parts of a few elements each, and the content of a part is
the key of a list. Differences hit few parts, so similar sets agree on some.
The number of keys is set so that a pair just at the limit meets but for a
chance of one in a billion, and a more similar pair more surely still. Thin
parts are left out: texts that merely share a passage would
meet there. A set changes from subsets to lists at the size where the subsets
would be more than the list keys.

Sets of different sizes must be dealt alike, so sizes fall into classes wide
enough that a partner is in the same or the next class; a set is dealt by the
rules of both.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np

from switchyard.llm.words import mix

MISS = 1e-9
LARGEST = 1 << 34


@dataclass(frozen=True)
class Deal:
    """Sets of ``start`` or more elements: ``keys`` parts, ``parts`` to each deal; thinner ones are left out."""

    start: int
    parts: int
    keys: int
    thin: int


def _deal(start: int, last: int, percent: int) -> Deal:
    differences = max(1, 2 * last * (100 - percent) // (100 + percent))
    least = max(1, start * percent // 100) * percent / 100
    best = None
    for load in (2.0, 2.5, 3.0, 3.5, 4.0, 5.0, 6.0, 7.0, 8.0):
        parts = max(2, round(least / load))
        for thin in (2, 3, 4):
            mean = least / parts
            full = 1 - math.exp(-mean) * sum(mean**i / math.factorial(i) for i in range(thin))
            same = (1 - 1 / parts) ** differences * full
            keys = math.ceil(math.log(MISS) / math.log1p(-same)) if same > 0.01 else 10_000
            # Thin parts bring texts together that only share a passage.
            cost = keys * (1 + 300 * math.exp(-mean) * mean**thin / math.factorial(thin) / 8**thin)
            if best is None or cost < best[0]:
                best = (cost, Deal(start, parts, keys, thin))
    return best[1]


@lru_cache
def deals(percent: int) -> list[Deal]:
    """The rules for each size class, by rising size."""
    found, start = [], 1
    while start < LARGEST:
        after = start * 100 // percent + 1
        found.append(_deal(start, after - 1, percent))
        start = after
    return found


@lru_cache
def subset_limit(percent: int) -> int:
    """The largest size at which a set has no more subsets to list than list keys."""
    size, table = 1, deals(percent)

    def subsets(n: int) -> int:
        return sum(math.comb(n, d) for d in range(n * (100 - percent) // 100 + 1))

    def keys(n: int) -> int:
        at = max(i for i, d in enumerate(table) if d.start <= n)
        return table[at].keys + table[at + 1].keys

    while subsets(size + 1) <= keys(size + 1):
        size += 1
    return size


def _list_keys(elements, owner, rows, classes, percent):
    """Keys of the sets ``rows``, each dealt by the rules of the class in ``classes``."""
    table = deals(percent)
    parts = np.array([d.parts for d in table])[classes]
    keys = np.array([d.keys for d in table])[classes]
    thin = np.array([d.thin for d in table])[classes]
    place = np.full(int(owner[-1]) + 1 if len(owner) else 0, -1)
    deal = 0
    while len(rows):
        place[:] = -1
        place[rows] = np.arange(len(rows))
        mine = place[owner]
        elements, owner, mine = elements[mine >= 0], owner[mine >= 0], mine[mine >= 0]
        seed = mix((classes * 4096 + deal).astype(np.uint64))
        spread = mix(elements ^ seed[mine])
        part = ((spread >> np.uint64(32)) * parts[mine].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        # Only the first parts of a deal are needed when it has more than there are keys to give.
        given = np.minimum(parts, keys - deal * parts)
        use = part < given[mine]
        mine, part, spread = mine[use], part[use], mix(spread[use])
        base = np.concatenate([[0], np.cumsum(given)])
        slot, total = base[mine] + part, int(base[-1])
        low = np.bincount(slot, (spread & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
        high = np.bincount(slot, (spread >> np.uint64(32)).astype(float), total).astype(np.uint64)
        who = np.repeat(np.arange(len(rows)), given)
        keep = np.bincount(slot, minlength=total) >= thin[who]
        number = (np.arange(total) - base[who]).astype(np.uint64)
        yield rows[who[keep]], mix(low + (high << np.uint64(32)) + mix(seed[who] + number))[keep]
        deal += 1
        more = keys > deal * parts
        rows, classes, parts, keys, thin = (x[more] for x in (rows, classes, parts, keys, thin))


def _subset_keys(spread: np.ndarray, percent: int) -> list[int]:
    whole = int(spread.sum(dtype=np.uint64))
    most = len(spread) * (100 - percent) // 100
    return [(whole - sum(gone)) % (1 << 64) for d in range(most + 1) for gone in combinations(spread.tolist(), d)]


def set_keys(elements: np.ndarray, owner: np.ndarray, n_sets: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, key) pairs for sets given as distinct ``elements`` sorted by ``owner``."""
    size = np.bincount(owner, minlength=n_sets)
    limit = subset_limit(percent)
    starts = np.array([d.start for d in deals(percent)])
    # A set just under the limit may have a partner above it.
    rows = np.flatnonzero(size * 100 > limit * percent)
    own = np.searchsorted(starts, size[rows], "right") - 1
    found = [*_list_keys(elements, owner, rows, own, percent), *_list_keys(elements, owner, rows, own + 1, percent)]
    first = np.concatenate([[0], np.cumsum(size)])
    for s in np.flatnonzero((size > 0) & (size <= limit)):
        keys = _subset_keys(mix(elements[first[s] : first[s + 1]]), percent)
        found.append((np.full(len(keys), s), mix(np.array(keys, np.uint64))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])
