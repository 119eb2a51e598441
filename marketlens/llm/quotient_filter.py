"""Counting quotient filters: compact, lossless counters of keys made of several 64-bit numbers.

A key is first permuted so that its leading number is spread evenly whatever the keys are. The top bits of
that number, the quotient, say in which slot a key belongs; all that is left of the key, the remainder, is
stored there with its count. Quotient and remainder together give the key back, so no two keys share a
counter. Keys are kept in the order of slots, which lets filters of different shards be merged like sorted
lists, and cut into blocks of neighbouring slots that can be merged apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Slots of a block, as a power of two.
SLOT_BITS = 10

#: The permuted keys, a column for each of their numbers, in ascending order; and their counts.
Counters = tuple[list[np.ndarray], np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Invertibly spreads 64-bit numbers over their whole range (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _spread(rest: list[np.ndarray]) -> np.ndarray:
    value = mix(rest[-1])
    for column in rest[-2::-1]:
        value = mix(value ^ column)
    return value


def permute(key: list[np.ndarray]) -> list[np.ndarray]:
    """Keys with a leading number that depends on all of their numbers; applied twice, the keys themselves."""
    return key if len(key) == 1 else [key[0] ^ _spread(key[1:]), *key[1:]]


def count(keys: list[np.ndarray], counts: np.ndarray | None = None, merging: bool = False) -> Counters:
    """The counters of permuted keys, each with a count of 1 unless `counts` says otherwise.

    `merging` is faster for keys that consist of a few sorted runs.
    """
    order = np.argsort(keys[0], kind="stable" if merging else None)
    ordered = [column[order] for column in keys]
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for column in ordered[1:]:
        new[1:] |= column[1:] != column[:-1]
    lead = ordered[0][1:] != ordered[0][:-1]
    if (new[1:] & ~lead).any():  # different keys with one leading number
        order = np.lexsort(keys[::-1])
        ordered = [column[order] for column in keys]
        for column in ordered[1:]:
            new[1:] |= column[1:] != column[:-1]
        new[1:] = np.any([column[1:] != column[:-1] for column in ordered], axis=0)
    else:
        new[1:] = lead
    first = np.flatnonzero(new)
    if counts is None:
        sums = np.diff(first, append=len(order))
    else:
        sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return [column[first] for column in ordered], sums


def merge(filters: list[Counters]) -> Counters:
    """One filter that holds the counts of all."""
    if len(filters) == 1:
        return filters[0]
    return count([np.concatenate(c) for c in zip(*[keys for keys, _ in filters])], np.concatenate([n for _, n in filters]), merging=True)


def pack(counters: Counters, block_bits: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """The filter in up to 2 ** `block_bits` blocks: number, keys per slot, remainders and counts."""
    keys, counts = counters
    quotient_bits = block_bits + SLOT_BITS
    quotient = (keys[0] >> np.uint64(64 - quotient_bits)).astype(np.int64)
    cuts = np.searchsorted(quotient, np.arange((1 << block_bits) + 1) << SLOT_BITS)
    # The quotient's whole bytes needn't be stored: the slot tells them.
    lead = keys[0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 8 - quotient_bits // 8]
    rest = [column.astype("<u8").view(np.uint8).reshape(-1, 8) for column in keys[1:]]
    remainders = np.concatenate([lead, *rest], axis=1)
    for block in np.flatnonzero(cuts[1:] > cuts[:-1]):
        part = slice(cuts[block], cuts[block + 1])
        slots = np.bincount(quotient[part] - (block << SLOT_BITS), minlength=1 << SLOT_BITS).astype("<u4")
        sizes = counts[part].astype(np.min_scalar_type(int(counts[part].max())))
        yield int(block), slots.tobytes(), remainders[part].tobytes(), sizes.tobytes()


def unpack(block: int, slots: bytes, remainders: bytes, counts: bytes, block_bits: int) -> Counters:
    """What `pack` was given, for one block."""
    quotient_bits = block_bits + SLOT_BITS
    stored = 8 - quotient_bits // 8
    quotient = np.repeat(np.arange(1 << SLOT_BITS, dtype=np.uint64), np.frombuffer(slots, "<u4")) + np.uint64(block << SLOT_BITS)
    n = len(quotient)
    rows = np.frombuffer(remainders, np.uint8).reshape(n, -1)
    lead = np.zeros((n, 8), dtype=np.uint8)
    lead[:, :stored] = rows[:, :stored]
    first = lead.view("<u8")[:, 0] | (quotient << np.uint64(64 - quotient_bits))
    rest = np.ascontiguousarray(rows[:, stored:]).view("<u8")
    sizes = np.frombuffer(counts, np.dtype(f"<u{len(counts) // n}"))
    return [first, *np.ascontiguousarray(rest.T)], sizes.astype(np.int64)


def gather(filters: Iterable[Counters], most: int) -> Iterator[Counters]:
    """Merges filters as they come; what has grown beyond `most` keys is handed on, and a new filter begun."""
    waiting: list[Counters] = []
    merged = 0
    for one in filters:
        waiting.append(one)
        if sum(len(n) for _, n in waiting) > max(2 * merged, most // 4):
            waiting = [merge(waiting)]
            merged = len(waiting[0][1])
            if merged > most:
                yield waiting.pop()
                merged = 0
    if waiting:
        yield merge(waiting)
