"""Exact counters of word sequences in little space, which tasks fill apart and then merge.

A sequence is some 64-bit word ids. Adding odd multiples of the later ids to the first scrambles it
so that sequences spread evenly, and subtracting them brings it back. The scrambled number's upper
bits, the quotient, say where a counter stands and need not be stored; all other bits, the
remainder, are kept whole, so two sequences never share a counter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

#: One filter as a row: the ids of a sequence, which part of the scrambled numbers it covers, bits of the quotient within it,
#: counters, where they stand, lower bits of the first number, later ids, small counts, and counts of 255 or more.
ROW = pa.schema([("length", pa.int32()), ("part", pa.int64()), ("slots", pa.int32()), ("size", pa.int32()), ("places", pa.binary()),
                 ("remainders", pa.binary()), ("later", pa.binary()), ("counts", pa.binary()), ("large", pa.binary())])
SCHEMA = "length int, part long, slots int, size int, places binary, remainders binary, later binary, counts binary, large binary"


def scramble(grams: np.ndarray) -> np.ndarray:
    """Mix the later ids (columns) of sequences (rows) into the first."""
    out = grams.copy()
    out[:, 0] = grams @ _ODD[:grams.shape[1]]
    return out


def restore(keys: np.ndarray) -> np.ndarray:
    out = keys.copy()
    out[:, 0] = keys[:, 0] - keys[:, 1:] @ _ODD[1:keys.shape[1]]
    return out


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scrambled sequences in order, each once with the sum of its counts."""
    order = np.lexsort(keys.T[::-1])
    keys, counts = keys[order], counts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple]:
    """Filters of ``merged`` sequences, one for each part that shares its upper ``bits`` bits."""
    part = keys[:, 0] >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    cuts = np.flatnonzero(np.diff(part)) + 1
    out = []
    for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
        size = int(b - a)
        if not size:
            continue
        slots = size.bit_length()
        low = 64 - bits - slots
        quotient = (keys[a:b, 0] >> np.uint64(low) & np.uint64((1 << slots) - 1)).astype(np.int64)
        places = np.zeros((1 << slots) + size, np.uint8)
        places[quotient + np.arange(size)] = 1
        remainder = (keys[a:b, 0] & np.uint64((1 << low) - 1)).astype("<u8").view(np.uint8).reshape(size, 8)[:, :-(-low // 8)]
        many = counts[a:b] >= 255
        out.append((keys.shape[1], int(part[a]), slots, size, np.packbits(places).tobytes(), remainder.tobytes(), keys[a:b, 1:].tobytes(),
                    np.where(many, 255, counts[a:b]).astype(np.uint8).tobytes(), counts[a:b][many].astype(np.int64).tobytes()))
    return out


def unpack(row: tuple, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The scrambled sequences of one filter in order, and their counts."""
    _, part, slots, size, places, remainders, later, small, large = row
    low = 64 - bits - slots
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(places, np.uint8), count=(1 << slots) + size)) - np.arange(size)
    first = np.zeros((size, 8), np.uint8)
    first[:, :-(-low // 8)] = np.frombuffer(remainders, np.uint8).reshape(size, -1)
    upper = np.uint64(part << 64 - bits & (1 << 64) - 1)
    first = first.view("<u8")[:, 0].astype(np.uint64) | quotient.astype(np.uint64) << np.uint64(low) | upper
    counts = np.frombuffer(small, np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, np.int64)
    return np.column_stack([first, np.frombuffer(later, np.uint64).reshape(size, -1)]), counts
