"""Counting quotient filters: compact multisets of fingerprints that merge without loss.

A fingerprint is cut into a quotient, its upper bits, and a remainder. Fingerprints are held
in order, so those of one quotient form a run: one bit per quotient says whether it has a run,
one bit per slot whether a run ends there, and a slot needs only the remainder. Nothing of
a fingerprint is lost, so filters of any sizes merge by their sorted remainders, and counts
of equal fingerprints add up.
"""

from __future__ import annotations

import numpy as np


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, one after the other."""
    return np.packbits(((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8))


def _unpacked(packed: np.ndarray, width: int, size: int) -> np.ndarray:
    bits = np.unpackbits(packed, count=size * width).reshape(size, width).astype(np.uint64)
    return (bits << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def build(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of ascending, distinct fingerprints of ``bits`` bits and how often each occurs."""
    size = len(fingerprints)
    quotient_bits = min(bits - 1, max(size - 1, 1).bit_length())
    width = np.uint64(bits - quotient_bits)
    quotients = (fingerprints >> width).astype(np.int64)
    occupied = np.zeros(1 << quotient_bits, np.uint8)
    occupied[quotients] = 1
    run_ends = np.append(quotients[1:] != quotients[:-1], True)[:size]
    repeated = counts > 1
    return b"".join(
        part.tobytes()
        for part in (
            np.array([size, quotient_bits, bits], np.int64),
            np.packbits(occupied),
            np.packbits(run_ends),
            np.packbits(repeated),
            _packed(fingerprints & ((np.uint64(1) << width) - np.uint64(1)), int(width)),
            counts[repeated].astype(np.int64),
        )
    )


def entries(stored: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, in order, and their counts."""
    size, quotient_bits, bits = np.frombuffer(stored, np.int64, 3).tolist()
    width, at = bits - quotient_bits, 24

    def take(n_bits: int) -> np.ndarray:
        nonlocal at
        start, at = at, at + (n_bits + 7) // 8
        return np.frombuffer(stored, np.uint8, at - start, start)

    runs = np.flatnonzero(np.unpackbits(take(1 << quotient_bits)))
    run_ends, repeated = (np.unpackbits(take(size), count=size).astype(bool) for _ in range(2))
    run_of_slot = np.cumsum(run_ends) - run_ends
    remainders = _unpacked(take(size * width), width, size)
    counts = np.ones(size, np.int64)
    counts[repeated] = np.frombuffer(stored[at:], np.int64)
    return (runs[run_of_slot].astype(np.uint64) << np.uint64(width)) | remainders, counts


def merge(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with the counts of equal ones added up.

    A stable sort finds the ascending stretches that come from filters and merges them.
    """
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    firsts = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[: len(fingerprints)])
    if not len(firsts):
        return fingerprints, counts
    return fingerprints[firsts], np.add.reduceat(counts[order], firsts)
