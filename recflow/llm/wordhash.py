"""Words and phrases of many texts as 64-bit hashes, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
# Primes below 2 to the 31, so that products fit 64 bits, and a base for each.
FIELDS = [(np.uint64(2_147_483_647), 1_103_515_245), (np.uint64(2_147_483_629), 1_664_525)]
MIX = np.uint64(0xD6E8FEB86659FD93)
# Bytes of text that are worked on at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
# Bytes of a block that are hashed at once.
PIECE_BYTES = 1 << 18


class Block:
    """Some texts in one array of bytes, with a line break after each; ``ends`` are their ends in it."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.ends = np.cumsum([len(text) + 1 for text in texts])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that table ``inside`` marks; line breaks must not be marked."""
        marked = inside[self.data].view(np.int8)
        edges = np.flatnonzero(np.diff(marked, prepend=np.int8(0)))
        return edges[::2], edges[1::2]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each position lies in."""
        return np.searchsorted(self.ends, positions, side="right")

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each text the sum of what ``table`` has for its bytes."""
        return np.add.reduceat(table[self.data], np.append(0, self.ends[:-1]), dtype=np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span (in order, none in another): polynomials modulo two primes."""
        both = np.zeros(len(starts), np.uint64)
        for prime, base in FIELDS:
            up, down = _powers(prime, base, PIECE_BYTES)
            before, until, scale = np.zeros((3, len(starts)), np.uint64)
            carry = np.uint64(0)
            for low in range(0, len(self.data), PIECE_BYTES):
                part = self.data[low:low + PIECE_BYTES]
                shift, back = (np.uint64(pow(base, power, int(prime))) for power in (low, -low))
                terms = up[:len(part)] * (part + np.uint64(1)) % prime * shift % prime
                total = np.append(carry, carry + np.cumsum(terms))
                some = slice(*np.searchsorted(starts, [low, low + len(part)]))
                before[some], scale[some] = total[starts[some] - low] % prime, down[starts[some] - low] * back % prime
                some = slice(*np.searchsorted(ends, [low, low + len(part)]))
                until[some] = total[ends[some] - low] % prime
                carry = total[-1] % prime
            both = (both << np.uint64(32)) + (until + prime - before) % prime * scale % prime
        return mixed(both)


@lru_cache(maxsize=4)
def _powers(prime: np.uint64, base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo ``prime``."""
    found = []
    for factor in (base, pow(base, -1, int(prime))):
        powers = np.ones(1, np.uint64)
        while len(powers) < size:
            powers = np.concatenate([powers, powers * np.uint64(pow(factor, len(powers), int(prime))) % prime])
        found.append(powers)
    return tuple(found)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over all others."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def phrases(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words; empty if there are fewer."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * BASE + words[k:k + count]
    return mixed(total)


def blocks(texts: list[bytes]) -> Iterator[tuple[int, Block]]:
    """The texts in blocks, each with the number of its first text."""
    first = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield first, Block(texts[first:k])
            first, size = k, 0
        size += len(text) + 1
    if texts:
        yield first, Block(texts[first:])
