"""Words of many texts at once, as NumPy arrays.

Texts are joined into one byte array, so that finding words, hashing them and
counting them takes a few array operations for about a megabyte of text
instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are handled at once; longer texts come in several parts.
PART_BYTES = 1 << 20

# Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, _U64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(_BASE, PART_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PART_BYTES + 1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that their low bits can be used."""
    hashes = (hashes ^ (hashes >> _U64(31))) * _U64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> _U64(29))


def run_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end positions of the runs where ``inside`` holds."""
    steps = np.diff(inside.view(np.int8), prepend=0, append=0)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each run, equal for equal runs anywhere."""
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum((data.astype(_U64) + _U64(1)) * _UP[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _DOWN[starts])


def parts(texts: list[bytes], overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut ``texts`` into parts of at most ``PART_BYTES``.

    Yields ``(data, owner, start)``: the joined bytes, with a line feed after
    every piece, and for each piece the number of its text and its first
    byte in ``data``. A longer text is cut at a space where there is one, and
    its next piece starts up to ``overlap`` bytes earlier, at a space too.
    """
    held, owner, size = [], [], 0
    for number, text in enumerate(texts):
        at, end = 0, -1
        while end < len(text):
            end = min(len(text), at + PART_BYTES - 1)
            if end < len(text):
                space = text.rfind(b" ", at + PART_BYTES // 2, end)
                end = space if space > 0 else end
            if size + end - at + 1 > PART_BYTES:
                yield _joined(held, owner)
                held, owner, size = [], [], 0
            held.append(text[at:end])
            owner.append(number)
            size += end - at + 1
            back = text.find(b" ", end - overlap, end) if overlap else -1
            at = back if back > 0 else end
    if held:
        yield _joined(held, owner)


def _joined(held: list[bytes], owner: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join([*held, b""]), np.uint8)
    starts = np.cumsum([0, *(len(piece) + 1 for piece in held[:-1])])
    return data, np.array(owner), starts
