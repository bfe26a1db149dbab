"""Vectorised splitting and hashing of words over the bytes of many texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 2 << 20
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)


def blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``limit`` bytes together, with the index of the first.

    A longer text is a run of its own, so memory follows the longest text.
    """
    first, run, size = 0, [], 0
    for at, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and size + len(data) > limit:
            yield first, run
            first, run, size = at, [], 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser, so that all bits of a hash depend on all of its input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[bytes], separators: np.ndarray = SPACES,
                lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its text's index, its hash, and its start and end byte in the text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    gap = separators[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return empty, empty.astype(np.uint64), empty, empty
    lengths = ends - starts
    inside = data[~gap]
    if lower:
        inside = LOWER[inside]
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    powers = np.cumprod(np.full(int(lengths.max()) + 1, BASE, np.uint64))
    place = np.arange(len(inside)) - np.repeat(firsts, lengths)
    hashes = mix(np.add.reduceat((inside.astype(np.uint64) + np.uint64(1)) * powers[place], firsts))
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(begins, starts, "right") - 1
    return owner, hashes, starts - begins[owner], ends - begins[owner]
