"""Hashes of the words of many texts at once, in numpy.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters are lower-cased.
All arrays follow the bytes of the given texts, so callers pass texts in pieces (``text_chunks``).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def text_chunks(texts: Iterable[str | None], chars: int = 1 << 20) -> Iterator[list[str]]:
    """Group texts, null as empty, into lists of about ``chars`` characters; a longer text stands alone."""
    group, held = [], 0
    for text in texts:
        text = text or ""
        if group and held + len(text) > chars:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit (the SplitMix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def running_hash(data: np.ndarray) -> Callable[[np.ndarray, int | np.ndarray], np.ndarray]:
    """A function that gives the hash of the ``size`` bytes from each of the given places on.

    A hash is a polynomial of the bytes, taken as a difference of running sums, so that its cost doesn't
    depend on their number.
    """
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    shift = _powers(_BASE_INVERSE, len(data) + 1)
    return lambda starts, size: mix((sums[starts + size] - sums[starts]) * shift[starts])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, in order, and the offsets of each text's words.

    Words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    encoded = [text.encode("utf-8", "replace").lower() for text in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    ends_of_text = np.cumsum([len(e) + 1 for e in encoded])
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = running_hash(data)(starts, ends - starts)
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends_of_text)])


def combine(*parts: np.ndarray) -> np.ndarray:
    """One hash for each row of several hash columns; the order of the columns counts."""
    total = np.zeros_like(parts[0])
    for part in parts:
        total = total * np.uint64(_BASE) + part
    return mix(total)
