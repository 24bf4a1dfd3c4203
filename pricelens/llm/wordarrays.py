"""The words of many texts at once, as arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pricelens.llm.shingles import mix

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split(texts: list[str | None], end: bytes = b"") -> Words:
    """Split texts at ASCII white space, with A-Z lower-cased, and hash each word to 64 bits.

    ``end`` is a word to add to each text.
    """
    end = b"\n" + end if end else end
    raw = [(t or "").encode("utf-8", "surrogatepass") + end for t in texts]
    data = b"\n".join([*raw, b""]).lower()
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, WHITE[codes], True].view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # the sum of byte * BASE**position over a word, moved back to position 0
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[codes] * _powers(BASE, len(codes)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 2**64), len(codes) + 1)[starts])
    text_starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_starts))


_kept: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_kept.get(base, ())) < n:
        powers = np.full(max(n, 1 << 20), base, np.uint64)
        powers[0] = 1
        _kept[base] = np.cumprod(powers, dtype=np.uint64)
    return _kept[base][:n]


def ragged(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``offset, offset + 1, ...`` of each run, one run after the other."""
    return np.repeat(offsets - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def batches(texts: list, size: int = 2_000_000):
    """Slices of ``texts`` of about ``size`` characters, so that arrays stay small."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t or "")
        if total >= size:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
