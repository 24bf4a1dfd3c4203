"""What functions in Python workers share: objects kept for later tasks, and inputs in small parts."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterator
from types import SimpleNamespace
from typing import TypeVar

import pyarrow as pa

S = TypeVar("S", bound=Hashable)
T = TypeVar("T")


def in_parts(arrays: Iterator[pa.Array], rows: int = 250) -> Iterator[list]:
    """The values of Arrow arrays, as Python lists of a few rows each: long texts then need little memory at once."""
    for array in arrays:
        for start in range(0, len(array), rows):
            yield array.slice(start, rows).to_pylist()


def kept(make: Callable[[S], T], source: S) -> T:
    """What ``make(source)`` returned when this process first asked for it.

    Functions reach workers by value, with new globals for each task, so the objects
    hang on an entry of ``sys.modules``.
    """
    store = sys.modules.setdefault("_kept_by_worker", SimpleNamespace(objects={})).objects
    key = make.__qualname__, source
    if key not in store:
        store[key] = make(source)
    return store[key]
