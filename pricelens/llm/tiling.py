"""Benchmark decontamination by greedy string tiling.

Words of documents and of benchmark items are hashed with a running Karp-Rabin hash
over ``min_match`` words.  Hashes that a document shares with an item are the seeds.
For such pairs, the longest match of words not yet covered is marked again and again
until none of ``min_match`` words is left (Wise, 1996).  An item counts as leaked when
the marked tiles cover enough of it, so a passage is found in one piece, in sentences
put in another order, or scattered over the document.  An item of fewer than
``min_match`` words is a single seed: it leaks where all its words stand in a row.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm import shingles

# Thai, Lao, Burmese, Khmer, Japanese and Chinese: scripts that put no spaces between words
UNSPACED = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
WORD = re.compile(r"[^\W_]+")
WORD_OR_CHARACTER = re.compile(rf"[^\W_{UNSPACED}]+|[^\W_]")
MAY_BE_UNSPACED = re.compile(r"[\u0e00-\u1fff\u3000-\U0003ffff]")  # quick to search for
PAIRS = "doc_id long, text_id long, item_id long, item_words int, matched_words int, tiles int, coverage double"


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text: letters and digits, without regard to case.

    In scripts without spaces between words, each character is a word.
    """
    text = (text or "").lower()
    words = (WORD_OR_CHARACTER if MAY_BE_UNSPACED.search(text) else WORD).findall(text)
    return shingles.hashes([w.encode("utf-8", "surrogatepass") for w in words])


def tile(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(start in item, start in doc, words)``, longest first; none overlap."""
    of_item, of_doc = shingles.rolling(item, min_match), shingles.rolling(doc, min_match)
    order = np.argsort(of_item, kind="stable")
    low, high = (np.searchsorted(of_item[order], of_doc, side) for side in ("left", "right"))
    j = np.repeat(np.arange(len(of_doc)), high - low)
    i = order[np.repeat(low, high - low) + _counted(high - low)]
    by_diagonal = np.lexsort((i, j - i))
    i, j = i[by_diagonal], j[by_diagonal]
    breaks = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(j) != 1)]) if len(i) else np.empty(0, int)
    lengths = np.diff(np.r_[breaks, len(i)]) + min_match - 1
    heap = [(-int(n), int(i[k]), int(j[k])) for n, k in zip(lengths, breaks, strict=True)]
    heapq.heapify(heap)
    free_i, free_j, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    while heap:
        n, a, b = heapq.heappop(heap)
        free = np.r_[False, free_i[a : a - n] & free_j[b : b - n], False]
        if free[1:-1].all():
            tiles.append((a, b, -n))
            free_i[a : a - n] = free_j[b : b - n] = False
            continue
        edges = np.flatnonzero(free[1:] != free[:-1])  # what other tiles left of this match
        for s, e in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if e - s >= min_match:
                heapq.heappush(heap, (s - e, a + s, b + s))
    return tiles


def _counted(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each length, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.6, block_chars: int = 16_000_000
) -> DataFrame:
    """Return a row for each document and benchmark item that it leaks.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored.  ``coverage`` is the least share of an item's words that
    tiles must cover.  ``text_id`` hashes the document's text.

    The benchmark goes to the executors in blocks of about ``block_chars`` characters,
    and every document is held against every block, so its size has no limit.

    NULL and empty texts, and those without words, leak nothing and are not leaked.  Items
    of fewer than ``min_match`` words leak as a whole only; leave out those so short that
    ordinary text holds them by chance.  Repeated documents and items give repeated rows.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    found = []
    for k in range(blocks):
        rows = [(r.item_id, word_hashes(r.text)) for r in items.where(block == k).toLocalIterator()]
        found.append(texts.mapInPandas(_search(rows, min_match, coverage), PAIRS))
    return reduce(DataFrame.unionByName, found)


def _search(items: list[tuple[int, np.ndarray]], min_match: int, coverage: float):
    by_length: dict[int, list[int]] = {}  # items by the words of their seeds
    for k, (_, words) in enumerate(items):
        if len(words):
            by_length.setdefault(min(min_match, len(words)), []).append(k)
    tables = []
    for length, some in by_length.items():
        seeds = [shingles.rolling(items[k][1], length) for k in some]
        seed, owner = np.concatenate(seeds), np.repeat(some, [len(s) for s in seeds])
        order = np.argsort(seed, kind="stable")
        tables.append((length, seed[order], owner[order]))

    def of(text: str | None) -> Iterator[tuple]:
        words = word_hashes(text)
        for length, seed, owner in tables:
            own = np.unique(shingles.rolling(words, length))
            low, high = (np.searchsorted(seed, own, side) for side in ("left", "right"))
            hits = np.flatnonzero(high > low)
            shared = owner[np.repeat(low[hits], (high - low)[hits]) + _counted((high - low)[hits])]
            for k in np.unique(shared):
                item_id, item = items[k]
                tiles = tile(item, words, length)
                matched = sum(n for _, _, n in tiles)
                if matched >= coverage * len(item):
                    yield item_id, len(item), matched, len(tiles), matched / len(item)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            rows = [(d, t, *leak) for d, t, x in docs.itertuples(index=False) for leak in of(x)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PAIRS.split(", ")], dtype=object)

    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with all their columns."""
    found = leaks(docs, benchmark, **how).select("doc_id", "text_id").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d._text_id") == F.col("f.text_id"))
    return docs.withColumn("_text_id", F.xxhash64("text")).alias("d").join(found.alias("f"), same, "left_anti").drop("_text_id")
