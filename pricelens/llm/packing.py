"""Packing of tokenized documents into sequences of one length.

Documents go to tasks in random order.  Each group of them is packed on its own by
first-fit decreasing: the longest piece first, each into the first sequence with room.
A tournament tree over the sequences' free room finds that one in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tokens import WordEncoder
from pricelens.llm.workers import kept

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Packing:
    """Tokens a sequence, the id that ends a document, and the documents packed together."""

    sequence_tokens: int = 2048
    end_id: int = 1
    group_docs: int = 4096
    seed: int = 7


class FirstFit:
    """Sequences of equal capacity; a node of the tree holds the most room below it."""

    def __init__(self, capacity: int, most: int):
        self.capacity = capacity
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def put(self, length: int) -> tuple[int, int]:
        """Place ``length`` tokens; return the first sequence with room and the offset there."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.room[2 * node] < length)
        offset = self.capacity - self.room[node]
        self.room[node] -= length
        bin_, node = node - self.leaves, node // 2
        while node:
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
            node //= 2
        return bin_, offset


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` for documents of these lengths.

    A document longer than a sequence fills whole ones; what is left of it is packed.
    """
    pieces, rest, full = [], [], 0
    for i, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((i, start, capacity, full, 0))
            full += 1
        if n % capacity:
            rest.append((n % capacity, i))
    bins = FirstFit(capacity, len(rest))
    for n, i in sorted(rest, key=lambda x: (-x[0], x[1])):
        bin_, offset = bins.put(n)
        pieces.append((i, lengths[i] - n, n, full + bin_, offset))
    return pieces


def pack(docs: DataFrame, tokenizer_json: str, how: Packing = Packing()) -> DataFrame:
    """Return the pieces of all documents and where each lies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_json`` is the content of a tokenizer file.  A document is its ids and
    ``how.end_id``; each id lies in one piece.  ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit integers, ``start`` its place in the document,
    ``doc_tokens`` the document's ids, ``offset`` its place in the sequence.

    NULL and empty texts are packed as an end id alone.  Repeated rows and rows without
    doc_id are documents of their own.  An empty table gives an empty result.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder = kept(WordEncoder, tokenizer_json)
        end = np.array([how.end_id], "<u4")
        sequence = TaskContext.get().partitionId() << 40
        group: list[tuple] = []

        def packed() -> pd.DataFrame:
            nonlocal sequence
            placed = pack_lengths([len(ids) for _, ids in group], how.sequence_tokens)
            rows = [
                (group[i][0], start, n, group[i][1][start : start + n].tobytes(), len(group[i][1]), sequence + s, offset)
                for i, start, n, s, offset in placed
            ]
            sequence += 1 + max(s for _, _, _, s, _ in placed)
            group.clear()
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")], dtype=object)

        for part in parts:
            for doc_id, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist()), strict=True):
                group.append((None if pd.isna(doc_id) else int(doc_id), np.concatenate([ids, end])))
                if len(group) == how.group_docs:
                    yield packed()
        if group:
            yield packed()

    # the random order is set by the scan and the seed, so a task that runs again packs alike
    dealt = docs.select("doc_id", "text", F.rand(how.seed).alias("order"))
    return dealt.repartition("order").sortWithinPartitions("order").select("doc_id", "text").mapInPandas(run, PIECES)
