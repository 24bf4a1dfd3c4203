"""Byte-level BPE encoding and decoding with numpy.

A text is split by a pattern, and each segment is encoded by itself: its bytes are merged
pair by pair, the pair with the lowest rank first and the leftmost of equal ones.  Segments
of similar length lie in one matrix, a row each.  In every round each row merges its best
pair, so all rows shrink by one column together, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import free_name
from pricelens.llm.wordarrays import batches
from pricelens.llm.workers import in_parts, kept

# how the byte-level tokenizers of the rank files split a text
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)  # of the matrices; longer segments are merged one by one
CELLS = 1 << 20  # of one matrix


class PairRanks:
    """Hash table from two neighbouring ids to the id of both together, looked up for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        keys = self._keys(left, right)
        self.bits = max(10, (8 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        self.probes = 0
        at = self._slots(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.ranks[at[placed]] = ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], (at[~placed] + 1) & (len(self.keys) - 1)
            self.probes += 1

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs; ``NO_PAIR`` where they do not merge, as at the padding of -1."""
        keys = self._keys(left, right).ravel()
        out = np.full(len(keys), NO_PAIR)
        rest, at = np.arange(len(keys)), self._slots(keys)
        for _ in range(self.probes):
            held = self.keys[at]
            found = held == keys
            out[rest[found]] = self.ranks[at[found]]
            going = ~found & (held != -1)
            if not going.any():
                break
            rest, keys, at = rest[going], keys[going], (at[going] + 1) & (len(self.keys) - 1)
        return out.reshape(left.shape)


class BytePairEncoder:
    """Encodes and decodes by the ranks of a ``.tiktoken`` file, whose content is ``ranks``.

    The ids of segments are kept until their characters add up to ``most_characters``; that
    bounds memory and changes no result.
    """

    def __init__(self, ranks: str, most_characters: int = 1_000_000):
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.split = regex.compile(PATTERN)
        self.whole = table
        self.token_bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.token_bytes[rank] = token
        self.first = np.array([table[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (table[t[:i]], table[t[i:]], rank)
            for t, rank in table.items()
            for i in range(1, len(t))
            if t[:i] in table and t[i:] in table
        ]
        self.pairs = PairRanks(*np.array(pairs or np.empty((0, 3)), np.int32).T)
        self.known: dict[str, bytes] = {}
        self.most, self.characters = most_characters, 0

    def merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge the ids of each row, which is filled up with -1, as far as pairs go."""
        out = np.full_like(rows, -1)
        place = np.arange(len(rows))
        ranks = self.pairs(rows[:, :-1], rows[:, 1:])
        while len(rows):
            width = rows.shape[1]
            best = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), best] if width > 1 else np.full(len(rows), NO_PAIR)
            done = least == NO_PAIR
            if done.any():
                out[place[done], :width] = rows[done]
                rows, ranks, place, best, least = (x[~done] for x in (rows, ranks, place, best, least))
                if not len(rows):
                    break
            here = np.arange(len(rows))
            rows[here, best] = least
            rows = rows[np.arange(width) != best[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != best[:, None]].reshape(len(rows), width - 2)
            before, after = np.flatnonzero(best > 0), np.flatnonzero(best < width - 2)
            ranks[before, best[before] - 1] = self.pairs(rows[before, best[before] - 1], rows[before, best[before]])
            ranks[after, best[after]] = self.pairs(rows[after, best[after]], rows[after, best[after] + 1])
        return out

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same for one long row: equal pairs merge in one sweep, up to the first that opens a better pair."""
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NO_PAIR:
                break
            at = np.flatnonzero(ranks == least)
            # of pairs that overlap, as in a run of equal bytes, every second one merges
            run_start = np.r_[True, np.diff(at) > 1]
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))) % 2 == 0]
            padded = np.r_[np.int32(-1), ids, np.int32(-1)]
            before = np.where(np.r_[False, np.diff(at) == 2], least, padded[at])
            merged = np.full(len(at), least, np.int32)
            better = (self.pairs(before, merged) < least) | (self.pairs(merged, padded[at + 3]) < least)
            if better.any():
                at = at[: better.argmax() + 1]
            ids = ids.copy()
            ids[at] = least
            ids = np.delete(ids, at + 1)
        return ids

    def _learn(self, segments: Iterable[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for segment in segments:
            raw = segment.encode("utf-8", "surrogatepass")
            self.characters += len(segment)
            if raw in self.whole:  # also tokens that no series of merges leads to
                self.known[segment] = self.whole[raw].to_bytes(4, "little")
            elif len(raw) > WIDTHS[-1]:
                self.known[segment] = self.merge_long(self.first[np.frombuffer(raw, np.uint8)]).astype("<i4").tobytes()
            else:
                by_width.setdefault(next(w for w in WIDTHS if w >= len(raw)), []).append((segment, raw))
        for width, found in by_width.items():
            for start in range(0, len(found), CELLS // width):
                some = found[start : start + CELLS // width]
                codes = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in some), np.uint8).reshape(-1, width)
                lengths = np.array([len(raw) for _, raw in some])
                merged = self.merge_rows(np.where(np.arange(width) < lengths[:, None], self.first[codes], np.int32(-1)))
                ends = (4 * (merged >= 0).sum(axis=1)).tolist()
                for (segment, _), row, end in zip(some, merged.astype("<i4"), ends, strict=True):
                    self.known[segment] = row.tobytes()[:end]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; NULL is empty."""
        out: list[np.ndarray] = []
        for part in batches(texts, 500_000):
            split = [self.split.findall(t or "") for t in texts[part]]
            self._learn(set().union(*split) - self.known.keys())
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, s)), "<i4") for s in split]
            if self.characters > self.most:
                self.known.clear()
                self.characters = 0
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


def encode(docs: DataFrame, ranks: str, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of ``text`` by the content ``ranks`` of a rank file.

    With ``decoded``, a column of that name holds the bytes that the ids stand for, made in
    the same pass.  All rows and other columns are returned; input columns named as a result
    are replaced.  NULL and empty texts have no ids.  Repeated rows get equal ids.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept(BytePairEncoder, ranks)
        for some in in_parts(texts):
            ids = encoder.encode(some)
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            found = {"token_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}
            if decoded:
                found["decoded"] = pa.array(map(encoder.decode, ids), pa.binary())
            yield pa.StructArray.from_arrays(found.values(), found.keys())

    results = ["token_ids", "decoded"] if decoded else ["token_ids"]
    own = free_name(docs, "encoded")
    schema = "token_ids array<int>" + ", decoded binary" * decoded
    return docs.withColumn(own, F.arrow_udf(run, schema)("text")).withColumns({c: F.col(own)[c] for c in results}).drop(own)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its column ``token_ids`` stands for; a NULL gives none."""

    def run(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept(BytePairEncoder, ranks)
        for some in in_parts(series):
            yield pa.array([encoder.decode(np.array(ids or [], np.int32)) for ids in some], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(run, "binary")("token_ids"))
