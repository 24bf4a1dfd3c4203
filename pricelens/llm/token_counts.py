"""Token counts that follow edits without encoding a text again.

A tokenizer first splits a text into short segments and then encodes each by itself.  The
lengths and token counts of the segments are kept with the document.  Over them stands a
segment tree of sums.  An edit re-encodes the segments that it touches and a few around
them, until the new segments meet an old boundary, and updates the sums above.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.byte_pairs import PATTERN
from pricelens.llm.columns import free_name
from pricelens.llm.workers import in_parts, kept

CONTEXT = 2  # a run of white space is cut according to what follows, so up to two segments before may change


class Known(dict):
    """Token counts of segments, each encoded when first looked up."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding
        self.characters = 0

    def __missing__(self, segment: str) -> int:
        self[segment] = n = len(self.encoding.encode_ordinary(segment))
        self.characters += len(segment)
        return n


class SegmentCounter:
    """Tokens of segments.  Known ones are looked up, until their characters add up to ``most``."""

    def __init__(self, ranks: str, most: int = 1_000_000):
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.known = Known(self.encoding)
        self.most = most

    def index(self, text: str) -> np.ndarray:
        """The characters and tokens of each segment of a text."""
        found = self.split.findall(text)
        return np.array([list(map(len, found)), self.count(found)], "<i4").T

    def count(self, segments: list[str]) -> list[int]:
        if self.known.characters > self.most:
            self.known = Known(self.encoding)
        return list(map(self.known.__getitem__, segments))


class TokenTree:
    """Sums of characters and tokens over segments; node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, leaves: np.ndarray):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        levels = [np.zeros((self.width, 2), np.int64)]
        levels[0][: len(leaves)] = leaves
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2, 2).sum(axis=1))
        self.sums = np.concatenate([np.zeros((1, 2), np.int64), *reversed(levels)])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The segment that holds a character, and where the segment starts."""
        node, start = 1, 0
        while node < self.width:
            left = int(self.sums[2 * node, 0])
            node, start = (2 * node, start) if position < start + left else (2 * node + 1, start + left)
        return node - self.width, start

    def put(self, first: int, stop: int, characters: int, tokens: int) -> None:
        """Let the leaf ``first`` stand for those before ``stop``, and update the sums above them."""
        low, high = first + self.width, stop + self.width - 1
        self.sums[low : high + 1] = 0
        self.sums[low] = characters, tokens
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low : high + 1] = self.sums[2 * low : 2 * high + 2 : 2] + self.sums[2 * low + 1 : 2 * high + 2 : 2]

    def edit(self, text: str, start: int, stop: int, new: str, counter: SegmentCounter) -> tuple[str, int]:
        """Replace ``text[start:stop]``; return the new text and how many characters were encoded."""
        first, begin = self.find(max(0, start - 1)) if text else (0, 0)
        for _ in range(CONTEXT):
            first, begin = self.find(begin - 1) if begin else (first, begin)
        text, old_length = text[:start] + new + text[stop:], len(text)
        shift = len(new) - (stop - start)
        segments, last, end = [], None, begin
        for match in counter.split.finditer(text, begin):
            segments.append(match.group())
            end = match.end()
            if end >= start + len(new) and begin < end - shift < old_length:
                leaf, boundary = self.find(end - shift)
                if boundary == end - shift:
                    last = leaf
                    break
        self.put(first, self.width if last is None else last, end - begin, sum(counter.count(segments)))
        return text, end - begin

    def leaves(self) -> np.ndarray:
        own = self.sums[self.width :]
        return own[own[:, 0] > 0]


def index_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``segments``, the lengths and token counts to keep with each document.

    ``ranks`` is the content of a rank file.  All rows and columns are returned.  NULL and
    empty texts have no segments.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept(SegmentCounter, ranks)
        for some in in_parts(texts):
            yield pa.array([counter.index(text or "").tobytes() for text in some], pa.binary())

    return docs.withColumn("segments", F.arrow_udf(run, "binary")("text"))


EDITED = "text string, segments binary, tokens_before long, tokens long, encoded_chars long"


def apply_edits(docs: DataFrame, ranks: str) -> DataFrame:
    """Apply the column ``edits`` to ``text`` and bring ``segments`` and counts up to date.

    ``edits`` is an array of ``(start, stop, new)``: characters from ``start`` to before
    ``stop`` of the text as it was become ``new``.  Edits must not overlap; those that reach
    past the text's end are cut there.  ``segments`` come from ``index_tokens`` or an earlier
    call; without that column, texts are indexed in the same pass.

    All rows are returned, with their other columns and ``tokens_before``, ``tokens`` and
    ``encoded_chars``, which replace input columns of these names.  A NULL text counts as
    empty, a NULL list as no edits, a NULL ``new`` as a deletion.
    """
    indexed = "segments" in docs.columns
    names = [c.split()[0] for c in EDITED.split(", ")]

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept(SegmentCounter, ranks)
        for some in in_parts(parts):
            rows = []
            for row in some:
                text = row["text"] or ""
                leaves = np.frombuffer(row["segments"] or b"", "<i4").reshape(-1, 2) if indexed else counter.index(text)
                tree = TokenTree(leaves)
                before, encoded = tree.tokens, 0
                # from the last to the first, so that positions before an edit still hold
                for e in sorted(row["edits"] or [], key=lambda e: (e["start"], e["stop"]), reverse=True):
                    start, stop = min(e["start"], len(text)), min(e["stop"], len(text))
                    text, n = tree.edit(text, start, stop, e["new"] or "", counter)
                    encoded += n
                rows.append((text, tree.leaves().astype("<i4").tobytes(), before, tree.tokens, encoded))
            yield pa.StructArray.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)

    given = F.struct("text", "edits", *(["segments"] if indexed else []))
    own = free_name(docs, "edited")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*names, "edits")]
    return docs.withColumn(own, F.arrow_udf(run, EDITED)(given)).select(*others, f"{own}.*")
