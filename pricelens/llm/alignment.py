"""Alignment of the token ids that two tokenizers give the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model.  Texts are shuffled by
their full content first, so each distinct text is encoded and aligned once; its links
count as often as the text occurs.  Offsets at which a token of A and a token of B both end
cut a text into groups, and link the two tokens that end there.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricelens import session
from pricelens.llm.byte_pairs import PATTERN
from pricelens.llm.columns import free_name
from pricelens.llm.workers import in_parts, kept
from pricelens.operators.joins import join_copies

PLAIN_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}  # stand for themselves in a byte-level vocabulary


def byte_level_codes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    others = (b for b in range(256) if b not in PLAIN_BYTES)
    return {chr(b): b for b in PLAIN_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}


class Alignment(NamedTuple):
    """Ids of a text by both tokenizers, and the places of those that end together."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


NO_TOKENS = Alignment(*(np.empty(0, np.int64) for _ in range(4)))


class Aligner:
    """Aligns texts by the content of a byte-level BPE's ``tokenizers`` file and of a sentencepiece model."""

    def __init__(self, models: tuple[str, bytes]):
        codes = byte_level_codes()
        bpe = json.loads(models[0])
        special = {t["content"] for t in bpe["added_tokens"]}
        ranks = {bytes(map(codes.__getitem__, t)): i for t, i in bpe["model"]["vocab"].items() if t not in special}
        # merges stand in the order of ids, so ids serve as ranks, and this library is several times faster
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=models[1])
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        # decimal ids with what follows them: another id of the group, the group's ids of B, or the next group
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def align(self, text: str | None) -> Alignment:
        """No tokens for NULL, empty texts, and those that a tokenizer changes."""
        if not text:
            return NO_TOKENS
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
        # A has a token for each byte and gives every text back; B changes some
        if b"".join(map(self.b_bytes.__getitem__, b)) != (" " + text).encode("utf-8", "surrogatepass"):
            return NO_TOKENS
        a, b = np.array(a), np.array(b)
        ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        return Alignment(a, b, *np.intersect1d(*ends, assume_unique=True, return_indices=True)[1:])

    def groups(self, found: Alignment) -> str:
        """Ids by group, as ``a1,a2|b1;a3|b2,b3``."""
        sides = []
        for side, (ids, last) in enumerate(((found.a, found.a_ends), (found.b, found.b_ends))):
            marks = np.zeros(len(ids), np.int64)
            marks[last] = side + 1
            sides.append((2 * np.searchsorted(last, np.arange(len(ids))) + side, 3 * ids + marks))
        order, written = map(np.concatenate, zip(*sides, strict=True))
        return "".join(map(self.written.__getitem__, written[np.argsort(order, kind="stable")].tolist()))[:-1]


def align_texts(texts: DataFrame, bpe: str, pieces: bytes) -> DataFrame:
    """``texts`` with ``n_a`` and ``n_b`` tokens, ``groups`` as text, and ``links``.

    ``links`` has an element for each pair of tokens that end together: the id of A in its
    upper 32 bits, that of B in the lower ones.
    """

    def run(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = kept(Aligner, (bpe, pieces))
        for some in in_parts(series):
            found = list(map(aligner.align, some))
            links = [f.a[f.a_ends] << 32 | f.b[f.b_ends] for f in found]
            columns = {
                "n_a": pa.array([len(f.a) for f in found], pa.int64()),
                "n_b": pa.array([len(f.b) for f in found], pa.int64()),
                "groups": pa.array(map(aligner.groups, found), pa.string()),
                "links": pa.ListArray.from_arrays(np.cumsum([0, *map(len, links)], dtype=np.int32), np.concatenate(links)),
            }
            yield pa.StructArray.from_arrays(columns.values(), columns.keys())

    own = free_name(texts, "aligned")
    aligned = F.arrow_udf(run, "n_a long, n_b long, groups string, links array<long>")("text")
    return texts.withColumn(own, aligned).select(*texts.columns, f"{own}.*")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids, and whether none of its B id has more.

    Tokens that end together cover the same last bytes, so the shorter one is an ending of the
    longer one.  That bounds the pairs by the bytes of both vocabularies, whatever the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link"), "copies").groupBy("link").agg(F.sum("copies").alias("count"))
    counts = session.stored(counts.withColumn("b", F.col("link").bitwiseAND(F.lit(2**32 - 1))))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(best), "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, bpe: str, pieces: bytes, of_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align all ``docs`` (``doc_id, text``) and rate their links by the whole corpus.

    Returns for each row ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.
    ``n_best`` links hold the pair that is the most frequent of its B id, ties included;
    ``count_sum`` adds up the counts of the pairs over all links.  ``groups`` holds the ids as
    ``a1,a2|b1;a3|b2,b3``, or what ``of_groups`` makes of them before they are stored.

    NULL and empty texts, and those that a tokenizer does not give back byte by byte, have no
    tokens: zeros and empty groups.  Repeated rows are returned and counted each.  Other
    columns are left out.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    distinct = keyed.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = align_texts(distinct, bpe, pieces).select(
        F.sha2("text", 256).alias("text_id"), "copies", "n_a", "n_b", of_groups(F.col("groups")).alias("groups"), "links"
    )
    aligned = session.stored(aligned)
    links = aligned.select("text_id", F.explode("links").alias("link")).join(F.broadcast(pair_counts(aligned)), "link")
    rated = links.groupBy("text_id").agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    measures = aligned.withColumn("n_links", F.size("links").cast("long")).drop("links").join(rated.hint("merge"), "text_id", "left")
    ids = keyed.select("doc_id", F.sha2("text", 256).alias("text_id"))
    return join_copies(ids, session.stored(measures), "text_id", "copies").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups",
    )
