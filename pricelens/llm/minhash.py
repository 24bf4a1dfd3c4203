"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

1. Documents with equal shingle sets form one class, named by a 64-bit hash of the set.
2. A class gets one *fast similarity sketch* (Dahlgaard, Knudsen and Thorup, 2017):
   every shingle is placed into a hashed bin, round after round, and a bin keeps the
   first and smallest value it sees.  Rounds go on until every bin is full, so small
   sets fill all coordinates too, and the share of equal bins estimates the Jaccard
   similarity with the concentration of independent samples.
3. Bands of the sketch hash classes into buckets.  In each bucket the classes are
   compared with a few leaders, first the one that meets most others, and each class's
   most similar leader is verified on the full sets.  That connects a large group of
   copies with one comparison for each member; the middles of the groups found so are
   compared next.
4. A bucket may still hold different components.  Its members then put their shingles in
   order, rare ones first.  Sets that are similar enough share one of their first few
   shingles in any common order, so only members that do are compared.  No link that could
   join two components is skipped, yet copies with edits of their own, which share only
   the shingles common to the whole group, are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import session
from pricelens.llm import shingles
from pricelens.llm.columns import free_name
from pricelens.operators.components import connected_components

BINS = 256  # the bin is the top byte of a placement
ROUND_BITS = 9  # placements of the first BINS rounds are hashed, later rounds fill one given bin
PACKED_WORDS = BINS * 2 // 64  # two bits of each bin, for estimates inside joins


@dataclass(frozen=True)
class Similarity:
    """What counts as a near-duplicate: shared shingles in per cent of all, and words a shingle."""

    percent: int = 80
    shingle_size: int = 5
    rows: int = 5
    bands: int = 32  # at 80 % a pair shares no band with a chance of 3 in a million


def sketch(items: np.ndarray) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of 64-bit hashes.

    Placements are sorted as (bin, round, value), so the first of each bin is its
    earliest and smallest, however many rounds are done at a time.
    """
    bins = np.zeros(BINS, np.uint64)
    full = np.zeros(BINS, bool)
    first = 0
    while first < BINS and not full.all():
        rounds = np.arange(first, min(BINS, first + 1 + 2000 // len(items)), dtype=np.uint64)
        placed = shingles.mix(items[None, :] + (rounds[:, None] + np.uint64(1)) * shingles.GOLDEN)
        where = placed >> np.uint64(56) << np.uint64(56)
        value = (placed << np.uint64(8)) >> np.uint64(8 + ROUND_BITS)
        order = np.sort((where | rounds[:, None] << np.uint64(56 - ROUND_BITS) | value).ravel())
        at = (order >> np.uint64(56)).astype(np.int64)
        lead = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        new = lead[~full[at[lead]]]
        bins[at[new]] = order[new]
        full[at[new]] = True
        first += len(rounds)
    for i in np.flatnonzero(~full):
        bins[i] = shingles.mix(items + np.uint64((BINS + int(i) + 1) * int(shingles.GOLDEN) % 2**64)).min()
    return bins


def _sketches(how: Similarity):
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    powers = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(how.rows)], np.uint64)
    band = np.arange(1, how.bands + 1, dtype=np.uint64)

    def one(text: str | None) -> tuple:
        items = shingles.shingle_set(text, how.shingle_size)
        if not len(items):
            return 0, None, None, None
        bins = shingles.mix(sketch(items))
        keys = shingles.mix((bins[: how.bands * how.rows].reshape(how.bands, how.rows) * powers).sum(axis=1) + band)
        packed = ((bins & np.uint64(3)).reshape(PACKED_WORDS, 32) << shifts).sum(axis=1, dtype=np.uint64)
        return len(items), xxhash.xxh3_64_intdigest(items.tobytes()) - 2**63, keys.view(np.int64), packed.view(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            out = pd.DataFrame([one(t) for t in docs["text"]], columns=["n_shingles", "set_id", "bands", "packed"], dtype=object)
            yield pd.concat([docs[["doc_id", "text_id"]].reset_index(drop=True), out], axis=1)

    return run


def _differing(a: str, b: str) -> Column:
    """The number of bins whose two bits differ between packed sketches ``a`` and ``b``."""
    total = F.lit(0)
    for i in range(PACKED_WORDS):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        total = total + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return total


def _most_differing(percent: int) -> int:
    """Bins that differ at most between sketches of sets this similar: the mean and 4.5 deviations."""
    differ = 0.75 * (1 - percent / 100)
    return int(BINS * differ + 4.5 * (BINS * differ * (1 - differ)) ** 0.5 + 1)


def _verified(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full shingle sets are similar enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, other = None, None
        for rows in batches:
            keep = np.zeros(len(rows), bool)
            for i, (b, x, y) in enumerate(zip(rows["b"], rows["text_a"], rows["text_b"], strict=True)):
                if b != last:  # rows come sorted by the join on b
                    last, other = b, shingles.shingle_set(y, how.shingle_size)
                mine = shingles.shingle_set(x, how.shingle_size)
                shared = len(np.intersect1d(mine, other, assume_unique=True))
                keep[i] = 100 * shared >= how.percent * (len(mine) + len(other) - shared)
            yield rows.loc[keep, ["a", "b"]]

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def _first_shingles(members: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """``(id, component, minor, size, place, key)``: the first shingles of each member, the rarest first.

    A set shares at least ``how.percent`` per cent of its shingles with any set it is linked
    to, so the first one they share has no more than the rest before it.  Shingles that only
    one component has are counted in ``place`` but not returned.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keys = [shingles.shingle_set(t, how.shingle_size).view(np.int64) for t in rows["text"]]
            yield rows[["id", "component", "minor"]].assign(keys=keys)

    sets = members.join(texts, "id").select("id", "component", "minor", "text")
    listed = session.stored(sets.mapInPandas(run, "id long, component long, minor boolean, keys array<long>"))
    each = listed.select("id", "component", F.explode("keys").alias("key"))
    spread = each.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("component") < F.max("component")).alias("meets"))
    ordered = each.join(spread, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "key", "meets"))).alias("keys"))
    first = F.slice("keys", 1, F.expr(f"cast(floor(size(keys) * {100 - how.percent} / 100) as int) + 1"))
    return (
        ordered.join(listed.select("id", "component", "minor"), "id")
        .select("id", "component", "minor", F.size("keys").cast("long").alias("size"), F.posexplode(first).alias("place", "at"))
        .where("at.meets")
        .select("id", "component", "minor", "size", "place", "at.key")
    )


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, text_id)``, a row for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Links join
    documents whose sets share at least ``how.percent`` per cent of their shingles;
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` marks
    the document that has it.  ``text_id`` hashes the text, to tell apart rows that
    repeat an id.

    NULL, empty and blank texts have no shingles and link with nothing.  Repeated rows
    get equal results.  A row without doc_id takes part in links but names no component;
    it is kept only if nothing with an id is linked to it.  An empty table gives an
    empty result.
    """
    sketches = session.stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInPandas(
            _sketches(how),
            "doc_id long, text_id long, n_shingles long, set_id long, bands array<long>, packed array<long>",
        )
    )
    classes = session.stored(
        sketches.where("set_id is not null")
        .groupBy(F.col("set_id").alias("id"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by(F.struct("doc_id", "text_id"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("source"),
            F.first("packed").alias("packed"),
            F.first("bands").alias("bands"),
        )
    )
    labels = connected_components(_links(docs, classes, how), "a", "b")
    joined = classes.select("id", "doc_id").join(labels.withColumnRenamed("node", "id"), "id")
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = classes.select(F.col("id").alias("set_id"), F.col("doc_id").alias("own")).join(
        joined.join(smallest, "component").select(F.col("id").alias("set_id"), "component_id"), "set_id", "left"
    )
    group = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.coalesce("component_id", "own"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id", "text_id")
        .join(groups, "set_id", "left")
        .select("doc_id", "n_shingles", group.alias("component_id"), "text_id")
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_id")
    )


def without_near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each group stays.

    All columns are returned.  Of repeated rows one stays; documents without words stay.
    """
    kept = near_duplicates(docs, how).where("kept").select("doc_id", "text_id").distinct()
    own = free_name(docs, "own_text_id")
    keyed = docs.withColumn(own, F.xxhash64("text"))
    same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col(f"d.{own}") == F.col("k.text_id"))
    staying = keyed.alias("d").join(kept.hint("merge").alias("k"), same, "left_semi")
    return staying.dropDuplicates(["doc_id", own]).drop(own)


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members with the ``component`` that the links put them in, their own id if none does."""
    labels = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    return members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _links(docs: DataFrame, classes: DataFrame, how: Similarity) -> DataFrame:
    """Verified links ``(a, b)`` between classes, enough to connect all that are linked."""
    keyed = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = session.stored(keyed.join(buckets, "bucket"))
    # what meets many others lies in the middle of its group and is most similar to all of it
    central = shared.groupBy("id").agg(F.sum("n").alias("met"))
    members = session.stored(shared.select("bucket", "id").join(central, "id"))
    leaders = members.groupBy("bucket").agg(
        F.array_distinct(F.array(F.max_by("id", F.struct("met", "id")), F.min("id"), F.max("id"))).alias("leaders")
    )
    ids = members.select("id").distinct()
    source = classes.select("id", "source.*").join(ids, "id")
    texts = session.stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").alias("d")
        .join(source.hint("merge").alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_id") == F.col("s.text_id")))
        .select("id", "text")
        .dropDuplicates(["id"])
    )
    sketches = classes.select("id", "packed")
    a, b = (sketches.select(F.col("id").alias(x), F.col("packed").alias(f"packed_{x}")) for x in "ab")
    differing, most = _differing("packed_a", "packed_b"), _most_differing(how.percent)

    starred = members.join(leaders, "bucket").select(F.col("id").alias("a"), F.explode("leaders").alias("b")).where("a != b").distinct()
    nearest = (
        starred.join(a, "a").join(b, "b").withColumn("differing", differing).where(F.col("differing") <= most)
        .groupBy("a").agg(F.min_by("b", F.struct("differing", "b")).alias("b"))
    )
    first = session.stored(_verified(nearest, texts, how))

    # groups that grew around different leaders: hold the middle of each against that of the largest it meets
    labelled = session.stored(_labelled(members, first))
    groups = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.max_by("id", F.struct("met", "id")).alias("middle"))
    held = labelled.select("bucket", "component").distinct().join(groups, "component")
    largest = held.groupBy("bucket").agg(F.max_by("middle", F.struct("n", "component")).alias("b"))
    middles = held.join(largest, "bucket").select(F.col("middle").alias("a"), "b").where("a != b").distinct()
    first = session.stored(first.unionByName(_verified(middles, texts, how)))

    labelled = _labelled(members, first)
    sizes = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    mixed = sizes.agg(F.count(F.lit(1)).alias("n"), F.max_by("component", F.struct("count", "component")).alias("main"))
    rest = (
        labelled.join(mixed.where("n > 1"), "bucket").groupBy("id", "component")
        .agg(F.max(F.col("component") != F.col("main")).alias("minor"))
    )
    met = session.stored(_first_shingles(rest, texts, how))
    x, y = (met.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "component", "minor", "size", "place"))) for s in "ab")
    common = how.percent * (F.col("size_a") + F.col("size_b"))  # what linked sets have in common, times 100 + percent
    enough = [(F.col(f"size_{s}") - F.col(f"place_{s}")) * (100 + how.percent) >= common for s in "ab"]
    crossing = (
        x.where("minor_a").join(y, "key").where((F.col("component_a") != F.col("component_b")) & enough[0] & enough[1])
        .select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b"))
        .distinct()
    )
    likely = crossing.join(a, "a").join(b, "b").where(differing <= most).select("a", "b")
    return first.unionByName(_verified(likely, texts, how))
