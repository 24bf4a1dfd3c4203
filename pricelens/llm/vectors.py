"""Near-duplicate vectors by iterative quantisation and multi-index hashing.

1. On a sample of unit vectors, iterative quantisation (Gong and Lazebnik, 2011) learns
   rotations of their principal components whose signs lose least.  The signs are a binary
   code in which similar vectors differ in few bits.
2. Codes are cut into substrings, one table each (Norouzi et al., 2012).  Vectors with equal
   substrings meet in that table.  Substrings grow with the number of vectors, and there
   are as many tables as the wanted recall needs.
3. Vectors that meet are compared by cosine, many at once.  Of each such block only sums leave
   the task: how many links a vector has there, and one vector that it is connected with.
   Pairs are never listed, so a large group of near copies takes no more room than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from pricelens import session
from pricelens.operators.components import connected_components

BITS = 64


@dataclass(frozen=True)
class Index:
    """``sample`` vectors at most fit the rotations; every vector is indexed.

    ``recall`` is the share of pairs with a cosine of exactly ``min_cosine`` that are expected
    to meet; more alike ones meet more often.  ``bucket`` is how many vectors share a substring
    on average, and ``block`` how many of them, at most about, one comparison takes from each side.
    """

    min_cosine: float = 0.9
    recall: float = 0.97
    sample: int = 20_000
    iterations: int = 50
    bucket: int = 4_000
    block: int = 8_192
    most_tables: int = 32

    def tables(self, rows: int, dims: int, mean: float) -> tuple[int, int]:
        """How many tables, and bits of a substring, for so many vectors whose mean has this length."""
        centred = 1 - (1 - self.min_cosine) / max(1 - mean**2, 1e-9)  # the cosine seen from the mean
        equal = 1 - np.arccos(np.clip(centred, -1, 1)) / np.pi
        for width in range(min(int(np.log2(max(rows / self.bucket, 1)) + 0.5), dims // 4, 15), 0, -1):
            tables = int(np.ceil(np.log(1 - self.recall) / np.log1p(-(equal**width)))) if 0 < equal < 1 else self.most_tables + 1
            if tables <= self.most_tables:
                return tables, width
        return 1, 0  # all vectors meet


def learn_codes(vectors: np.ndarray, iterations: int, seed: int = 0) -> np.ndarray:
    """The projection whose signs are the code, fitted to unit vectors less their mean."""
    _, directions = np.linalg.eigh(vectors.T @ vectors)
    directions = directions[:, ::-1][:, :BITS]
    projected = vectors @ directions
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(directions.shape[1],) * 2))[0]
    for _ in range(iterations):
        u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return directions @ rotation


def _rows(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows in double precision; those of another length are zero."""
    rows = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        if v is not None and len(v) == size:
            rows[i] = np.array(v, dtype=float)  # NULL components become NaN
    return rows


def _scaled(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows over their largest component, so that squares stay in range, and which have a direction."""
    largest = np.abs(rows).max(axis=1, initial=0)
    valid = np.isfinite(rows).all(axis=1) & (largest > 0)
    return np.where(valid[:, None], rows / np.where(valid, largest, 1)[:, None], 0), valid


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-300)[:, None]


def near_duplicates(vectors: DataFrame, how: Index = Index()) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)``, a row for each row of ``vectors``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    link when their cosine is at least ``how.min_cosine``.  ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest vec_id reachable over links and
    ``kept`` marks the row that has it.

    Vectors that are NULL, zero or hold NULL or non-finite components link with nothing,
    nor do those of another length than most.  Equal vectors are compared once and count
    as often as they occur.  A row without vec_id counts as a link but names no component.
    """
    size = F.size("embedding")
    common = vectors.where(size > 0).groupBy(size.alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dims").first()
    dims, n = common or (1, 0)
    sampled = vectors.where(size == dims).orderBy(F.xxhash64("vec_id"), "vec_id").limit(how.sample).select("embedding")
    rows, valid = _scaled(_rows(sampled.toPandas()["embedding"], dims))
    units = _unit(rows[valid])
    mean = units.mean(axis=0) if len(units) else np.zeros(dims)
    tables, width = how.tables(n, dims, float(np.linalg.norm(mean)))
    codes = range(-(-tables * width // min(dims, BITS)))
    projection = np.hstack([np.zeros((dims, 0)), *(learn_codes(units - mean, how.iterations, seed) for seed in codes)])[:, : tables * width]
    number = "f4" if vectors.schema["embedding"].dataType.elementType == FloatType() else "f8"

    def code(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            given = _rows(part["embedding"], dims)
            rows, valid = _scaled(given)
            signs = ((_unit(rows) - mean) @ projection >= 0).reshape(len(rows), tables, width)
            keys = (signs << np.arange(width)).sum(axis=2).astype("i2")
            ids = [xxhash.xxh3_64_intdigest((r + 0.0).tobytes()) - 2**63 if v else None for r, v in zip(rows, valid, strict=True)]
            yield pd.DataFrame(
                {"vec_id": part["vec_id"], "id": pd.array(ids, "Int64"), "keys": list(keys), "vector": [r.astype(number).tobytes() for r in given]}
            )

    coded = session.stored(vectors.select("vec_id", "embedding").mapInPandas(code, "vec_id long, id long, keys array<short>, vector binary"))
    classes = session.stored(
        coded.where("id is not null")
        .groupBy("id")
        .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first(F.struct("keys", "vector")).alias("of"))
        .select("id", "first", "copies", "of.*")
    )
    links = session.stored(_links(classes, how, number))
    linked = links.groupBy(F.col("a").alias("id")).agg(F.sum("others").alias("others"))
    labels = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    grouped = classes.select("id", "first", "copies").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    facts = grouped.join(smallest, "component").join(linked, "id", "left")
    facts = facts.select("id", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    component = F.when(F.col("id").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        coded.select("vec_id", "id")
        .join(facts, "id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _links(classes: DataFrame, how: Index, number: str) -> DataFrame:
    """``(a, b, others)``: vector ``a`` has so many links in a block, where it is connected with ``b``.

    A pair counts in the first table in which it meets.  Buckets of more than ``how.block``
    vectors are dealt into parts, and each two parts are compared in a block of their own.
    """
    filed = classes.select("id", "copies", "keys", "vector", F.posexplode("keys").alias("table", "key"))
    large = filed.groupBy("table", "key").agg(F.ceil(F.count(F.lit(1)) / how.block).alias("parts")).where("parts > 1")
    part = F.pmod("id", F.coalesce("parts", F.lit(1)))
    dealt = filed.join(F.broadcast(large), ["table", "key"], "left").withColumn("part", part)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    blocks = dealt.withColumn("other", other).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        table, halves = block["table"].iloc[0], block["low"].iloc[0] != block["high"].iloc[0]
        block = block.sort_values("part", kind="stable")
        ids, copies, earlier = block["id"].to_numpy(), block["copies"].to_numpy(), np.stack(block["keys"].tolist())[:, :table]
        units = _unit(_scaled(np.frombuffer(b"".join(block["vector"]), number).reshape(len(block), -1).astype(float))[0])
        middle = int((block["part"] == block["low"]).sum())
        others, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, middle, 256):
            end, right = min(start + 256, middle), middle if halves else start
            i, j = np.nonzero(units[start:end] @ units[right:].T >= how.min_cosine)
            i, j = i + start, j + right
            i, j = i[i < j], j[i < j]
            new = ~(earlier[i] == earlier[j]).any(axis=1)
            i, j = i[new], j[new]
            np.add.at(others, i, copies[j])
            np.add.at(others, j, copies[i])
            roots = _connected(roots, i, j)
        found = others > 0
        return pd.DataFrame({"a": ids[found], "b": ids[roots[found]], "others": others[found]})

    columns = blocks.select("table", "key", "low", "high", "part", "id", "copies", "keys", "vector")
    return columns.groupBy("table", "key", "low", "high").applyInPandas(compare, "a long, b long, others long")


def _connected(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member of each component, after links from ``i`` to ``j`` are added."""
    while True:
        a, b = roots[i], roots[j]
        apart = a != b
        if not apart.any():
            return roots
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
