"""Removal of boilerplate lines that spread over many sites.

Each distinct line gets a HyperLogLog sketch of the sites that carry it; sketches merge
by plain aggregation, so a line found in a third of all documents costs one row for each
task.  Lines whose estimate is too close to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import session
from pricelens.llm.columns import free_name

LG_REGISTERS = 12
RELATIVE_ERROR = 1.04 / 2 ** (LG_REGISTERS / 2)


WHITE_SPACE = " \t\n\r\v\f"


def trimmed(line: Column) -> Column:
    """A line without ASCII white space at its ends, such as the carriage returns of CRLF texts."""
    return F.trim(line, F.lit(WHITE_SPACE))


def line_id(line: Column) -> Column:
    return F.xxhash64(trimmed(line))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    lines = F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    found = docs.select("doc_id", F.col(site).cast("string").alias("site"), lines).where(trimmed(F.col("line")) != "")
    return found.select("doc_id", "site", line_id(F.col("line")).alias("line_id"))


def boilerplate(docs: DataFrame, min_sites: int = 5, site: str = "source") -> DataFrame:
    """Return ``(doc_id, line_id)`` for the lines to remove from each document.

    These are the lines that at least ``min_sites`` sites carry, except in the document
    with the smallest id, which keeps them: nothing vanishes from the corpus.
    """
    lines = _lines(docs, site)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_REGISTERS)))
    spread = lines.groupBy("line_id").agg(sites.alias("sites"), F.min("doc_id").alias("first"))
    margin = max(1.0, 4 * RELATIVE_ERROR * min_sites)
    wide = session.stored(spread.where(F.col("sites") >= min_sites - margin))
    found = session.stored(lines.join(wide, "line_id"))
    near = F.col("sites") <= min_sites + margin
    exact = found.where(near & F.col("site").isNotNull()).select("line_id", "site").distinct().groupBy("line_id").count()
    confirmed = wide.where(~near).select("line_id").unionByName(exact.where(F.col("count") >= min_sites).select("line_id"))
    return found.where("doc_id != first").join(confirmed, "line_id", "left_semi").select("doc_id", "line_id").distinct()


def without_boilerplate(docs: DataFrame, min_sites: int = 5, site: str = "source", count: str = "removed_lines") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and their number in the column ``count``.

    ``docs`` needs ``doc_id``, ``text`` and the column ``site``; all columns and rows are
    returned, also rows that lose all their text.  Lines are compared without white space
    at their ends.  Blank lines are no boilerplate.  An input column named as ``count`` is replaced.

    NULL texts stay NULL and empty ones empty.  A NULL site counts as none.  A row without
    doc_id counts towards a line's spread, but keeps its text.  Rows that repeat an id are
    each cut.
    """
    own = free_name(docs, "cut")
    cut = boilerplate(docs, min_sites, site).groupBy("doc_id").agg(F.collect_set("line_id").alias(own))
    # joined by shuffle at every size: the list of cuts grows with the documents
    joined = docs.join(cut.hint("merge"), "doc_id", "left")
    split = F.split("text", "\n")
    stays = F.filter(split, lambda x: ~F.array_contains(own, line_id(x)) | (trimmed(x) == ""))
    text = F.when(F.col(own).isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    removed = F.when(F.col(own).isNull(), 0).otherwise(F.size(split) - F.size(stays))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != count), F.coalesce(removed, F.lit(0)).alias(count)
    )
