"""Canonical brand and model names learned from the titles themselves.

A title is ``<brand> <model>[ trim words], <year>`` with free case, spacing and
quotes; brands and models may have several words.  Rows are reduced to
distinct normalised titles (lower case, single spaces, no quotes, no year)
with their row counts, and every word prefix of a title is counted across
all rows.  Prefixes are identified by a rolling hash over the words, so a
long title costs work linear in its words.

* The **core** of a title is its shortest prefix after which the title's own
  continuation holds less than ``drop`` of the prefix's rows (trim words such
  as "new tyres" are rare continuations of a common model), or the whole
  title when no such point exists.
* A core's **brand** is its first word, or its first two words when every
  core starting with that word continues with the same second word and at
  least two distinct cores do (``vela nova orbit``, ``vela nova crest``).
* The canonical spelling of each brand and model word is its most common
  original spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import UNICODE_SPACE
from pricelens.operators.marts import grouped_price_stats


def normalised_title(title: Column) -> Column:
    """Lower case, quotes and commas removed, white space collapsed, ', yyyy' and what follows removed."""
    t = F.regexp_replace(title, r"[\"'«»“”]", "")
    t = F.regexp_replace(t, r",\s*[0-9]{4}(\D.*)?$", "")
    t = F.regexp_replace(t, ",", " ")
    t = F.regexp_replace(t, f"{UNICODE_SPACE}+", " ")
    return F.lower(F.trim(t))


def _prefix_hashes(words: Column) -> Column:
    """Array of rolling hashes: element i identifies the first i + 1 words."""
    return F.aggregate(
        words,
        F.array().cast("array<bigint>"),
        lambda acc, w: F.concat(
            acc, F.array(F.xxhash64(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0).cast("bigint")), w))
        ),
    )


def canonical_titles(raw: DataFrame, drop: float = 0.2) -> DataFrame:
    """One row per distinct raw title: its canonical brand and model and row count."""
    titles = raw.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n_rows"))
    norm = titles.withColumn("_norm", normalised_title(F.col("title"))).where(F.col("_norm") != "")
    norm = norm.withColumn("_words", F.split("_norm", " ")).withColumn("_h", _prefix_hashes(F.col("_words")))

    # rows per prefix, over all titles
    exploded = norm.select("title", "n_rows", F.posexplode("_h").alias("_i", "_ph"))
    prefix_rows = exploded.groupBy("_ph").agg(F.sum("n_rows").alias("_pn"))
    steps = exploded.join(prefix_rows, "_ph")
    # continuation share of each prefix: rows of the next prefix / rows of this prefix
    w = Window.partitionBy("title").orderBy("_i")
    steps = steps.withColumn("_next_pn", F.lead("_pn").over(w))
    cut = F.min(F.when(F.col("_next_pn").isNull() | (F.col("_next_pn") < F.lit(drop) * F.col("_pn")), F.col("_i")))
    cores = steps.groupBy("title").agg(cut.alias("_cut"))
    norm = norm.join(cores, "title").withColumn("_core", F.slice("_words", 1, F.col("_cut") + 1))

    # brands: first word, or first two when all cores of that word share the second
    core_words = norm.select(F.col("_core")).distinct()
    by_first = core_words.groupBy(F.try_element_at("_core", F.lit(1)).alias("_w1")).agg(
        F.count(F.lit(1)).alias("_cores"),
        F.count_distinct(F.try_element_at("_core", F.lit(2))).alias("_seconds"),
        F.min(F.size("_core")).alias("_shortest"),
    )
    two_word = by_first.where((F.col("_cores") >= 2) & (F.col("_seconds") == 1) & (F.col("_shortest") >= 3))
    norm = norm.join(two_word.select("_w1", F.lit(2).alias("_bw")), F.try_element_at("_core", F.lit(1)) == F.col("_w1"), "left")
    bw = F.coalesce(F.col("_bw"), F.lit(1))
    norm = norm.withColumn("_brand", F.array_join(F.slice("_core", 1, bw), " ")).withColumn(
        "_model", F.array_join(F.slice("_core", bw + 1, F.size("_core") - bw), " ")
    )
    spelled = _display_names(norm)
    return spelled.select("title", F.col("brand").alias("canonical_brand"), F.col("model").alias("canonical_model"), "n_rows")


def _display_names(norm: DataFrame) -> DataFrame:
    """Replace each lower-case word by its most common original spelling."""
    originals = norm.select(
        "n_rows",
        F.posexplode(F.split(F.trim(F.regexp_replace(F.regexp_replace("title", r"[\"'«»“”,]", " "), f"{UNICODE_SPACE}+", " ")), " ")).alias("_p", "_orig"),
    ).where(F.col("_orig") != "")
    spellings = originals.groupBy(F.lower("_orig").alias("_lw"), "_orig").agg(F.sum("n_rows").alias("_n"))
    best = spellings.groupBy("_lw").agg(F.max_by("_orig", F.struct("_n", "_orig")).alias("_best"))
    lookup = best

    def spell(col: str, out: str, df: DataFrame) -> DataFrame:
        words = df.select("title", F.posexplode(F.split(col, " ")).alias("_k", "_lw"))
        named = words.join(lookup, "_lw", "left").select("title", "_k", F.coalesce("_best", "_lw").alias("_s"))
        joined = named.groupBy("title").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_s"))), lambda x: x["_s"]), " ").alias(out))
        return df.join(joined, "title", "left")

    out = spell("_brand", "brand", norm)
    out = spell("_model", "model", out)
    return out.withColumn("model", F.coalesce("model", F.lit("")))


def canonical_price_mart(cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    """Mart statistics per canonical brand and model, merging spelling variants.

    Each cleaned row takes the canonical names of its title; the join is on
    the distinct-title table, which adaptive execution broadcasts when small.
    Rows whose title is NULL or holds no name form a group without names.
    """
    names = canonical_titles(raw).select("title", "canonical_brand", "canonical_model")
    rows = cleaned.join(names, "title", "left")
    return grouped_price_stats(rows, ["canonical_brand", "canonical_model"])
