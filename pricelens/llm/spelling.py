"""Groups of spelling variants among the words of a corpus.

Words are near if one inserted, deleted or replaced character parts them.  Their letters, as
sets of (letter, occurrence), then differ in two elements at most.  Partition and enumeration
(Arasu, Ganti and Kaushik, 2006) finds such sets by equality: the alphabet is dealt into
parts, and the letters without two of the parts make one signature for each choice of two.
Near words share the signature that leaves out the parts in which they differ.  As one change
also leaves the beginning or the end of a word intact, signatures take in either of them.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import session

LETTERS = "[A-Za-zÀ-ÿ]+"


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case; other letters stay as they are."""
    return F.when(word == F.lower(word), word).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each run of Latin letters in ``text``, with A-Z in lower case."""
    found = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")
    return docs.select("doc_id", found).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def frequent_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)`` for the words with so many characters and occurrences."""
    # a filter on the word itself would move below the aggregation and work every word out twice
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max(F.length("word")).alias("length"))
    return counted.where((F.col("length") >= min_length) & (F.col("n") >= min_count)).select("word", "n")


def signatures(words: DataFrame, alphabet: str, parts: int) -> DataFrame:
    """``words`` with ``signature`` and ``longer``, several rows for each word.

    A signature hashes the sorted letters without two parts of the alphabet, and half of the
    word from either end, which one change leaves as it is at one end at least.  Half is taken
    of the shorter word's length, so each word also signs as the ``longer`` one of a pair.
    """
    letters = F.array_join(F.sort_array(F.split("word", "")), "")
    # a part keeps its letters, by deleting all others
    own = [F.translate("letters", "".join(c for i, c in enumerate(alphabet) if i % parts != p), "") for p in range(parts)]
    split = words.withColumn("letters", letters).select(*words.columns, F.array(*own).alias("own"))
    signed = []
    for longer in (False, True):
        length = F.length("word") - int(longer)
        half = F.floor(length / 2).cast("int")
        for side, end in enumerate((F.left("word", half), F.right("word", half))):
            for i, out in enumerate(combinations(range(parts), 2)):
                kept = [F.col("own")[p] for p in range(parts) if p not in out]
                signed.append(F.struct(F.xxhash64(F.lit(i), F.lit(side), length, end, *kept).alias("signature"), F.lit(longer).alias("longer")))
    return split.select(*words.columns, F.inline(F.array(*signed)))


def near_words(words: DataFrame, parts: int = 4) -> DataFrame:
    """Pairs ``(word, n, near, near_n)`` of distinct ``words`` (``word, n``) one change apart, both ways round."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    alphabet = "".join(r.letter for r in letters.orderBy(F.desc("count"), "letter").collect())  # dealt out by frequency
    signed = session.stored(signatures(words, alphabet, parts))
    other = signed.select("signature", "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = signed.where("not longer").drop("longer").join(other.hint("merge"), "signature").where("longer or word < near")
    pairs = session.stored(pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct())
    return pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where ``forms`` (``word, form``) lead from each word, both steps at a time doubling."""
    found = session.stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = session.stored(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if found.where("next is not null").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, parts: int = 4) -> DataFrame:
    """The frequent ones of ``words``, which has a row for each occurrence, with the more usual form each may stand for.

    Returns ``word, n, n_near, form, form_n, root``.  ``form`` is the near word with most
    occurrences, the first in code-point order among equals, if it has ``ratio`` times as many
    as the word; ``root`` is the last word that forms lead to, the word itself without one.

    NULL words are left out; NULL and empty texts have none.  Repeated rows count each.  More ``parts`` make the
    signatures longer and more numerous; the result is the same.
    """
    words = session.stored(frequent_words(words, min_length, min_count))
    usual = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("usual")
    near = near_words(words, parts).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), usual)
    has_form = -F.col("usual.less") >= ratio * F.col("n")
    near = session.stored(near.select("word", "n_near", F.when(has_form, F.struct("usual.form", (-F.col("usual.less")).alias("form_n"))).alias("to")))
    ends = roots(near.where("to is not null").select("word", "to.form"))
    return words.join(near, "word", "left").join(ends, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("to.form").alias("form"), F.col("to.form_n").alias("form_n"), F.coalesce("root", "word").alias("root"),
    )
