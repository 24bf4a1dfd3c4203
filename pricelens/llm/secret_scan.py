"""Secrets in texts, found by regular expressions behind a trigram index.

From each rule's expression follows a Boolean query over trigrams that every match holds.
An inverted index lists, for each trigram the rules ask for, the texts that hold it.  The
expression runs only on texts whose postings satisfy the query; a rule without mandatory
trigrams runs on all texts.  Everything is done by SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import IGNORECASE, _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import free_name

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` has under ``min_length`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    ignore_case: bool = False

    @property
    def expression(self) -> str:
        return ("(?i)" if self.ignore_case else "") + self.pattern


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

Query = frozenset[frozenset[str]]  # any of these sets of trigrams, each set whole; empty: no condition


def trigram_queries(rule: Rule) -> list[Query]:
    """Queries that the lower-cased text of every match satisfies, all of them.

    Runs of an expression that stand for few strings are spelled out; each string of
    three letters or more demands its trigrams.
    """
    queries: list[Query] = []

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in map(str.lower, strings)}
            queries.append(frozenset(s for s in sets if not any(other < s for other in sets)))

    def walk(items) -> None:
        run = {""}
        for item in items:
            own = _strings([item])
            longer = {a + b for a in run for b in own} if own is not None and len(run) * len(own) <= MOST_STRINGS else None
            if longer is not None:
                run = longer
                continue
            close(run)
            run = {""}
            name, value = str(item[0]), item[1]
            if own is not None:
                run = own
            elif name == "SUBPATTERN":
                walk(value[3])
            elif name.endswith("_REPEAT") and value[0] > 0:
                walk(value[2])
        close(run)

    walk(_parser.parse(rule.pattern, IGNORECASE if rule.ignore_case else 0))
    return queries


def _strings(items) -> set[str] | None:
    """All strings that parsed items match, or None if they are many."""
    out = {""}
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            own = {chr(value)}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(v) for _, v in value}
        elif name == "SUBPATTERN":
            own = _strings(value[3])
        elif name == "BRANCH":
            parts = [_strings(x) for x in value[1]]
            own = None if None in parts else set().union(*parts)
        elif name.endswith("_REPEAT") and value[1] == 1:
            own = _strings(value[2])
            own = own if own is None or value[0] else own | {""}
        else:
            own = None
        if own is None or len(out) * len(own) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in own}
    return out


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index ``(trigram, text_id)`` of the given trigrams over lower-cased texts."""
    text = F.lower("text")
    held = F.array_compact(F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select(F.xxhash64("text").alias("text_id"), F.explode(held).alias("trigram")).distinct()


def candidates(index: DataFrame, rules: dict[str, list[Query]]) -> DataFrame:
    """Intersect postings: ``(text_id, kinds)`` for texts that satisfy the queries of some rule."""
    held = F.collect_set("trigram")
    whole = lambda s: reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(s)])
    meets = lambda queries: reduce(Column.__and__, [reduce(Column.__or__, map(whole, q)) for q in queries])
    kinds = F.array_compact(F.array(*(F.when(meets(q), F.lit(kind)) for kind, q in rules.items())))
    found = index.groupBy("text_id").agg(held.alias("held")).select("text_id", kinds.alias("kinds"))
    return found.where(F.size("kinds") > 0)


def _spans(rule: Rule, rank: int) -> Column:
    """The rule's matches as an array of ``(start, rank, end, kind)``.

    The text between matches and the matches themselves add up to the positions.
    """
    pattern = F.lit(rule.expression)
    parts = F.arrays_zip(
        F.split("text", rule.expression, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:long,rank:int,end:long,kind:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.coalesce(F.length(part["value"]) >= max(1, rule.min_length), F.lit(False))
        return F.struct(end.alias("at"), F.when(found, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(F.col("text").rlike(rule.expression), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(start, rank, end, kind)`` in order of place.

    ``docs`` needs ``text``; all rows and columns are returned.  Positions count
    characters; ``end`` is the one after the last.  ``rank`` is the place of a kind in
    ``rules`` and orders matches that start together.  Matches of one kind do not overlap.

    An input column named ``secrets`` is replaced.  NULL and empty texts hold no secrets.  Repeated rows get equal results.
    """
    queries = {r.kind: trigram_queries(r) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for any_ in q for s in any_ for t in s})
    text_id, held = free_name(docs, "text_id"), free_name(docs, "held_kinds")
    flagged = docs.withColumn(text_id, F.xxhash64("text"))
    if indexed:
        found = candidates(postings(docs, trigrams), indexed)
        found = found.toDF(text_id, held)
        # joined by shuffle at every size: the candidates grow with the documents
        flagged = flagged.join(found.hint("merge"), text_id, "left")
    spans = []
    for rank, rule in enumerate(rules):
        own = _spans(rule, rank)
        none = F.array().cast("array<struct<start:long,rank:int,end:long,kind:string>>")
        may = F.coalesce(F.array_contains(held, rule.kind), F.lit(False)) if rule.kind in indexed else F.col("text").isNotNull()
        spans.append(F.when(may, own).otherwise(none))
    return flagged.select(*(F.col(f"`{c}`") for c in docs.columns if c != "secrets"), F.array_sort(F.concat(*spans)).alias("secrets"))
