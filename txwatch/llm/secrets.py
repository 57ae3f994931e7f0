"""Scanning texts for secrets with a trigram index in front of the regular expressions.

From each rule's expression follow trigrams that any match must contain. An
inverted index lists the documents of each such trigram; intersecting the lists
leaves the few documents in which the rule can match, and only those are
searched. A rule without mandatory trigrams searches every document. All of it
runs as DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.operators.joins import join_small


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
BASE = ("assign", "access", "hex")
#: Texts that one stretch of an expression may stand for before it counts as open.
STRETCH = 64
#: Array values that are folded together, and characters that are cut from together.
PART, PAGE = 64, 1024


def _texts(node) -> set[str] | None:
    """All texts that one parsed element can match, in lower case, or None if they are too many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN":
        found = set()
        for k, v in value:
            if str(k) == "LITERAL":
                found.add(chr(v).lower())
            elif str(k) == "RANGE" and v[1] - v[0] < STRETCH:
                found |= {chr(c).lower() for c in range(v[0], v[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        parts = [_sequence(b) for b in value[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and value[1] <= 2:
        one = _sequence(value[2])
        return None if one is None else {"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)}
    return None


def _sequence(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        texts = _texts(node)
        if texts is None or len(found) * len(texts) > STRETCH:
            return None
        found = {a + b for a in found for b in texts}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must contain to match: all of the clauses, of each one alternative, of that all trigrams.

    Trigrams are in lower case. An empty list means that any text may match.
    """
    clauses, run = [], {""}

    def close() -> None:
        sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in run}
        if frozenset() not in sets:
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))

    for node in parser.parse(pattern):
        texts = _texts(node)
        if texts is not None and len(run) * len(texts) <= STRETCH:
            run = {a + b for a in run for b in texts}
            continue
        close()
        run = texts if texts is not None else {""}
    close()
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for a vocabulary of trigrams: one row ``trigram, doc_id`` for each document that has it.

    ``docs`` has ``doc_id`` and ``text``; case is folded.
    """
    there = F.transform(F.array(F.lower("text")), lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t)))
    return docs.select("doc_id", F.explode(there[0]).alias("trigram")).select("trigram", "doc_id").distinct()


def candidates(index: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """The documents that pass each query: ``doc_id`` and ``kinds``, the array of queries passed."""
    plan = [(kind, c, a, t, len(alternative), len(clauses)) for kind, clauses in queries.items() for c, clause in enumerate(clauses) for a, alternative in enumerate(clause) for t in sorted(alternative)]
    wanted = index.sparkSession.createDataFrame(plan, "kind string, clause int, alternative int, trigram string, trigrams int, clauses int")
    met = index.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "clause", "alternative", "trigrams", "clauses").count().where("count = trigrams")
    passed = met.groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("met")).where("met = clauses")
    return passed.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def before_each(values: Column, fold: Callable[[Column], Column], body: Callable[[Column, Column, Column], Column]) -> Column:
    """An array of ``body(value, position, folded)``, where ``folded`` is the fold of all values before that one.

    ``fold`` takes an array and must give the same for an array as for the
    folds of its parts. Parts of ``PART`` values are folded first, so long arrays don't take quadratic time.
    """
    part = lambda v, n: F.slice(v, n * PART + 1, F.lit(PART))

    def with_parts(v: Column) -> Column:
        folds = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / PART).cast("int")), lambda n: fold(part(v, n)))
        return bound(folds, lambda f: bound(F.transform(f, lambda _, n: fold(F.slice(f, F.lit(1), n))), lambda sofar: F.transform(v, lambda x, i: body(x, i, one(v, sofar, i)))))

    def one(v: Column, sofar: Column, i: Column) -> Column:
        n = F.floor(i / PART).cast("int")
        return fold(F.array(sofar[n], fold(F.slice(v, n * PART + 1, i - n * PART))))

    return bound(values, with_parts)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule as an array of structs ``start, order, end, kind, size``, in code points.

    The text between matches and the matches themselves, laid end to end, give the positions.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern), F.length)
    lengths = F.transform(F.regexp_extract_all(text, pattern, 0), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, rule.group), F.length)

    def placed(parts: Column) -> Column:
        def one(step: Column, i: Column, earlier: Column) -> Column:
            start = earlier + parts["between"][i]
            return F.struct(start.alias("start"), F.lit(order).alias("order"), (start + parts["lengths"][i]).alias("end"), F.lit(rule.kind).alias("kind"), parts["sizes"][i].alias("size"))

        steps = F.transform(parts["lengths"], lambda length, i: length + parts["between"][i])
        return F.filter(before_each(steps, total, one), lambda m: m["size"] >= rule.least)

    return bound(F.struct(between.alias("between"), lengths.alias("lengths"), sizes.alias("sizes")), placed)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All secrets of each document: ``doc_id``, ``text``, ``row`` and ``secrets``, an array of structs by start.

    A null text is an empty one. Rows without an id cannot be listed in the
    index, so every rule searches them. Rows that share an id are searched one
    by one. ``row`` carries the other columns, whatever their names.
    """
    others = F.struct(F.lit(0), *[F.col(c) for c in docs.columns if c != text_column])
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), others.alias("row"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    index = trigram_index(rows.where("doc_id is not null"), sorted({t for q in queries.values() for clause in q for a in clause for t in a}))
    flagged = join_small(rows, candidates(index, queries), "doc_id", "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,size:int>>")
    found = []
    for order, rule in enumerate(rules):
        here = matches(F.col("text"), rule, order)
        searched = F.col("doc_id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        found.append(F.when(searched, here).otherwise(none) if rule.kind in queries else F.when(F.regexp_like("text", F.lit(rule.pattern)), here).otherwise(none))
    return flagged.select("doc_id", "text", "row", F.array_sort(F.concat(*found)).alias("secrets"))


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[kind]``; all rows and columns stay.

    Where secrets overlap, the one that starts first names the gap.
    """
    found = scan(docs, rules)
    furthest = lambda ends: F.aggregate(ends, F.lit(0), lambda a, x: F.greatest(a, x))

    def cut(parts: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # Pages keep a cut from walking through the whole text.
            first = F.floor(start / PAGE).cast("int")
            near = F.array_join(F.slice(parts["pages"], first + 1, F.floor(end / PAGE).cast("int") - first + 1), "")
            return F.when(end > start, F.substring(near, start - first * PAGE + 1, end - start)).otherwise("")

        def one(end: Column, i: Column, at: Column) -> Column:
            m = parts["secrets"][i]
            return F.when(m["start"] >= at, F.concat(between(at, m["start"]), F.lit("["), m["kind"], F.lit("]"))).otherwise("")

        ends = F.transform(parts["secrets"], lambda m: m["end"])
        return F.concat(F.array_join(before_each(ends, furthest, one), ""), between(furthest(ends), parts["length"]))

    pages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PAGE}}}"), 0)
    clean = bound(F.struct("secrets", pages.alias("pages"), F.length("text").alias("length")), cut)
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return found.select(*[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def spans_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each basic kind, a digest of their spans, and all spans."""
    found = scan(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda m: m["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
