"""Secrets in texts, found with an inverted index of trigrams.

Every rule's regular expression is turned into a Boolean query over the trigrams that any
match must contain. The index lists, for each trigram that a rule asks for, the documents that
contain it. Intersecting these lists leaves few documents to verify with the expression
itself. Rules without mandatory trigrams are verified on every document. All steps are
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A query is a set of alternatives, each a set of trigrams that must all occur.
Query = frozenset[frozenset[str]]
EVERYTHING: Query = frozenset([frozenset()])
_MOST_STRINGS = 64
GROUP = 256


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and non-overlapping, whose group ``group`` has at
    least ``least`` characters. Patterns keep to syntax that Java and Python read alike."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _both(a: Query, b: Query) -> Query:
    joined = frozenset(x | y for x in a for y in b)
    if len(joined) > _MOST_STRINGS:  # either alone is still mandatory
        return max(a, b, key=lambda q: min(map(len, q)))
    return frozenset(x for x in joined if not any(y < x for y in joined))


def _of(strings: set[str]) -> Query:
    return _both(frozenset(map(_trigrams, strings)), EVERYTHING)


def _exact(node: tuple) -> set[str] | None:
    """All strings that one element of a parsed expression matches, lower-cased, if few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.SUBPATTERN:
        return _strings(value[-1])
    if kind is op.BRANCH:
        parts = [_strings(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.MAX_REPEAT and value[1] <= 3:
        part, found = _strings(value[2]), set()
        if part is None:
            return None
        run = {""}
        for n in range(value[1] + 1):
            found |= run if n >= value[0] else set()
            run = {a + b for a in run for b in part}
        return found
    return None


def _strings(parsed) -> set[str] | None:
    run = {""}
    for node in parsed:
        part = _exact(node)
        if part is None or len(run) * len(part) > _MOST_STRINGS:
            return None
        run = {a + b for a in run for b in part}
    return run


def _needed(node: tuple) -> Query:
    """The query for an element that has too many strings to list."""
    kind, value = node
    if kind is op.SUBPATTERN:
        return _query(value[-1])
    if kind is op.BRANCH:
        return frozenset().union(*(_query(p) for p in value[1]))
    if kind is op.MAX_REPEAT and value[0] > 0:
        return _query(value[2])
    return EVERYTHING


def _query(parsed) -> Query:
    query, run = EVERYTHING, {""}
    for node in parsed:
        part = _exact(node)
        if part is not None and len(run) * len(part) <= _MOST_STRINGS:
            run = {a + b for a in run for b in part}
            continue
        query = _both(_both(query, _of(run)), _needed(node) if part is None else _of(part))
        run = {""}
    return _both(query, _of(run))


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that a text must contain for ``pattern`` to match anywhere.

    An empty alternative means that any text may match.
    """
    query = _query(_parser.parse(pattern))
    return EVERYTHING if frozenset() in query else query


def trigram_index(docs: DataFrame, id_col: str, text_col: str, trigrams: list[str]) -> DataFrame:
    """Postings (``trigram``, ``id``) of the given lower-case trigrams in the whole texts."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    return (docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("low"))
            .select("id", F.explode(F.filter(wanted, lambda t: F.contains("low", t))).alias("trigram")))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Per document in the index, ``rules``: the kinds whose trigram query its postings meet."""
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))  # no more than the queries' trigrams

    def met(query: Query) -> Column:
        found = F.lit(False)
        for group in sorted(map(sorted, query)):
            found = found | F.forall(F.array(*map(F.lit, group)), lambda t: F.array_contains("held", t))
        return found

    rules = F.array_compact(F.array(*[F.when(met(q), kind) for kind, q in queries.items()]))
    return held.select("id", rules.alias("rules")).where(F.size("rules") > 0)


def _grouped(values: Column) -> Column:
    """``values`` in groups of ``GROUP``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(GROUP))
    return F.transform(starts, lambda at: F.slice(values, at, F.lit(GROUP)))


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, the earlier ones joined, from 0 on. Arrays grow by copying, so each
    group is folded by itself and the groups' totals after that: the time grows with the length."""
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<int>)").alias("seen"))

    def fold(items: Column) -> Column:
        return F.aggregate(items, start, lambda state, value: F.struct(
            join(state["at"], value).alias("at"), F.concat(state["seen"], F.array(state["at"])).alias("seen")))

    groups = F.transform(_grouped(values), fold)
    # one element, so that the folded groups are worked out once for both uses
    return F.flatten(F.flatten(F.transform(F.array(groups), lambda g: F.zip_with(
        g["seen"], fold(g["at"])["seen"], lambda seen, base: F.transform(seen, lambda x: join(x, base))))))


def _spans(text: Column, rule: Rule) -> Column:
    """Array of structs (start, end, kind, kept): a match starts where the text before it and
    all earlier matches and gaps end."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"))
    sizes = F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0)))

    def span(piece: Column, before: Column) -> Column:
        start = before + F.length(piece["gap"])
        return F.when(F.length(piece["value"]) >= rule.least, F.struct(
            start.alias("start"), (start + F.length(piece["match"])).alias("end"), F.lit(rule.kind).alias("kind")))

    return F.array_compact(F.zip_with(pieces, _before(sizes, lambda a, b: a + b), span))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: structs of ``start``, ``end`` (code points, end
    exclusive) and ``kind``, ordered by start, then by the order of ``rules``.

    Every row returns once, repeated rows and rows without an id included; a NULL or empty
    text has no secrets. A column that is already called ``secrets`` is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q != EVERYTHING}
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,kind:string>>)")
    rows = docs.drop("secrets")
    if indexed:
        index = trigram_index(docs, id_col, text_col,
                              sorted({t for q in indexed.values() for group in q for t in group}))
        found = candidates(index, indexed).select(F.col("id").alias("_id"), F.col("rules").alias("_rules"))
        rows = rows.join(found, F.col(id_col).eqNullSafe(F.col("_id")), "left").drop("_id")
    else:
        rows = rows.withColumn("_rules", F.array().cast("array<string>"))
    text, spans = F.col(text_col), []
    for rule in rules:
        possible = F.array_contains("_rules", rule.kind) if rule.kind in indexed else F.lit(True)
        spans.append(F.when(possible & text.rlike(rule.pattern), _spans(text, rule)).otherwise(none))
    order = {r.kind: i for i, r in enumerate(rules)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    keyed = F.transform(F.concat(*spans),
                        lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"]))
    return rows.withColumn("secrets", F.transform(
        F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                s["kind"].alias("kind")))).drop("_rules")


def redacted(text: Column | str, secrets: Column | str, mask: str = "[secret]") -> Column:
    """``text`` with ``mask`` in place of its secrets, a column made by ``find_secrets``; secrets
    that overlap get one mask."""
    text, secrets = (F.col(c) if isinstance(c, str) else c for c in (text, secrets))

    ends = F.transform(secrets, lambda s: s["end"])
    opening = F.filter(F.zip_with(secrets, _before(ends, F.greatest), lambda s, before: F.struct(
        before.alias("from"), s["start"].alias("to"))), lambda gap: gap["from"] <= gap["to"])
    # the text is cut per group of gaps first, as finding a place in a text takes time with its distance
    stretches = F.transform(_grouped(opening), lambda g: F.struct(g.alias("gaps"), g[0]["from"].alias("from"), F.substring(
        text, g[0]["from"] + 1, F.element_at(g, -1)["to"] - g[0]["from"]).alias("text")))
    masked = F.transform(stretches, lambda s: F.array_join(F.transform(s["gaps"], lambda gap: F.concat(
        F.substring(s["text"], gap["from"] - s["from"] + 1, gap["to"] - gap["from"]), F.lit(mask))), ""))
    rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
    return F.when(F.size(secrets) > 0, F.concat(F.array_join(masked, ""), rest)).otherwise(text)
