"""Secrets in texts, found through an inverted index of trigrams.

A regular expression can only match a text that holds certain trigrams. For each rule
the literals that every match must contain are read from the expression and turned
into a Boolean query: any of several spellings, each with all of its trigrams. The
index lists, for each trigram that some rule needs, the documents that hold it;
intersecting those postings leaves the documents worth scanning with that rule. A rule
without such literals scans every document.

Only DataFrame functions run here. Spans count code points, ends exclusive; those of
one kind do not overlap. Defined results: a NULL or empty text has no spans; rows with
a NULL or repeated key are searched like all others; a column `secrets` is replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose `value` group is shorter than `least` are dropped."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
#: Most spellings that one stretch of an expression is spelled out into.
MAX_SPELLINGS = 16


def _spellings(parsed) -> tuple[list[set[str]], bool]:
    """Stretches of literal text that every match contains, each as its possible spellings.

    The flag tells whether the stretches are the whole of what the expression matches,
    which then is a single stretch.
    """
    stretches, current, whole = [], {""}, True
    for op, arg in parsed:
        name, options = str(op), None
        if name == "LITERAL":
            options = {chr(arg)}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            options = {chr(c) for _, c in arg}
        elif name == "SUBPATTERN":
            inner, exact = _spellings(arg[-1])
            options = inner[0] if exact else None
        elif name == "BRANCH":
            parts = [_spellings(b) for b in arg[1]]
            options = set().union(*(p[0][0] for p in parts)) if all(exact for _, exact in parts) else None
        elif name == "MAX_REPEAT" and arg[1] == 1:
            inner, exact = _spellings(arg[2])
            options = inner[0] | {""} if exact and arg[0] == 0 else inner[0] if exact else None
        if options is not None and len(current) * len(options) <= MAX_SPELLINGS:
            current = {a + b for a in current for b in options}
            continue
        whole = False
        stretches.append(current)
        current = options if options is not None and len(options) <= MAX_SPELLINGS else {""}
    return [*stretches, current], whole


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams, in lower case: a match needs all trigrams of at least one. Empty if nothing is certain."""
    stretches, _ = _spellings(re._parser.parse(pattern))
    longest = max(stretches, key=lambda s: min(map(len, s)))
    if min(map(len, longest)) < 3:
        return []
    found = {tuple(sorted({s[i : i + 3] for i in range(len(s) - 2)})) for s in (x.lower() for x in longest)}
    return [list(t) for t in sorted(found)]


def trigram_postings(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index: a row (trigram, key) for each of the trigrams that a document holds."""
    lowered = docs.select(F.col(key).alias("key"), F.lower(F.col(text)).alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The kinds worth searching for in each document, by intersecting postings: (key, kinds)."""
    needs = [(r.kind, n, t, len(q)) for r in rules for n, q in enumerate(trigram_query(r.pattern)) for t in q]
    terms = docs.sparkSession.createDataFrame(needs, "kind string, spelling int, trigram string, needed int")
    postings = trigram_postings(docs, sorted({t for _, _, t, _ in needs}), key, text)
    met = postings.join(F.broadcast(terms), "trigram").groupBy("key", "kind", "spelling", "needed").agg(F.collect_set("trigram").alias("held"))
    return met.where(F.size("held") == F.col("needed")).groupBy("key").agg(F.collect_set("kind").alias("kinds"))


NO_SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"


def _spans(rule: Rule, rank: int, text: Column) -> Column:
    """Spans of one rule, from the lengths of its matches and of the text between them."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value))
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches))
    sizes = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")))

    def placed(found: Column, size: Column) -> Column:
        start = F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0)) + size["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (start + size["match"]).alias("end"))
        return F.concat(found, F.array(span))

    spans = F.aggregate(sizes, F.array().cast(NO_SPANS), placed)
    return F.filter(spans, lambda _, i: F.length(F.get(values, i)) >= rule.least)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with `secrets`: its spans (start, rank, kind, end) by start, then by the rules' order.

    The candidates are joined to the documents by key; they are the smaller side by far
    and are hashed, so the texts need no sorting.
    """
    kept = docs.drop("secrets")
    found = candidates(docs, rules, key, text).select(F.col("key").alias("_key"), F.col("kinds").alias("_kinds"))
    joined = kept.join(found.hint("shuffle_hash"), kept[key].eqNullSafe(found["_key"]), "left")
    parts = []
    for rank, rule in enumerate(rules):
        wanted = F.col(text).rlike(rule.pattern)
        if trigram_query(rule.pattern):
            wanted = F.array_contains("_kinds", rule.kind) & wanted
        parts.append(F.when(wanted, _spans(rule, rank, F.col(text))).otherwise(F.array().cast(NO_SPANS)))
    return joined.select(*kept.columns, F.sort_array(F.concat(*parts)).alias("secrets"))
