"""Spelling variants: words one letter apart from a far more frequent word.

The words stand in a trie whose edges are a table (parent, label, child); chains of
nodes without a branch are one edge. Every word walks the trie as a state (word, position,
node, edits), and all states advance together, one join with the edges for each level. An
edge may differ from the word by one inserted, deleted or replaced letter once; a state
that reaches a word's end with one edit has found a neighbour.

One edit leaves the first or the second half of a word as it is. So each word also walks
backwards through a trie of reversed words, and edits are only looked for beyond the half
way. The walk begins at the deepest node before it: no state ever stands at the crowded
top of the trie, where most edges would have to be tried. A node has at most one edge for
each letter of the alphabet.

Defined results: NULL and empty texts have no words; repeated rows count each on their
own; without words there are no rows. Columns of the input other than the text are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.llm.scratch import stored

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times as frequent as its variant a form must be.
TIMES_AS_FREQUENT = 5
LETTERS = "a-zÀ-ÿ"
#: Words that a task counts before it passes them on.
HELD_WORDS = 300_000


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """`word` and `n` for every run of letters (A to Z in lower case) that is long and frequent enough.

    Each task adds up its own documents before anything is shuffled.
    """
    run = re.compile(f"[{LETTERS}]{{{max(1, least_length)},}}")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for whole in batch["text"]:
                held.update(run.findall(whole.encode().lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"]).astype({"n": "int64"})

    texts = docs.select(F.col(text).alias("text")).where(F.col("text") != "")
    words = texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def _node(depth: str) -> F.Column:
    return F.xxhash64("backwards", F.substring(F.col("text"), F.lit(1), F.col(depth)))


def _paths(words: DataFrame) -> DataFrame:
    """Every word and every reversed word (`backwards`, `text`) with the depths of its trie nodes.

    A prefix is a node where two words part, where a word ends, and at the root.
    """
    texts = words.select(F.lit(False).alias("backwards"), F.col("word").alias("text"))
    texts = texts.unionByName(words.select(F.lit(True).alias("backwards"), F.reverse("word").alias("text")))
    prefixes = texts.select("*", F.explode(F.sequence(F.lit(0), F.length("text"))).alias("depth"))
    prefixes = prefixes.withColumn("node", _node("depth"))
    following = F.substring(F.col("text"), F.col("depth") + 1, F.lit(1))
    nodes = prefixes.groupBy("node").agg(F.min("depth").alias("least"), F.min(following).alias("one"), F.max(following).alias("other"))
    nodes = nodes.where("least = 0 or one = '' or one <> other").select("node")
    return prefixes.join(nodes, "node", "left_semi").groupBy("backwards", "text").agg(F.sort_array(F.collect_set("depth")).alias("depths"))


def _edges(paths: DataFrame) -> DataFrame:
    """`parent`, `label` with its first `letter`, `child`, `is_word` (whether a word ends at the child) and the
    letters that `follow` the child."""
    steps = F.transform(
        F.slice("depths", F.lit(2), F.size("depths") - 1), lambda end, i: F.struct(F.get("depths", i).alias("top"), end.alias("end"))
    )
    pairs = paths.select("backwards", "text", F.inline(steps))
    label = F.substring(F.col("text"), F.col("top") + 1, F.col("end") - F.col("top"))
    edges = (
        pairs.select(_node("top").alias("parent"), label.alias("label"), _node("end").alias("child"), (F.col("end") == F.length("text")).alias("is_word"))
        .groupBy("parent", "label", "child")
        .agg(F.max("is_word").alias("is_word"), F.substring("label", 1, 1).alias("letter"))
    )
    onward = edges.groupBy(F.col("parent").alias("child")).agg(F.array_join(F.collect_set("letter"), "").alias("follow"))
    return edges.join(onward, "child", "left").fillna({"follow": ""})


def _advanced(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one level further down: along the edge that reads as the word does, or any other at the cost of the one edit.

    States that have their edit left meet all edges of their node; for the others the next
    letter picks the one edge to go along. An edit inserts a letter or replaces one by a
    later letter: the other word of the pair finds the rest. States that can neither end
    nor go on are dropped at once.
    """
    text, label, at = F.col("text"), F.col("label"), F.col("position")
    long, fixed = F.length(label), F.greatest(F.lit(0), F.col("half") - at)

    def ahead(size: F.Column) -> F.Column:
        return F.substring(text, at + 1, size)

    def alive(end: F.Column) -> F.Column:
        onward = F.contains("follow", F.substring(text, end + 1, F.lit(1)))
        return F.when(end < F.length(text), onward).otherwise((end == F.length(text)) & F.col("is_word"))

    here = F.col("node") == F.col("parent")
    kept = (long >= fixed) & (F.substring(label, F.lit(1), fixed) == ahead(fixed))
    same = (ahead(long) == label) & (F.col("follow") != "")
    inserted = alive(at + long - 1) & kept & (F.levenshtein(ahead(long - 1), label, 1) == 1)
    replaced = alive(at + long) & (ahead(long) < label) & kept & (F.levenshtein(ahead(long), label, 1) == 1)
    ways = [F.when(way, F.struct((at + size).alias("end"), F.lit(edits).alias("spent"))) for way, size, edits in ((same, long, 0), (inserted, long - 1, 1), (replaced, long, 1))]
    unspent = states.where("edits = 0").join(edges, here & (same | inserted | replaced)).withColumn("way", F.explode(F.array(*ways))).where("way is not null")
    next_edge = here & (ahead(F.lit(1)) == F.col("letter"))
    spent = states.where("edits = 1").join(edges, next_edge).where((ahead(long) == label) & alive(at + long))
    spent = spent.withColumn("way", F.struct((at + long).alias("end"), F.lit(1).alias("spent")))
    return unspent.unionByName(spent).select(
        "backwards", "text", "half", F.col("child").alias("node"), F.concat("passed", "label").alias("passed"),
        F.col("way.end").alias("position"), F.col("way.spent").alias("edits"), "is_word",
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (`word`, `near`) of words that differ by one inserted, deleted or replaced letter, both ways round."""
    paths = stored(_paths(words), "paths")
    edges = stored(_edges(paths), "edges")
    size = F.length("text")
    half = F.greatest(F.lit(0), F.least(F.floor(size / 2).cast("int"), size - 2))
    start = F.array_max(F.filter("depths", lambda d: d <= F.col("half")))
    states = paths.withColumn("half", half).withColumn("position", start)
    states = states.select(
        "backwards", "text", "half", _node("position").alias("node"), F.substring(F.col("text"), F.lit(1), F.col("position")).alias("passed"), "position", F.lit(0).alias("edits")
    )
    found = words.select("word", F.col("word").alias("near")).limit(0)
    while not states.isEmpty():
        reached = stored(_advanced(states, edges), "states")
        ended = reached.where((F.col("edits") == 1) & (F.col("position") == F.length("text")) & F.col("is_word"))
        both = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "passed")]
        found = found.unionByName(ended.select(both[0].alias("word"), both[1].alias("near")))
        states = reached.where((F.col("edits") == 0) | (F.col("position") < F.length("text"))).drop("is_word")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last form that following the forms of `forms` (word, form) leads to.

    Each round doubles the steps taken; forms grow more frequent, so there are no circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(onward, "root", "left"), "roots")
        if longer.where("further is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, times_as_frequent: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Every word of `words` (word, n) with its `form`, `root`, `n`, `n_near` and `form_n`.

    The form is the most frequent near word (the first in code-point order among equals)
    if it is `times_as_frequent` as the word itself. The root is the last form in a row.
    """
    counted = stored(words.select("word", "n"), "words")
    others = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(counted).join(others, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    is_form = -F.col("best.order") >= times_as_frequent * F.col("n")
    formed = counted.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n"),
    )
    formed = stored(formed, "forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
