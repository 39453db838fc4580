"""Document quality by distribution divergence.

Readable prose of one language spreads its characters over letters, capitals, digits
and signs, and its words over the common ones, in much the same way from text to text.
Each document's two histograms are compared with references by Jensen-Shannon
distance, and the closest language counts. The references are means over all documents
of each language that are long enough, so they follow the corpus.

Documents under `MIN_WORDS` words, or whose three-word windows mostly repeat, fail
before any comparison. Word histograms count from `MIN_WORDS_TO_COMPARE` words on,
since those of a few words are mostly chance.

Texts are read once: `measure_quality` turns each into counts, which the references and
the verdicts are made from. Only DataFrame functions run here. Defined results: a NULL, empty or blank text has no
words and fails; without any reference (an empty corpus, or none of the known
languages in it) only the base rules decide. Repeated rows are judged alike, and all
columns of the input stay, but those that carry the name of a result are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Largest Jensen-Shannon distances (0 to 1) from the nearest language.
MAX_CHAR_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25
#: The word histogram of a shorter text says too little to reject it.
MIN_WORDS_TO_COMPARE = 80

#: The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on with as are".split(),
    "de": "der die und in den von zu das mit sich des auf für ist nicht".split(),
    "fr": "de la le et les des en un du une que est pour dans qui".split(),
    "es": "de la que el en y a los del se las por un para con".split(),
}
#: Character classes counted one by one; all other characters are the last class.
CHAR_CLASSES = ("[A-Z\\u00C0-\\u00DE]", "[0-9]", "[.,;:'\"?()-]", "[!#*$%&|<>=_~^+/\\\\@{}\\[\\]]")
#: Small letters and white space: most of a text, and none of the classes above.
PLAIN = "[a-z\\u00DF-\\u00FF\\x20\\x09-\\x0D]++"
SPACE = "[\\x20\\x09-\\x0D]+"
BLANKS = " \t\n\x0b\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_counts", "word_counts")
RESULTS = ("base_failed", "char_distance", "word_distance", "kept")


@dataclass(frozen=True)
class References:
    """By language: shares of the character classes, and of each common word and all others."""

    chars: dict[str, list[float]]
    words: dict[str, list[float]]


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(BLANKS))
    return docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)))


def _with_histograms(docs: DataFrame, text: str) -> DataFrame:
    """Adds counts of characters by class, and of each language's common words in turn."""
    listed = [w for words in COMMON_WORDS.values() for w in words]
    common = F.filter("_words", lambda w: w.isin([*listed, *map(str.capitalize, listed)]))

    def count_of(word: str) -> Column:
        marked = f"|{word}|"
        return ((F.length("_common") - F.length(F.replace("_common", F.lit(marked), F.lit("")))) / len(marked)).cast("int")

    return (
        docs.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("_marks", F.regexp_replace(F.coalesce(F.col(text), F.lit("")), PLAIN, ""))
        .withColumn("_common", F.concat(F.lit("|"), F.lower(F.array_join(common, "||")), F.lit("|")))
        .withColumn("char_counts", F.array(*[F.regexp_count("_marks", F.lit(c)) for c in CHAR_CLASSES]))
        .withColumn("word_counts", F.array(*map(count_of, listed)))
    )


def _with_rest(counts: Column, total: Column) -> Column:
    """Shares of `total`, and what remains of it as the last share."""
    shares = F.transform(counts, lambda c: c / total)
    return F.concat(shares, F.array(1 - F.aggregate(counts, F.lit(0), lambda a, b: a + b) / total))


def _char_shares() -> Column:
    return _with_rest(F.col("char_counts"), F.col("word_chars"))


def _word_shares(language: str) -> Column:
    before = sum(len(COMMON_WORDS[k]) for k in list(COMMON_WORDS)[: list(COMMON_WORDS).index(language)])
    return _with_rest(F.slice("word_counts", before + 1, len(COMMON_WORDS[language])), F.col("n_words"))


def language_references(measured: DataFrame, lang: str = "lang") -> References:
    """Mean shares over all measured documents of each known language with enough words.

    One partial sum per task; the result has one row per known language.
    """
    known = measured.where(F.col(lang).isin(list(COMMON_WORDS)) & (F.col("n_words") >= MIN_WORDS))
    own_words = F.coalesce(*[F.when(F.col(lang) == k, _word_shares(k)) for k in COMMON_WORDS])
    shares = known.select(F.col(lang).alias("lang"), _char_shares().alias("chars"), own_words.alias("words"))
    sizes = {"chars": len(CHAR_CLASSES) + 1, "words": 1 + len(next(iter(COMMON_WORDS.values())))}
    means = [F.avg(F.col(c)[i]).alias(f"{c}{i}") for c, n in sizes.items() for i in range(n)]
    rows = shares.groupBy("lang").agg(*means).collect()
    return References(*({r["lang"]: [r[f"{c}{i}"] for i in range(n)] for r in rows} for c, n in sizes.items()))


def _distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance with logarithms to base 2: 0 for equal shares, 1 for disjoint ones."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def _nearest(distances: list[Column]) -> Column:
    return F.least(*distances) if len(distances) > 1 else distances[0] if distances else F.lit(0.0)


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Adds `n_repeat_words`, the words inside three-word windows that occur twice or more.

    The windows' hashes are sorted together with their positions, so equal windows
    become neighbours; what they cover is then summed over the sorted positions.
    """
    first = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    window = F.transform(
        first, lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i"))
    )
    again = F.filter(
        "_windows",
        lambda w, k: (w["h"] == F.get("_windows", k + 1)["h"]) | (w["h"] == F.get("_windows", k - 1)["h"]),
    )
    covered = F.transform("_again", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("_again", k + 1) - p, F.lit(3))))
    return (
        docs.withColumn("_windows", F.sort_array(window))
        .withColumn("_again", F.sort_array(F.transform(again, lambda w: w["i"])))
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b))
    )


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with the `COUNTS` of its text, in one pass without a shuffle."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    kept = docs.drop(*COUNTS, *RESULTS)
    measured = (
        _with_repeats(_with_histograms(_with_words(kept, text), text).withColumn("_lines", lines))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("n_symbols", F.regexp_count("_marks", F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    return measured.select(*kept.columns, *COUNTS)


def judge_quality(measured: DataFrame, references: References) -> DataFrame:
    """Every measured row with `base_failed`, its distances from the nearest language, and `kept`."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    chars = [_distance(_char_shares(), r) for r in references.chars.values()]
    words = [_distance(_word_shares(k), r) for k, r in references.words.items()]
    near_words = (F.col("n_words") < MIN_WORDS_TO_COMPARE) | (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("char_distance", F.when(~F.col("base_failed"), _nearest(chars)))
        .withColumn("word_distance", F.when(~F.col("base_failed"), _nearest(words)))
        .withColumn("kept", F.coalesce(~F.col("base_failed") & (F.col("char_distance") <= MAX_CHAR_DISTANCE) & near_words, F.lit(False)))
    )
