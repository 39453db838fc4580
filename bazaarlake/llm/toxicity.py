"""Toxicity scores from gradient-boosted trees over a few dense features.

Each text becomes the density of insults, the density and weight of word stems that
mark toxic texts in the labelled sample, how often second-person words stand near
them, and the rates of capitals, exclamation marks, punctuation and disguised letters.
Boosted trees turn these into a score, and an isotonic regression fitted on texts the
trees have not seen turns the score into a probability.

Training uses at most `MAX_LABELLED` labelled documents, chosen by hash. Stems that
describe a training document are taken from the other half of the sample, so a
document never vouches for itself. Scoring is one pass over all texts.

Defined results: a NULL or empty text is scored like any other, from features of 0;
labels that are NULL or have no document are ignored; a sample with only one class
gives every text that class's share as its score. Columns `score` and `_features` of
the input are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.llm.scratch import stored

MAX_LABELLED = 20_000
MAX_STEMS = 2_000
STEM_LETTERS = 5
MIN_STEM_DOCUMENTS = 4
MIN_STEM_WEIGHT = 1.0
TREES, DEPTH, STEP = 12, 3, 0.4

#: Plain insults in English, German, French and Spanish.
INSULTS = frozenset(
    "asshole bastard bitch clown coward creep cretin disgusting dumb fool garbage idiot idiots imbecile loser losers moron morons"
    " pathetic pig scum stupid trash ugly vermin worthless"
    " abschaum arschloch depp dumm dummkopf idioten schwein trottel versager wertlos widerlich"
    " abruti connard crétin débile imbécile minable ordure pourriture salaud stupide"
    " asqueroso basura cabrón escoria estúpido idiota imbécil inútil patético".split()
)
SECOND_PERSON = frozenset("you your yours yourself youre u ur du dich dir dein deine tu toi ton ta vous votre tú te ti usted".split())
WORD = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"[^\W\d_][@$*!013457]+[^\W\d_]+")
PLAIN = str.maketrans("@$!013457", "asioieast")
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?'\"()-"
NEAR = 4


def features(text: str | None, stems: dict[str, float]) -> list[float]:
    """The dense features of one text."""
    if not text:
        return [0.0] * 9
    words = WORD.findall(text.lower())
    n, raw = max(1, len(words)), text.encode()
    weights = [stems.get(w[:STEM_LETTERS]) for w in words]
    marked = [i for i, (w, s) in enumerate(zip(words, weights, strict=True)) if s or w in INSULTS]
    insults = sum(words[i] in INSULTS for i in marked)
    hidden = DISGUISED.findall(text) if raw.translate(None, b"@$*!013457") != raw else ()
    insults += sum(h.lower().translate(PLAIN) in INSULTS for h in hidden)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in marked)
    return [
        100 * insults / n,
        100 * sum(filter(None, weights)) / n,
        log1p(sum(filter(None, weights))),
        log1p(len({words[i] for i in marked})),
        100 * near / n,
        1 - len(raw.translate(None, CAPITALS)) / len(raw),
        raw.count(b"!") / len(raw),
        1 - len(raw.translate(None, SIGNS)) / len(raw),
        100 * len(hidden) / n,
    ]


def _with_features(docs: DataFrame, stems: list[dict[str, float]], text: str, half: str | None = None) -> DataFrame:
    """Adds `_features`; with `half`, that column picks which of the stem lists describes a row."""
    shared = docs.sparkSession.sparkContext.broadcast(stems)

    @F.pandas_udf("array<double>")
    def described(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, picks in batches:
            yield pd.Series([features(t, shared.value[p]) for t, p in zip(texts, picks, strict=True)], dtype=object)

    pick = F.col(half) if half else F.lit(0)
    return docs.withColumn("_features", array_to_vector(described(F.col(text), pick)))


def _stem_weights(sample: DataFrame, sizes: dict[tuple[int, int], int]) -> list[dict[str, float]]:
    """Log odds of the stems that mark toxic documents: from half 0, from half 1 and from all."""
    words = F.regexp_extract_all(F.lower("text"), F.lit("[\\p{L}\\p{N}]+"), F.lit(0))
    stems = sample.select("half", "toxic", F.explode(F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM_LETTERS)))).alias("stem"))
    held = [F.count_if((F.col("half") == h) & (F.col("toxic") == t)).alias(f"n{h}{t}") for h in (0, 1) for t in (0, 1)]
    counts = stems.groupBy("stem").agg(*held).where(F.col("n01") + F.col("n11") >= MIN_STEM_DOCUMENTS)
    ratio = (F.col("n01") + F.col("n11")) / (F.col("n00") + F.col("n10") + 1)
    rows = counts.orderBy(ratio.desc(), (F.col("n01") + F.col("n11")).desc(), "stem").limit(MAX_STEMS).collect()
    found: list[dict[str, float]] = []
    for halves in ((0,), (1,), (0, 1)):
        bad, good = (sum(sizes.get((h, t), 0) for h in halves) + 1 for t in (1, 0))
        weights = {r["stem"]: log((sum(r[f"n{h}1"] for h in halves) + 0.5) / bad) - log((sum(r[f"n{h}0"] for h in halves) + 0.5) / good) for r in rows}
        found.append({s: w for s, w in weights.items() if w >= MIN_STEM_WEIGHT})
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs; without trees every text gets the `base` score."""

    stems: dict[str, float]
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fits the model to labelled documents (`labels`: key and a label of 0 or 1)."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("key"), "toxic").limit(MAX_LABELLED).dropDuplicates(["key"])
    )
    spread = F.pmod(F.xxhash64("key", F.lit("half")), F.lit(6)).cast("int")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "key").withColumn("part", spread).withColumn("half", spread % 2), "labelled")
    sizes = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    bad, total = sum(n for (_, t), n in sizes.items() if t), sum(sizes.values())
    by_half = _stem_weights(sample, sizes)
    base = bad / total if total else 0.0
    if not 0 < bad < total:
        return ToxicityModel({}, base)
    rows = stored(_with_features(sample.withColumn("other", 1 - F.col("half")), by_half, "text", "other").select("toxic", "part", "_features"), "labelled-features")
    rows = rows.coalesce(2).persist()
    unseen = F.col("part") >= 4
    trees = GBTClassifier(labelCol="toxic", featuresCol="_features", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=5).fit(rows.where(~unseen))
    judged = trees.transform(rows.where(unseen)).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(judged.withColumn("toxic", F.col("toxic").cast("double")))
    rows.unpersist()
    return ToxicityModel(by_half[2], base, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every row with `score`, the probability (0 to 1) that its text is toxic."""
    kept = docs.drop("score", "_features")
    if model.trees is None:
        return kept.withColumn("score", F.lit(model.base))
    described = _with_features(kept, [model.stems], text)
    raw = model.trees.copy({model.trees.predictionCol: "_class", model.trees.rawPredictionCol: "_margin", model.trees.probabilityCol: "_odds"}).transform(described)
    raw = raw.withColumn("_raw", vector_to_array("_odds")[1])
    level = model.calibration.copy({model.calibration.featuresCol: "_raw", model.calibration.predictionCol: "_level"}).transform(raw)
    # The trees' own order parts texts within one step of the isotonic curve.
    return level.select(*kept.columns, (0.99 * F.col("_level") + 0.01 * F.col("_raw")).alias("score"))
