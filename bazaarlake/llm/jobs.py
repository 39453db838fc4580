"""Corpus jobs: each takes a SparkSession and the folder holding the tables as Parquet
and returns its result for every row. The tokenizer folder defaults to the one that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm import bpe, fill_middle, main_text, mixing, near_vectors, ngram_join, packing, pii, quality, secret_scan, token_counts, toxicity
from bazaarlake.llm.scratch import documents, stored
from bazaarlake.plans.workspace import new_work_dir

TOKENIZER = "word_bpe_49k.json"
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _joined(spans: str, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as kind:start:end, parted by commas; `kinds` leaves out all others."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(list(kinds))) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a store that the whole corpus was added to."""
    docs = documents(spark, folder).select("source", "lang", "text")
    rollup = token_counts.TokenRollup(spark, new_work_dir(spark, "token-totals"))
    rollup.commit("corpus", added=token_counts.count_tokens(docs, tokenizer_file(), TOKENIZER))
    return rollup.totals()


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near copies under the same label and the smallest id of its group."""
    return near_vectors.near_duplicate_vectors(documents(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(documents(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from readable prose and the verdict for every document."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    measured = stored(quality.measure_quality(docs).drop("text"), "quality")
    judged = quality.judge_quality(measured, quality.language_references(measured))
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *base, "char_distance", "word_distance")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_file())
    placed = packing.pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts, all spans, and a digest of the basic kinds."""
    found = secret_scan.find_secrets(documents(spark, folder).select("doc_id", "text"))
    basic = ("assign", "access", "hex")
    return found.select(
        "doc_id", *[_count("secrets", k) for k in basic], F.sha2(_joined("secrets", basic), 256).alias("base_sha256"), _joined("secrets").alias("spans")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    coded = bpe.encode_documents(documents(spark, folder).select("doc_id", "text"), tokenizer_file())
    tokens = (F.octet_length("ids") / 4).cast("long")
    return coded.select("doc_id", tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles, its near copies, and the smallest id of its group."""
    return ngram_join.near_duplicates(documents(spark, folder))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of the basic kinds."""
    found = pii.find_personal_data(documents(spark, folder).select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *[_count("pii", k) for k in basic], F.sha2(_joined("pii", basic), 256).alias("base_sha256"), _joined("pii").alias("spans")
    )


def held_out(key: str = "doc_id") -> Column:
    """One third of all documents, by checksum of the id, that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    labels = documents(docs.sparkSession, folder, "labels")
    return toxicity.learn_toxicity(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out third."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and its source's target."""
    return mixing.mix_sources(documents(spark, folder))


def middle_out_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, and digests of the example and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(documents(spark, folder).select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(fill_middle.original_text(), 256).alias("restored_sha256"),
    )
