"""Near-duplicate documents: an exact join on the Jaccard similarity of their word shingles.

Two documents can only reach the similarity if they share a shingle within a short
prefix of their sets, whatever order the shingles are put in. The join uses several
orders of all shingles and intersects what they let through:

1. Shingles are dealt by hash, and those that only one document holds are dropped
   after counting: they cannot be shared. A document that keeps too few of its
   shingles to reach the similarity with anyone drops out.
2. The rest is ordered by how many documents hold a shingle, rarest first, and equal
   counts by a different hash in each order. Documents that share a prefix shingle are
   chained to each other. Linked documents lie in one chain under every order.
   Shingles that very many documents hold, such as those of a licence, are known from a
   sample of documents beforehand. They need no counting, so no task has to meet all
   their holders: they are dealt by document too. The sample decides only where shingles
   are counted and how common ones are ordered, never which documents are compared.
3. Documents that no order parts are compared in blocks of bounded size, by exact
   counts of common shingles.

Documents with equal sets are merged first and counted, so a group of exact copies
costs no more than one document. No list of pairs is made at any point.

Defined results: texts with fewer words than a shingle have their whole sequence as the
one shingle; a text without words, or NULL, has none and links with nothing. Rows with a
NULL id are left out; rows that share an id stand for one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.llm.blocks import FOUND, crossed_blocks, found_links
from bazaarlake.llm.components import connected_components
from bazaarlake.llm.scratch import stored

WORDS = 5
PERCENT = 75
ORDERS = 2
BUCKET_SHINGLES = 3_000_000
BLOCK_SHINGLES = 1_000_000
#: Load of a document beside its shingles, which keeps blocks of short documents at a few thousand.
DOCUMENT_LOAD = 400
SHINGLE_BITS, SHINGLE_BYTES = 48, 6
#: About how many sets are sampled for common shingles, and how many of them must hold one.
SAMPLED_SETS, COMMON_FROM = 4_000, 40
#: Counts of shingles end below this rank; common ones stand above it.
COMMON_RANK = 1 << 14
#: Factors of the hash that joins words to shingles and reorders shingles (odd 64-bit numbers).
SPREAD, STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * STIR
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; A-Z count as lower case, only ASCII white space parts words."""
    found = text.encode().lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    width = min(words, len(found))
    joined = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        joined = _mixed(joined * SPREAD + hashes[i : i + len(joined)])
    return np.unique(joined)


def _signature(found: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart: the sums of two hashes of their members."""
    return tuple(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (found, _mixed(found * SPREAD)))


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            low, high = zip(*map(_signature, sets), strict=True) if sets else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "low": low, "high": high})

    return docs.mapInPandas(signed, "doc_id long, n_shingles long, low long, high long")


PACKED = "bucket int, ids binary, sizes binary, counts binary, shingles binary"


def _packed(bucket: np.ndarray, ids: np.ndarray, sizes: np.ndarray, place: np.ndarray, found: np.ndarray, width: int) -> pd.DataFrame:
    """One row for each bucket: the documents with shingles there, their set sizes and counts, and the shingles.

    `bucket`, `place` (position of the document) and `found` have an entry per shingle,
    of which the lower `width` bytes are kept.
    """
    rows, order = [], np.lexsort((place, bucket))
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
        who, counts = np.unique(place[part], return_counts=True)
        kept = found[part].view(np.uint8).reshape(-1, 8)[:, :width]
        rows.append((bucket[part[0]], ids[who].tobytes(), sizes[who].tobytes(), counts.astype(np.int32).tobytes(), kept.tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "ids", "sizes", "counts", "shingles"])


def _unpacked(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and set sizes of the rows' documents, and for each shingle its document's position and itself."""
    ids, sizes, counts = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("ids", np.int64), ("sizes", np.int32), ("counts", np.int32)))
    kept = np.frombuffer(b"".join(rows["shingles"]), np.uint8).reshape(-1, width)
    found = np.zeros((len(kept), 8), np.uint8)
    found[:, :width] = kept
    return ids, sizes, np.repeat(np.arange(len(ids), dtype=np.int32), counts), found.view(np.int64).ravel()


def _common_shingles(docs: DataFrame, distinct: DataFrame, words: int) -> pd.DataFrame:
    """`shingle` (sorted) and `held`, its holders in a sample of the distinct sets, for those that many hold.

    A few thousand sets are sampled whatever the size of the table, which bounds the result.
    """
    share = min(1.0, SAMPLED_SETS / max(distinct.count(), 1))
    sampled = docs.join(F.broadcast(distinct.sample(share, seed=1).select("doc_id")), "doc_id", "left_semi")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"shingle": (shingles(text, words) >> np.uint64(64 - SHINGLE_BITS)).astype(np.int64)})

    held = sampled.select("text").mapInPandas(listed, "shingle long").groupBy("shingle").agg(F.count("*").alias("held"))
    return held.where(F.col("held") >= COMMON_FROM).toPandas().astype("int64").sort_values("shingle", ignore_index=True)


def _holders(found: np.ndarray, common: pd.DataFrame) -> np.ndarray:
    """For each shingle the number of its holders in the sample, 0 if it is not common."""
    if common.empty:
        return np.zeros(len(found), np.int64)
    known = common["shingle"].to_numpy()
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return np.where(known[at] == found, common["held"].to_numpy()[at], 0)


def _dealt_shingles(docs: DataFrame, words: int, buckets: int, common: pd.DataFrame) -> DataFrame:
    """All shingles, dealt into buckets by hash, common ones by their document as well.
    Sets that were met before in the same task are skipped.

    In place of a document's id stands the first half of its set's signature, which all
    copies have in common, so it does not matter which of them a task reads first.
    """

    def packed(ids: list[int], sets: list[np.ndarray]) -> pd.DataFrame:
        sizes, found = np.array([len(s) for s in sets], np.int32), np.concatenate(sets) >> np.uint64(64 - SHINGLE_BITS)
        place, signs = np.repeat(np.arange(len(sets), dtype=np.int32), sizes), np.array(ids, np.int64)
        spread = _holders(found.astype(np.int64), common) > 0
        dealt_by = found.copy()
        dealt_by[spread] = _mixed(found[spread] ^ signs.view(np.uint64)[place[spread]])
        return _packed((dealt_by % np.uint64(buckets)).astype(np.int32), signs, sizes, place, found, SHINGLE_BYTES)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[tuple[int, int]] = set()
        ids, sets, held = [], [], 0
        for batch in batches:
            for text in batch["text"]:
                found = shingles(text, words)
                if not len(found) or (sign := _signature(found)) in met:
                    continue
                met.add(sign)
                ids.append(sign[0])
                sets.append(found)
                held += len(found)
                if held >= BLOCK_SHINGLES:
                    yield packed(ids, sets)
                    ids, sets, held = [], [], 0
        if sets:
            yield packed(ids, sets)

    return docs.select("text").mapInPandas(dealt, PACKED)


def _shared(rows: pd.DataFrame, buckets: int, common: pd.DataFrame) -> pd.DataFrame:
    """The bucket's shingles that several distinct sets hold, with their rank on top, dealt anew by set.

    The rank is the number of those sets; common shingles stand above all others.
    """
    ids, sizes, place, found = _unpacked(rows, SHINGLE_BYTES)
    once = np.zeros(len(ids), bool)
    once[np.unique(ids, return_index=True)[1]] = True
    place, found = place[once[place]], found[once[place]]
    order = np.argsort(found, kind="stable")
    found, place = found[order], place[order]
    starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    held = np.diff(np.r_[starts, len(found)])
    held = np.repeat(held, held)
    known = _holders(found, common)
    rank = np.where(known > 0, COMMON_RANK + np.minimum(known, COMMON_RANK - 1), np.minimum(held, COMMON_RANK - 1))
    ranked, place = (found | rank << SHINGLE_BITS)[rank > 1], place[rank > 1]
    bucket = (_mixed(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    return _packed(bucket[place], ids, sizes, place, ranked, 8)


def _promising(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets that share enough of their shingles, with those shingles."""
    ids, sizes, place, found = _unpacked(rows, 8)
    order = np.argsort(ids[place], kind="stable")
    found, place = found[order], place[order]
    cuts = np.flatnonzero(np.r_[True, np.diff(ids[place]) != 0]) if len(place) else np.empty(0, int)
    own, size = np.split(found, cuts[1:]), sizes[place[cuts]]
    rows = [(int(i), int(n), len(s), s.tobytes()) for i, n, s in zip(ids[place[cuts]], size, own) if 100 * len(s) >= percent * n]
    return pd.DataFrame(rows, columns=["low", "size", "shared", "shingles"])


def _prefixes(candidates: DataFrame, percent: int) -> DataFrame:
    """Under each order, the shingles of which a linked document must share one.

    Unshared shingles come first in every order and use up most of the prefix.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, size, shared in zip(batch["doc_id"], batch["size"], batch["shingles"], strict=True):
                own = np.frombuffer(shared, np.int64)
                length = len(own) - -(-percent * size // 100) + 1
                for order in range(ORDERS):
                    ranks = _mixed(own.astype(np.uint64) + np.uint64(order))
                    first = own[np.lexsort((ranks, own >> SHINGLE_BITS))[:length]]
                    yield pd.DataFrame({"order": order, "shingle": first, "doc_id": doc})

    return candidates.select("doc_id", "size", "shingles").mapInPandas(cut, "order int, shingle long, doc_id long")


def _compare(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Exact similarities of each resident and all visitors, from the visitors' lists by shingle."""
    here, there = block[block["side"] == 0], block[block["side"] == 1]
    close = np.zeros((len(here), len(there)), dtype=bool)
    if close.size:
        sets = [np.frombuffer(s, np.int64) for s in there["shingles"]]
        held, who = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(held, kind="stable")
        held, who, sizes = held[order], who[order], there["size"].to_numpy().astype(np.int64)
        for i, (size, shared) in enumerate(zip(here["size"], here["shingles"], strict=True)):
            own = np.frombuffer(shared, np.int64)
            low, high = np.searchsorted(held, own, "left"), np.searchsorted(held, own, "right")
            met = np.arange((high - low).sum()) + np.repeat(low - np.r_[0, np.cumsum(high - low)[:-1]], high - low)
            common = np.bincount(who[met], minlength=len(sets))
            close[i] = (common > 0) & (100 * common >= percent * (size + sizes - common))
    return found_links(close, here["doc_id"].to_numpy(), there["doc_id"].to_numpy(), there["copies"].to_numpy())


def _candidates(docs: DataFrame, distinct: DataFrame, words: int, percent: int) -> DataFrame:
    """Documents that share enough shingles with others, once for each distinct set."""
    total = distinct.agg(F.sum("size")).first()[0] or 0
    buckets = max(total // BUCKET_SHINGLES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    common = _common_shingles(docs, distinct, words)
    dealt = _dealt_shingles(docs, words, buckets, common)
    shared = dealt.groupBy("bucket").applyInPandas(lambda rows: _shared(rows, buckets, common), PACKED)
    whole = shared.groupBy("bucket").applyInPandas(lambda rows: _promising(rows, percent), "low long, size int, shared int, shingles binary")
    return whole.join(distinct.select("low", "doc_id", "copies"), "low").drop("low")


def _cells(candidates: DataFrame, percent: int) -> DataFrame:
    """A cell for each document, equal for all that no order parts; small groups share cells."""
    prefixes = stored(_prefixes(candidates, percent), "prefixes")
    first = prefixes.groupBy("order", "shingle").agg(F.min("doc_id").alias("first"), F.count("*").alias("held")).where("held > 1")
    chained = prefixes.join(first, ["order", "shingle"]).select(F.struct("order", "doc_id").alias("a"), F.struct("order", F.col("first").alias("doc_id")).alias("b"))
    chains = connected_components(chained).groupBy(F.col("node.doc_id").alias("doc_id")).agg(
        F.count("*").alias("orders"), F.xxhash64(F.sort_array(F.collect_list("component"))).alias("group")
    )
    return chains.where(F.col("orders") == ORDERS).select("doc_id", "group")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest id reachable by links) and n_links."""
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signatures = stored(_signatures(docs, words), "signatures")
    same = signatures.where("n_shingles > 0").groupBy("low", "high").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.count("*").alias("copies")
    )
    distinct = stored(same, "distinct-sets")
    candidates = stored(_candidates(docs, distinct, words, percent), "candidates")
    load = F.col("shared") + DOCUMENT_LOAD
    grouped = candidates.join(_cells(candidates, percent), "doc_id").withColumn("load", load)
    cells = (candidates.agg(F.sum(load)).first()[0] or 0) // BLOCK_SHINGLES + 1
    heavy = grouped.groupBy("group").agg((F.sum("load") * 4 > BLOCK_SHINGLES).alias("heavy"), F.count("*").alias("members")).where("members > 1")
    placed = grouped.join(heavy, "group").withColumn("cell", F.when(F.col("heavy"), F.col("group")).otherwise(F.pmod("group", F.lit(int(cells)))))
    blocks = crossed_blocks(placed.select("cell", "doc_id", "size", "copies", "shingles", "load"), ["cell"], "doc_id", F.col("load"), BLOCK_SHINGLES)
    found = stored(blocks.groupBy("cell", "i", "j").applyInPandas(lambda b: _compare(b, percent), FOUND), "links")

    near = found.groupBy(F.col("a").alias("doc_id")).agg(F.sum("neighbours").alias("neighbours"))
    component = connected_components(found.select("a", "b")).withColumnRenamed("node", "doc_id")
    classes = distinct.join(near, "doc_id", "left").join(component, "doc_id", "left").select(
        "low", "high", F.coalesce("component", "doc_id").alias("component_id"), (F.coalesce("neighbours", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signatures.join(classes, ["low", "high"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents but for near copies: of each group the one with the smallest id stays.

    Of rows that repeat both id and text one stays. An id with several texts keeps them
    all, unless each is a copy of another document's. Rows with a NULL id are only
    compared with each other, and only for equal texts.
    """
    near = near_duplicates(docs, key=key, text=text).groupBy(F.col("doc_id").alias(key))
    copies = near.agg(F.max(F.col("doc_id") == F.col("component_id")).alias("own")).where("not own").select(key)
    return docs.join(copies.hint("shuffle_hash"), key, "left_anti").dropDuplicates([key, text])
