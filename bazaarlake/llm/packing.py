"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. The pieces are
dealt at random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: the longest piece goes into the first sequence with room for it.
A tournament tree over the free room of the sequences finds that sequence in a
logarithm of their number. With thousands of pieces a group, only its last sequence
or two keep room to spare.

Defined results: a NULL or empty text is one piece that holds only the end token;
repeated rows are packed each on their own; an empty table gives no pieces. Columns of
the input other than the key are not carried along.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from bazaarlake.llm.bpe import encoder
from bazaarlake.llm.scratch import stored

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192
ID_BYTES = 4


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_token: int = 1, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's ids and an end token, cut into pieces of at most `capacity` tokens.

    `ids` holds little-endian unsigned 32-bit integers; `start` counts the document's
    ids before the piece.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = end_token.to_bytes(ID_BYTES, "little"), capacity * ID_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(spec.value)
        for batch in batches:
            rows = []
            for doc, whole in zip(batch["key"], batch["text"], strict=True):
                ids = own.encode(whole) + end
                total = len(ids) // ID_BYTES
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    rows.append((doc, at // ID_BYTES, len(piece) // ID_BYTES, total, piece))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return chosen.mapInPandas(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


class Room:
    """Free room of a row of equal bins, as a tournament tree: each node holds the most of its two below."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Uses `size` of the first bin that has as much left; returns its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        most[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each length, bins numbered from 0 without gaps."""
    room, places = Room(len(lengths), capacity), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        places[i] = room.take(lengths[i])
    return places


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES, seed: int = 11) -> DataFrame:
    """Every piece with its `sequence_id` and its `offset` there; all columns of `pieces` stay."""
    kept = stored(pieces, "pieces")
    groups = kept.count() // group_pieces + 1
    schema = StructType([*kept.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="_group")
        group["sequence_id"] = first_fit_decreasing(group["length"].tolist(), capacity)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        group["sequence_id"] += int(key[0]) << 32
        return group

    dealt = kept.withColumn("_group", F.floor(F.rand(seed) * groups).cast(IntegerType()))
    return dealt.groupBy("_group").applyInPandas(pack, schema)
