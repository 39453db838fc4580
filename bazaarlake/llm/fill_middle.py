"""Fill-in-the-middle training examples: a text's middle part moved behind the parts around it.

A text is counted in units: a run of the letters A to Z, or any other single character.
Two of the borders between units, drawn from the document's key, part it into prefix,
middle and suffix. To find them, a rolling hash over sixteen characters cuts the text into
chunks that depend on content alone, so that passages shared by documents give the same
chunks. Each task remembers a chunk's summary (its units, and whether it begins and ends
within letters) under the chunk's own text, which no other chunk can be taken for. The
summaries add up to the text's count, less one for each run of letters that goes on from
one chunk to the next, and only the two chunks that hold the borders are read unit by unit.

Defined results: a NULL or empty text, and one that holds a marker already, stays as it
is ("plain"; NULL as an empty text); a NULL key draws like an empty one; repeated rows
give equal results; an empty table gives no rows. All columns of the input stay, but those
that carry the name of a result are replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULTS = ("n_units", "form", "prefix_chars", "middle_chars", "example")
UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
#: Chunks end where the hash of the last characters has these top bits unset: one in 256 places.
CHUNK_BITS = 8
LEAST_CHUNK, MOST_CHUNK = 64, 4096
KNOWN_CHUNKS = 200_000


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end, as its own characters decide."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    rolled = codes * np.uint32(0x9E3779B1)
    for width in (1, 2, 4, 8):
        wider = rolled.copy()
        wider[width:] += rolled[:-width] << np.uint32(width)
        rolled = wider
    ends, last = [], 0
    for end in [*(np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist(), len(text)]:
        if end - last >= LEAST_CHUNK or end == len(text) > last:
            ends += [*range(last + MOST_CHUNK, end, MOST_CHUNK), end]
            last = end
    return ends


class UnitCounter:
    """Counts the units of texts and finds the borders between them."""

    def __init__(self) -> None:
        self._known: dict[str, tuple[int, bool, bool]] = {}

    def _summary(self, chunk: str) -> tuple[int, bool, bool]:
        found = self._known.get(chunk)
        if found is None:
            if len(self._known) >= KNOWN_CHUNKS:
                self._known.clear()
            ends = [c.isascii() and c.isalpha() for c in (chunk[0], chunk[-1])]
            found = self._known[chunk] = (len(UNIT.findall(chunk)), *ends)
        return found

    def borders(self, text: str, draws: list[int]) -> tuple[int, list[int]]:
        """The units of `text`, and the characters before as many units as each draw leaves over them."""
        chunks, before, total, within, last = [], [], 0, False, 0
        for end in chunk_ends(text):
            units, begins, ends = self._summary(text[last:end])
            joined = within and begins
            chunks.append((last, end, joined))
            before.append(total)
            total, within, last = total + units - joined, ends, end
        places = []
        for unit in (draw % (total + 1) for draw in draws):
            if unit == total:
                places.append(len(text))
                continue
            at = bisect_right(before, unit) - 1
            start, end, joined = chunks[at]
            match = next(islice(UNIT.finditer(text, start, end), unit - before[at] + joined, None))
            places.append(match.start())
        return total, places


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "last")]))
def _borders(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    counter = UnitCounter()
    for texts, *draws in batches:
        found = [counter.borders(text, [*pair]) for text, *pair in zip(texts, *draws, strict=True)]
        yield pd.DataFrame([(n, min(places), max(places)) for n, places in found], columns=["n", "first", "last"])


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Every row with its `example`, the `form` of it, and where it was cut.

    `form` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain".
    `n_units` counts the text's units, `prefix_chars` and `middle_chars` the characters of
    its parts (NULL if plain). Rows are worked on where they are read; nothing is shuffled.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.transform(F.array(*map(F.lit, (1, 9, 17, 25))), lambda at: F.conv(F.substring(F.col("digest"), at, F.lit(8)), 16, 10).cast("long"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.withColumn("draws", draws)
    rows = rows.withColumn("cut", _borders("text", F.col("draws")[0], F.col("draws")[1]))
    whole, first, last = F.col("text"), F.col("cut.first").cast("int"), F.col("cut.last").cast("int")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(whole, F.lit(marker))
    plain = (whole == "") | marked | (F.col("draws")[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, first + 1, last - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, last + 1, F.length(whole)))
    made = rows.withColumn("form", form).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in RESULTS],
        F.col("cut.n").alias("n_units"),
        "form",
        F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.last") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "plain", whole)
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
        .alias("example"),
    )
    return made


def original_text(example: str = "example", form: str = "form") -> Column:
    """The text that an example was made from, read off its markers."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(F.col(form) == "plain", F.col(example)).otherwise(in_order)
