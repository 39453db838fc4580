"""Comparing every pair within a cell, in blocks of bounded size.

A cell may hold most of the data. Its rows are therefore dealt into blocks, and each
task gets one block of residents and one block of visitors. Every resident meets every
row of its cell in exactly one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crossed_blocks(rows: DataFrame, cell: list[str], key: str, load: Column, most: int, home: Column | None = None) -> DataFrame:
    """The rows once for each task they take part in: task (`cell`, i, j), and `side` 0 for residents, 1 for visitors.

    A block holds rows with a summed `load` of about `most`. Only rows with `home`
    become residents (all by default).
    """
    marked = rows.withColumn("_home", F.lit(True) if home is None else home)
    blocks = marked.groupBy(*cell).agg(
        F.ceil(F.sum(F.when(F.col("_home"), load)) / most).cast("int").alias("_homes"), F.ceil(F.sum(load) / most).cast("int").alias("_all")
    )
    sized = marked.join(blocks, cell).where("_homes > 0").withColumn("_spread", F.pmod(F.xxhash64(key), F.lit(1 << 30)).cast("int"))
    residents = sized.where("_home").select(
        *rows.columns, F.lit(0).alias("side"), (F.col("_spread") % F.col("_homes")).alias("i"), F.explode(F.sequence(F.lit(0), F.col("_all") - 1)).alias("j")
    )
    visitors = sized.select(
        *rows.columns, F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.col("_homes") - 1)).alias("i"), (F.col("_spread") % F.col("_all")).alias("j")
    )
    return residents.unionByName(visitors)


FOUND = "a long, b long, neighbours long"


def found_links(close: np.ndarray, ids: np.ndarray, others: np.ndarray, copies: np.ndarray) -> pd.DataFrame:
    """What a task reports of its links, `close` (resident, visitor), without listing them.

    A row (id, id, n) for each resident with n neighbours, copies counted, and a row
    (member, smallest member, 0) for each other member of a connected group.
    """
    close &= ids[:, None] != others[None, :]
    counts = close @ copies
    rows = [(i, i, n) for i, n in zip(ids.tolist(), counts.tolist(), strict=True) if n]
    todo = counts > 0
    while todo.any():
        members, reached = np.zeros(len(ids), bool), np.zeros(len(others), bool)
        fresh = members.copy()
        fresh[todo.argmax()] = True
        while fresh.any():
            members |= fresh
            new = close[fresh].any(axis=0) & ~reached
            reached |= new
            fresh = close[:, new].any(axis=1) & ~members
        todo &= ~members
        group = np.union1d(ids[members], others[reached]).tolist()
        rows += [(x, group[0], 0) for x in group[1:]]
    return pd.DataFrame(rows, columns=["a", "b", "neighbours"], dtype="int64")
