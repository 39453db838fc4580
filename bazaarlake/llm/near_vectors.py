"""Near-duplicate embeddings by an exact metric range join.

Cosine similarity of at least c between unit vectors means a distance of at most
r = sqrt(2 - 2c). Vectors are only compared under the same label. For each label some
vectors serve as pivots, and every vector lives in the cell of its nearest pivot. By
the triangle inequality a vector at distance d from its own pivot and e from another
can have a neighbour in that other cell only if e - d <= 2r, so it is copied there and
nowhere else. Each cell is then joined on its own, and finds every neighbour of the
vectors that live in it.

Cells are cut into blocks of bounded size, and a task compares one block of residents
with one block of visitors, so a cell that holds most of the data is many tasks. Equal
vectors are merged first and counted. No pair of vectors is ever written out: a task
returns each resident's number of neighbours and links to one member per connected
group within the task.

Defined results: vectors that are NULL, empty, zero or hold a NULL or non-finite
component, and vectors without a label, link with nothing and stand alone; vectors of
different length never link. Rows with a NULL id are dropped; repeated ids count once.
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

CELL_ROWS = 4000
MAX_PIVOTS = 512
#: Room for rounding in the bound that decides where a vector is copied to.
SLACK = 1e-6


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pivots(vectors: DataFrame, cell_rows: int, max_pivots: int) -> dict[tuple[int, int], np.ndarray]:
    """Unit pivots of each (label, length): about one for `cell_rows` vectors, at most `max_pivots` in all."""
    total = vectors.count()
    wanted = min(max_pivots, total // cell_rows + 1)
    chosen = vectors.orderBy(F.xxhash64("vec_id", F.lit("pivot"))).limit(wanted).collect()
    found: dict[tuple[int, int], list] = {}
    for row in chosen:
        found.setdefault((row["label"], len(row["embedding"])), []).append(row["embedding"])
    return {key: _unit(pd.Series(rows)) for key, rows in found.items()}


def _places(vectors: DataFrame, radius: float, cell_rows: int, max_pivots: int) -> DataFrame:
    """A row for each cell that a vector belongs to; `home` marks the one it lives in."""
    pivots = vectors.sparkSession.sparkContext.broadcast(_pivots(vectors, cell_rows, max_pivots))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["embedding"].map(len)
            for (label, size), rows in batch.groupby([batch["label"], sizes]):
                own = pivots.value.get((label, size))
                if own is None:
                    cells, who, home = np.zeros(len(rows), int), np.arange(len(rows)), np.ones(len(rows), bool)
                else:
                    away = np.sqrt(np.maximum(0, 2 - 2 * _unit(rows["embedding"]) @ own.T))
                    nearest = away.argmin(axis=1)
                    who, cells = np.nonzero(away - away.min(axis=1, keepdims=True) <= 2 * radius + SLACK)
                    home = nearest[who] == cells
                yield pd.DataFrame({"label": label, "size": size, "cell": cells, "home": home}).assign(
                    **{c: rows[c].to_numpy()[who] for c in ("vec_id", "copies", "embedding")}
                )

    schema = "label int, size int, cell int, home boolean, vec_id long, copies long, embedding array<double>"
    return vectors.select("label", "vec_id", "copies", "embedding").mapInPandas(place, schema)


def _compare(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    here, there = block[block["side"] == 0], block[block["side"] == 1]
    close = np.zeros((len(here), len(there)), dtype=bool)
    if close.size:
        left, right = _unit(here["embedding"]), _unit(there["embedding"]).T
        for at in range(0, len(here), 256):
            close[at : at + 256] = left[at : at + 256] @ right >= similarity
    return found_links(close, here["vec_id"].to_numpy(), there["vec_id"].to_numpy(), there["copies"].to_numpy())


def near_duplicate_vectors(
    embeddings: DataFrame, similarity: float = 0.93, cell_rows: int = CELL_ROWS, max_pivots: int = MAX_PIVOTS
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (first of its component)."""
    ids = embeddings.where("vec_id is not null").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.expr(
        "label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = stored(ids.dropDuplicates(["vec_id"]).withColumn("sound", F.coalesce(sound, F.lit(False))), "vectors")
    same = rows.where("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stored(same, "distinct-vectors")
    placed = stored(_places(distinct, (2 - 2 * similarity) ** 0.5, cell_rows, max_pivots), "cells")

    cell = ["label", "size", "cell"]
    found = stored(
        crossed_blocks(placed, cell, "vec_id", F.lit(1), cell_rows, F.col("home"))
        .groupBy(*cell, "i", "j")
        .applyInPandas(lambda block: _compare(block, similarity), FOUND),
        "vector-links",
    )

    component = connected_components(found.where("a <> b").select("a", "b"))
    near = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("neighbours").alias("neighbours"))
    first = distinct.select("label", "embedding", F.col("vec_id").alias("first_id"), "copies")
    per_class = (
        first.join(near, "first_id", "left")
        .join(component.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("label", "embedding", (F.coalesce("neighbours", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    matched = rows.where("sound").join(per_class, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return matched.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
