"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

The best rows of an anchor's own label are its positives. For each of them, the negatives are the
best rows of other labels that score no higher than the positive and not far below it: those above
are often positives that were labelled wrongly, those far below teach nothing.

Candidates are split into blocks with a cover tree each, and anchors into blocks that are compared
with all of them, so a task holds one block of each however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionary.llm.cover_tree import CoverTree
from versionary.session import materialize

#: Rows of a cover tree, and queries that are put to it at once.
TREE_ROWS, QUERY_ROWS = 20_000, 50_000

_FOUND = "id long, place int, found_id long, score long"


def scaled_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector``, each component scaled and rounded down.

    Rows with a null id, label or vector, or with a component that is null or not finite, are left out.
    """
    wide = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    return chosen.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.transform(wide, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    for n, vector in enumerate(column):
        out[n, :len(vector)] = vector.values.to_numpy(zero_copy_only=False)
    return out


def _best(queries: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best ``rows`` for each query: ``(id, place, found_id, score)``.

    A query has the ``id``, ``label`` and ``vector`` of its anchor, a ``place`` that tells queries of
    one anchor apart, and the bounds ``low`` and ``high`` of the scores wanted.
    """
    trees = max(1, -(-rows.count() // TREE_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    numbered = rows.withColumn("tree", F.pmod(F.monotonically_increasing_id(), F.lit(trees)))
    candidates = numbered.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id", "place"), F.lit(blocks)).cast("int"))
             .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)).cast("array<long>"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"id": [], "place": [], "found_id": [], "score": []}
        if left.num_rows and right.num_rows:
            width = max(max(map(len, table["vector"])) for table in (left, right))
            tree = CoverTree(right["id"].to_numpy(), right["label"].to_numpy(), _matrix(right["vector"], width))
            rest = zip(*(left[name].to_pylist() for name in ("id", "label", "place", "low", "high")))
            for vector, (own, label, place, low, high) in zip(_matrix(left["vector"], width), rest):
                ids, scores = tree.search(vector, k, low, high, own, label, same_label)
                found["id"] += [own] * len(ids)
                found["place"] += [place] * len(ids)
                found["found_id"] += ids.tolist()
                found["score"] += map(int, scores)
        return pa.table(found, pa.schema([("id", pa.int64()), ("place", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64())]))

    near = asked.groupBy("block", "tree").cogroup(candidates.groupBy("block", "tree")).applyInArrow(search, _FOUND)
    return near.withColumn("rank", _rank("id", "place")).where(F.col("rank") <= k)


def _rank(*group: str) -> Column:
    return F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "found_id"))


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80) -> DataFrame:
    """Hard negatives for the rows of ``id``, ``label`` and ``vector`` that ``anchors`` selects.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``. Scores
    are inner products; the higher comes first, ties by smaller id. A negative scores from
    ``low_percent`` of the positive's score up to all of it, so a positive at or below zero has
    negatives only if both are zero. A row is never its own positive. Where an id repeats, each of its rows
    may be found, and the least by label and vector is the anchor.
    """
    rows = materialize(rows.select("id", "label", "vector"))
    chosen = rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    anyone = chosen.select("*", F.lit(0).alias("place"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = materialize(_best(anyone, rows, positives, True).select(
        "id", F.col("rank").alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = chosen.join(near, "id").select(
        "id", "label", "vector", "place", F.ceil(F.col("positive_score") * low_percent / 100).cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"))
    found = _best(materialize(windows), rows, negatives, False)
    return found.join(near, ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
