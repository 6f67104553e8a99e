"""Near-duplicate documents by SimHash, matched through Golay-code fuzzy hashing.

A document's fingerprint has 64 bits; two documents are linked when their fingerprints differ
in at most four. To find the links without comparing all pairs, a fingerprint is cut into three
segments. Four differing bits leave either one segment intact, or two segments with a single
differing bit each. The first case is found by the segment's value. For the second, segments
are decoded to nearby codewords of the Golay code, where words one bit apart always meet, and
the codeword indices of two segments form the key. Every candidate is verified by its distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from versionary.llm.columns import unused
from versionary.llm.components import connected_components
from versionary.llm.golay import nearby
from versionary.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Position and width of the three segments of a fingerprint.
SEGMENTS = ((42, 22), (21, 21), (0, 21))
#: Fingerprints sharing a key beyond this number are linked through midpoints, not compared.
CROWDED = 2000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included, as an unsigned integer.

    Words are separated by ASCII white space and A-Z are lowered. A text with fewer words than
    a shingle counts as one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(42))), np.uint8)
    total = np.zeros(64, np.int64)
    n = len(hashes) // 8
    for start in range(0, len(hashes), 1 << 20):
        total += np.unpackbits(hashes[start:start + (1 << 20)]).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, fp)`` for every row; ``fp`` is the fingerprint as a signed long."""
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [id_col, "fp"])

    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(compute, f"`{id_col}` {kind}, fp long")


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Keys of each fingerprint: its own, and those under which it looks for others.

    Two fingerprints within four bits share at least one key between the own keys of either and
    the search keys of the other. Own keys come as six columns. Search keys come as a flat array
    with offsets, at most 111 for a fingerprint.
    """
    values = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    exact = np.stack([v | k << 24 for k, v in enumerate(values)], axis=1)
    near = [nearby(v) for v in values]
    own, search, used = [exact], [exact], [np.ones_like(exact, bool)]
    for k, (i, j) in enumerate(combinations(range(3), 2), start=3):
        (a, a_more), (b, b_more) = near[i], near[j]
        pairs = (a[:, :, None] << 12 | b[:, None, :]) | k << 24
        valid = np.ones(pairs.shape, bool)
        valid[~a_more, 1:, :] = False
        valid[~b_more, :, 1:] = False
        own.append(pairs[:, 0, :1])
        search.append(pairs.reshape(len(prints), 36))
        used.append(valid.reshape(len(prints), 36))
    mask = np.concatenate(used, axis=1)
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return np.concatenate(own, axis=1), (np.concatenate(search, axis=1)[mask], offsets)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 8192):
            part = batch.column(0).slice(start, 8192)
            own, (search, offsets) = fuzzy_keys(part.to_numpy(zero_copy_only=False).view(np.uint64))
            own_at = np.arange(0, own.size + 1, own.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part, pa.ListArray.from_arrays(pa.array(own_at), pa.array(own.reshape(-1))),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(search))], ["fp", "own", "search"])


def _midpoint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints of crowded keys, without comparing them to one another.

    Fingerprints within four bits have a common midpoint, at most two bits from either. All
    fingerprints around one midpoint (2,081 at most) are within four bits of each other, so
    linking each to the smallest of them loses no connection.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = [sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    masks = prints.sparkSession.createDataFrame([(signed,)], "masks array<long>")
    around = (prints.join(F.broadcast(masks)).select("fp", F.explode("masks").alias("mask"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("middle"),
                      (F.bit_count("mask") <= near).alias("close")))
    grouped = around.groupBy("middle").agg(F.collect_set("fp").alias("fps"), F.min(F.when(F.col("close"), F.col("fp"))).alias("least"))
    return (grouped.where((F.size("fps") > 1) & F.col("least").isNotNull())
            .select(F.explode("fps").alias("a"), F.col("least").alias("b")).where("a != b").distinct())


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Pairs are verified by distance. In keys shared by more than ``crowded`` fingerprints, links
    through midpoints replace the pairs; both ways connect exactly the same fingerprints.

    A fingerprint has up to 117 keys, which Spark's size estimates leave out: it would take them for
    a small table and broadcast them. The joins on keys are therefore sort-merge joins.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("three segments find at most four differing bits")
    keyed = prints.mapInArrow(_with_keys, "fp long, own array<long>, search array<long>")
    own = keyed.select(F.explode("own").alias("key"), F.col("fp").alias("a"))
    search = keyed.select(F.explode("search").alias("key"), F.col("fp").alias("b"))
    full = materialize(own.groupBy("key").count().where(F.col("count") > crowded).select("key"))
    some_full = not full.isEmpty()
    if some_full:
        own = own.join(full, "key", "left_anti")
    links = (own.join(search.hint("merge"), "key").where("a < b")
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
             .select("a", "b"))
    if some_full:
        links = links.unionByName(_midpoint_links(search.join(full, "key", "left_semi").select(F.col("b").alias("fp")).distinct(), max_distance))
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and group of every document: ``(id_col, fp, component_id)``.

    ``component_id`` is the smallest id reachable over links of at most ``max_distance``
    differing bits, the document's own included. Copies share a fingerprint and are matched
    once. A null text counts as empty; empty texts form one group, fingerprint 0. Rows with a null
    id get the smallest id of their group, or null if it has none. Repeated rows stay repeated.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(marked.groupBy("fp").agg(F.min(id_col).alias("least")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(rooted.join(groups, "root").select("fp", "component_id"))
    # one row a fingerprint: its Parquet file is far smaller than the same rows in memory
    return marked.join(named.hint("merge"), "fp").select(id_col, "fp", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the first row of every group of near duplicates, the one with the smallest id.

    Rows that share an id are told apart by their texts: each is judged by its own group, and a hash
    of the text decides between those of one group. Of rows that repeat an id with the same text, one
    stays. Rows without an id can't be told apart from their group's first row and stay as they are.
    """
    key = unused(docs, "_key")
    keyed = docs.withColumn(key, F.when(F.col(id_col).isNotNull(), F.struct(
        F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text"))))
    marked = near_duplicates(keyed, key, text_col, shingle_words, max_distance).where(F.col(key).isNotNull())
    keys = materialize(marked.groupBy(key).agg(
        F.bool_or(F.col(key) != F.col("component_id")).alias("later"), F.count("*").alias("n")).where("later OR n > 1"))
    kept = keyed.join(keys.where("later").select(key).hint("merge"), key, "left_anti")
    repeated = keys.where("n > 1").select(key)
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
    return kept.join(repeated, key, "left_anti").unionByName(once).select(docs.columns)
