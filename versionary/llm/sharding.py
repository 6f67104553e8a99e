"""Shards of near-equal size, by a histogram sort.

Rows are ordered by a 63-bit key: a hash of the text, then of the id, so equal texts stand
together. The keys that cut this order into shards are found by counting: each round counts the
exact bytes between evenly spaced candidate keys and goes on between those next to a cut, until
a candidate lies close enough to it. Then the rows move once, straight to their place.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionary.llm.columns import unused
from versionary.session import materialize

#: Bytes that a row counts besides its text.
ROW_BYTES = 16
#: How far a cut may lie from its ideal place, as a share of a shard.
TOLERANCE = 0.005
#: Bits of the key in all, and those that a round of counting looks at.
KEY_BITS, ROUND_BITS = 63, 9
#: Bits at the end of the key that differ between rows alike in text and id, and those before it from the id.
COPY_BITS, ID_BITS = 9, 18
#: Size of the parts that a shard is written in, and how many parts there are at most.
PART_BYTES, MAX_PARTS = 512 << 20, 100_000


def row_size(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and a fixed amount for the row."""
    return (F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) + ROW_BYTES).cast("long")


def _bits(value: Column, n: int) -> Column:
    return F.shiftrightunsigned(value, 64 - n)


def _key(id_col: str, text_col: str) -> Column:
    text = F.xxhash64(F.lit(11), F.col(text_col).cast("string"))
    own, copy = F.xxhash64(F.lit(12), F.col(id_col)), F.xxhash64(F.lit(13), F.monotonically_increasing_id())
    key = F.shiftleft(_bits(text, KEY_BITS - ID_BITS - COPY_BITS), ID_BITS + COPY_BITS)
    return key.bitwiseOR(F.shiftleft(_bits(own, ID_BITS), COPY_BITS)).bitwiseOR(_bits(copy, COPY_BITS))


def find_cuts(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards - 1`` keys at which new shards begin, for rows of ``key`` and ``size``.

    A cut lies within ``tolerance`` of a shard from its ideal place, or at the nearest end of the
    row that stands there. Equal texts are parted only where they are too large for that. A round
    brings at most ``2 ** ROUND_BITS`` counts for each cut to the driver.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slack = tolerance * total / shards
    cuts: dict[int, int] = {}
    # prefixes of the key between which cuts lie: the bytes before them, and the numbers of the cuts
    open_prefixes = {0: (0, list(range(1, shards)))} if total else {}
    for shift in range(KEY_BITS - ROUND_BITS, -1, -ROUND_BITS):
        if not open_prefixes:
            break
        prefix = F.shiftright("key", shift)
        within = rows.where(F.shiftright(prefix, ROUND_BITS).isin(list(open_prefixes)))
        counts: dict[int, list] = {}
        for found in within.groupBy(prefix.alias("at")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
            counts.setdefault(found["at"] >> ROUND_BITS, []).append(found)
        narrower: dict[int, tuple[int, list[int]]] = {}
        for outer, (before, numbers) in open_prefixes.items():
            buckets = sorted(counts[outer], key=lambda found: found["at"])
            ends = list(accumulate((found["size"] for found in buckets), initial=before))
            for number in numbers:
                ideal = number * total / shards
                k = min(bisect_right(ends, ideal), len(buckets)) - 1
                low, high = ideal - ends[k], ends[k + 1] - ideal
                if min(low, high) <= slack or buckets[k]["n"] == 1 or not shift:
                    cuts[number] = min((buckets[k]["at"] + (high < low)) << shift, (1 << KEY_BITS) - 1)
                else:
                    narrower.setdefault(buckets[k]["at"], (ends[k], []))[1].append(number)
        open_prefixes = narrower
    return [cuts[number] for number in sorted(cuts)]


def _shard(key: Column, cuts: Sequence[int], first: int = 0) -> Column:
    """How many cuts lie at or before the key, by halving."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(key < cuts[middle], _shard(key, cuts[:middle], first)).otherwise(
        _shard(key, cuts[middle + 1:], first + middle + 1))


def equal_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                 tolerance: float = TOLERANCE, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` written in shards of near-equal bytes, with the ``shard`` and ``slot`` of every row.

    Shards count from 0, and slots from 0 without gaps within a shard; columns of these names are
    replaced. A row counts the bytes of its text and ``ROW_BYTES``; one larger than a shard leaves
    neighbours empty. Null texts and ids and repeated rows are rows like any other. A large shard
    is written in parts of about ``part_bytes``, so that no task holds it whole.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")])
    key, part, at = (unused(docs, n) for n in ("_key", "_part", "_at"))
    keyed = docs.withColumn(key, _key(id_col, text_col))
    sizes = materialize(keyed.select(F.col(key).alias("key"), row_size(F.col(text_col)).alias("size")))
    cuts = find_cuts(sizes, shards, tolerance)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = max(1, min(-(-total // (shards * part_bytes)), MAX_PARTS // shards))

    spread = F.pmod(F.xxhash64(F.lit(14), key), F.lit(parts)).cast("int")
    moved = keyed.withColumn(part, _shard(F.col(key), cuts) * parts + spread).repartitionById(shards * parts, F.col(part))
    # a partition holds one part, so a row's place in it is its place in the part
    placed = materialize(moved.withColumn(at, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).drop(key))

    shard = F.floor(F.col(part) / parts).cast("int")
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part).agg(F.count("*").alias("_n")).withColumn("shard", shard)
              .select(part, "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    out = placed.join(F.broadcast(starts), part)  # MAX_PARTS rows at most
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], "shard",
                      (F.col("_start") + F.col(at)).alias("slot"))
