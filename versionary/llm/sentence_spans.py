"""Passages repeated across a corpus, removed sentence by sentence.

A window slides over the sentences of every text. From each sentence the shortest run of
consecutive sentences with enough words is hashed, forwards and backwards, so that a repeated
passage is covered to both its ends wherever it stands. Runs are matched across all documents;
the first occurrence stays, and the sentences of every later one are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from versionary.llm.columns import unused
from versionary.session import materialize

#: Fewest words of a run. Shorter runs repeat by chance.
MIN_WORDS = 25
#: Fewest sentences of a run, unless one sentence alone has twice the words of a run.
MIN_SENTENCES = 2
SENTENCE = re.compile(r"(?:[^\n.!?]++|[.!?]++(?!\s))*+(?:[.!?]++\s*|\n\s*|\Z)")


def sentences(text: str) -> list[str]:
    """The text in sentences, each with the white space after it; joined, they are the text.

    A sentence ends at a full stop, exclamation or question mark before white space, or at a line break.
    """
    return [s for s in SENTENCE.findall(text) if s]


def runs(parts: list[str], min_words: int = MIN_WORDS, min_sentences: int = MIN_SENTENCES) -> list[tuple[int, int]]:
    """The runs of sentences to compare, as half-open ranges, in order and without repeats."""
    ends = list(accumulate((len(p.split()) for p in parts), initial=0))
    n, found = len(parts), set()
    for k in range(n):
        if ends[k + 1] - ends[k] >= 2 * min_words:
            found.add((k, k + 1))
        stop = max(bisect_left(ends, ends[k] + min_words), k + min_sentences)
        if stop <= n:
            found.add((k, stop))
        if ends[k + 1] >= min_words:
            start = min(bisect_left(ends, ends[k + 1] - min_words + 1) - 1, k + 1 - min_sentences)
            if start >= 0:
                found.add((start, k + 1))
    return sorted(found)


def _row_key(id_col: str, text_col: str):
    return F.xxhash64(F.col(id_col), F.col(text_col))


def span_hashes(docs: DataFrame, id_col: str, text_col: str, min_words: int, min_sentences: int) -> DataFrame:
    """A row for every run of every text: ``(id, row, start, stop, hash)``.

    Case and white space do not matter. ``row`` is a hash of id and text, to match rows by.
    """
    chosen = docs.select(F.col(id_col).alias("id"), _row_key(id_col, text_col).alias("row"),
                         F.col(text_col).cast("string").alias("text")).where(F.col("text").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                owner, starts, stops, hashes = [], [], [], []
                for k, text in enumerate(part.column(2)):
                    parts = [" ".join(s.lower().split()) for s in sentences(text.as_py())]
                    for start, stop in runs(parts, min_words, min_sentences):
                        owner.append(k)
                        starts.append(start)
                        stops.append(stop)
                        hashes.append(xxh3_64_intdigest(" ".join(filter(None, parts[start:stop]))) - (1 << 63))
                at = pa.array(owner, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), part.column(1).take(at), pa.array(starts, pa.int32()),
                     pa.array(stops, pa.int32()), pa.array(hashes, pa.int64())], ["id", "row", "start", "stop", "hash"])

    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, row long, start int, stop int, hash long")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                   min_sentences: int = MIN_SENTENCES) -> DataFrame:
    """Runs of sentences that occurred before, by id and place: ``(id, row, start, stop)``."""
    spans = span_hashes(docs, id_col, text_col, min_words, min_sentences)
    place = F.struct("id", "row", "start")
    firsts = materialize(spans.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                         .where("n > 1").select("hash", "first"))
    return (spans.join(firsts, "hash").where(~place.eqNullSafe(F.col("first")))
            .select("id", "row", "start", "stop"))


def drop_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dropped_col: str | None = None,
                  min_words: int = MIN_WORDS, min_sentences: int = MIN_SENTENCES) -> DataFrame:
    """``docs`` without the sentences of repeated passages; every row stays.

    The occurrence with the smallest id, and within a text the first, is kept. ``dropped_col``
    names a column to add with the number of sentences removed. Null texts stay null. Rows that
    repeat an id and its text count as one document and are treated alike; a null id comes first.
    """
    row, spans = unused(docs, "_row"), unused(docs, "_spans")
    found = repeated_spans(docs, id_col, text_col, min_words, min_sentences)
    by_row = materialize(found.groupBy(F.col("row").alias(row)).agg(
        F.collect_set(F.struct("start", "stop")).alias(spans)))
    joined = docs.withColumn(row, _row_key(id_col, text_col)).join(by_row, row, "left")
    counted = dropped_col or unused(docs, "_dropped")

    @F.pandas_udf("text string, dropped long")
    def strip(texts, all_spans):
        import pandas as pd

        out = []
        for text, removed in zip(texts, all_spans):
            if text is None or removed is None or not len(removed):
                out.append((text, 0))
                continue
            parts = sentences(text)
            gone = {k for span in removed for k in range(span["start"], span["stop"])}
            out.append(("".join(p for k, p in enumerate(parts) if k not in gone).strip(), len(gone)))
        return pd.DataFrame(out, columns=["text", "dropped"])

    done = joined.withColumn(spans, F.when(F.col(spans).isNotNull(), strip(F.col(text_col), F.col(spans))))
    return done.withColumns({text_col: F.coalesce(F.col(spans)["text"], F.col(text_col)),
                             counted: F.coalesce(F.col(spans)["dropped"], F.lit(0))}).select(
        *[F.col(f"`{c}`") for c in docs.columns], *([dropped_col] if dropped_col and dropped_col not in docs.columns else []))
