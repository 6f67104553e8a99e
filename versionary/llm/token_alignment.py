"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both cut a text into tokens; where a token of each ends at the same byte, the text falls into
groups that have no common end inside. Tokens of a group that overlap are linked. Over a corpus,
the share of documents that hold a pair linked tells which token of one vocabulary stands for a
token of the other, as is needed to carry embeddings or teacher scores over.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate, chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionary.llm.bpe import byte_letters
from versionary.session import materialize

#: Bytes of text whose pairs are counted together before they leave a task.
CHUNK_BYTES = 32_000_000
#: Characters of the distinct words whose alignment a Python worker keeps.
CACHED_CHARS = 2_500_000
#: A space between two characters that are no white space: no token of either kind goes across.
WORD_START = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")
#: The split pattern of byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Aligned(NamedTuple):
    """Groups as text, ``a1,a2|b1;a3|b2``, the links as ``a << 32 | b``, and the tokens on each side."""

    groups: str
    links: tuple[int, ...]
    n_a: int
    n_b: int


NOTHING = Aligned("", (), 0, 0)


def common_ends(a_sizes: Iterable[int], b_sizes: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """The ends that both sides have, with the tokens of each before them, from the tokens' sizes in bytes."""
    a_ends, b_ends = dict(zip(accumulate(a_sizes), count(1))), dict(zip(accumulate(b_sizes), count(1)))
    common = sorted(a_ends.keys() & b_ends.keys())
    return zip(common, map(a_ends.__getitem__, common), map(b_ends.__getitem__, common))


def overlaps(a_sizes: Sequence[int], b_sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Positions of the overlapping tokens of a group; both sides have the same bytes in all."""
    a = b = 0
    a_end, b_end = a_sizes[0], b_sizes[0]
    while True:
        yield a, b
        if a_end < b_end:
            a += 1
            a_end += a_sizes[a]
        elif b_end < a_end:
            b += 1
            b_end += b_sizes[b]
        else:
            return


class Aligner(dict):
    """Aligns a byte-level BPE vocabulary (A) with a SentencePiece BPE model (B), both for texts after a space.

    Strings of special tokens inside texts are plain text. As a mapping it holds the words met so
    far, to their alignments; None where the tokens of a side don't give the word's bytes.
    """

    def __init__(self, vocabulary: bytes, model: bytes):
        super().__init__()
        spec = json.loads(vocabulary)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        special = {token["content"] for token in spec.get("added_tokens") or ()}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"]]
        if any(spec["model"]["vocab"][m] < spec["model"]["vocab"][n] for n, m in pairwise(merges)):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: piece for piece, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        #: False for a model that joins words; its texts are aligned in one piece.
        self.separable = not any(b" " in piece.lstrip(b" ") for piece in self.b_bytes)
        self.chars = 0
        self.groups: dict[tuple[tuple[int, ...], tuple[int, ...]], tuple[str, tuple[int, ...]]] = {}

    def _group(self, group: tuple[tuple[int, ...], tuple[int, ...]]) -> tuple[str, tuple[int, ...]]:
        """The text and the links of a group of tokens."""
        a, b = group
        links = overlaps([len(self.a_bytes[i]) for i in a], [len(self.b_bytes[i]) for i in b])
        self.groups[group] = found = (",".join(map(str, a)) + "|" + ",".join(map(str, b)), tuple(a[x] << 32 | b[y] for x, y in links))
        return found

    def _learn(self, words: list[str]) -> None:
        """Align words that no white space begins or ends, in one text; or a single word of any kind."""
        text = " " + " ".join(words)
        a, b = tuple(self.a.encode_ordinary(text)), tuple(self.b.encode(text[1:]))
        a_pieces, b_pieces = list(map(self.a_bytes.__getitem__, a)), list(map(self.b_bytes.__getitem__, b))
        if not b"".join(a_pieces) == b"".join(b_pieces) == text.encode():
            if len(words) == 1:
                self[words[0]] = None
            else:
                for word in words:
                    self._learn([word])
            return
        # a word's end is a common end too: no token goes across
        ends = accumulate(len(word.encode()) + 1 for word in words)
        left, word_end = iter(words), next(ends)
        texts, links = [], []
        x = y = first_x = first_y = 0
        for end, next_x, next_y in common_ends(map(len, a_pieces), map(len, b_pieces)):
            group = a[x:next_x], b[y:next_y]
            found = self.groups.get(group) or self._group(group)
            texts.append(found[0])
            links += found[1]
            x, y = next_x, next_y
            if end == word_end:
                self[next(left)] = Aligned(";".join(texts), tuple(links), x - first_x, y - first_y)
                texts, links, first_x, first_y, word_end = [], [], x, y, next(ends, None)
        self.chars += len(text)

    def align(self, text: str) -> list[Aligned]:
        """The alignments of a text's words; a single empty one if the tokens of a side don't give its bytes."""
        if not text:
            return [NOTHING]
        if self.chars > CACHED_CHARS:
            self.clear()
            self.groups.clear()
            self.chars = 0
        words = WORD_START.split(text) if self.separable else [text]
        for edge in {words[0], words[-1]}:
            if edge not in self:
                self._learn([edge])
        new = [word for word in set(words) if word not in self]
        if new:
            self._learn(new)
        found = list(map(self.__getitem__, words))
        return [NOTHING] if None in found else found


_loaded: dict[tuple[bytes, bytes], Aligner] = {}


def _aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """The worker's aligner for two vocabularies, made once and kept between tasks."""
    if (vocabulary, model) not in _loaded:
        _loaded.clear()
        _loaded[vocabulary, model] = Aligner(vocabulary, model)
    return _loaded[vocabulary, model]


class _Places(dict):
    """Numbers pairs in the order in which they are first asked for."""

    def __missing__(self, pair: int) -> int:
        self[pair] = place = len(self)
        return place


def _batch(schema: pa.Schema, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def align_corpus(docs: DataFrame, vocabulary_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's alignment, and how usual its links are in the corpus.

    Returns ``(id_col, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum)``. A pair counts
    the documents that hold it linked; ``count_sum`` adds this up over a document's links, and
    ``n_best`` counts the links that no other partner of their A token beats. A text that is null,
    empty, or not given back by the tokens of both sides has no tokens: zeros and an empty digest.
    Repeated rows are documents of their own.

    Documents are taken in chunks. A chunk's pairs leave the task once, with their number of
    documents, and come back with their counts in the whole corpus, so a pair that all documents
    hold makes one row for each chunk.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary_path, "rb") as vocabulary, open(model_path, "rb") as model:
        shared = context.broadcast((vocabulary.read(), model.read()))
    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    result = f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task, chunk = _aligner(*shared.value), TaskContext.get().partitionId() << 32, 0
        places, used, size, schema = _Places(), [], 0, None

        def pairs() -> pa.RecordBatch:
            return _batch(schema, {
                "chunk": pa.array(np.full(len(places), task + chunk)), "pair": pa.array(places.keys(), pa.int64()),
                "place": pa.array(range(len(places)), pa.int32()),
                "docs": pa.array(np.bincount(np.concatenate(used), minlength=len(places)).astype(np.int32))})

        for batch in batches:
            schema = schema or pa.schema([
                ("chunk", pa.int64()), ("id", batch.schema.field("id").type), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                ("groups_sha256", pa.string()), ("places", pa.binary()), ("times", pa.binary()), ("pair", pa.int64()),
                ("place", pa.int32()), ("docs", pa.int32())])
            for start in range(0, batch.num_rows, 256):
                part, rows = batch.slice(start, 256), []
                size += part.column(1).nbytes
                for text in part.column(1):
                    groups, links, n_a, n_b = zip(*aligner.align(text.as_py()))
                    joined, times = ";".join(groups), Counter(chain.from_iterable(links))
                    at = np.fromiter(map(places.__getitem__, times), np.int32, len(times))
                    used.append(at)
                    rows.append((sum(n_a), sum(n_b), joined.count("|"), times.total(), sha256(joined.encode()).hexdigest() if joined else "",
                                 at.tobytes(), np.fromiter(times.values(), np.int32, len(times)).tobytes()))
                names = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times")
                yield _batch(schema, {"chunk": pa.array(np.full(len(rows), task + chunk)), "id": part.column(0)} | {
                    name: pa.array(values, schema.field(name).type) for name, values in zip(names, zip(*rows))})
                if size >= CHUNK_BYTES:
                    yield pairs()
                    places, used, size, chunk = _Places(), [], 0, chunk + 1
        if used:
            yield pairs()

    found = materialize(chosen.mapInArrow(run, f"chunk long, id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                               "groups_sha256 string, places binary, times binary, pair long, place int, docs int"))
    pairs = found.where(F.col("pair").isNotNull()).select("chunk", "place", "pair", "docs")
    a_token = Window.partitionBy(F.shiftright("pair", 32))  # as many rows as B has tokens at most
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("best", F.col("count") == F.max("count").over(a_token))
    known = pairs.join(counts, "pair").select(F.col("chunk").alias("of"), F.col("place").alias("at"), "count", "best")

    def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        count, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        count[known["at"].to_numpy()] = known["count"].to_numpy()
        best[known["at"].to_numpy()] = known["best"].to_numpy()
        sums = []
        for places, times in zip(texts["places"], texts["times"]):
            at, n = (np.frombuffer(x.as_buffer(), np.int32) for x in (places, times))
            sums.append((int(best[at] @ n), int(count[at] @ n)))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        rest = texts.drop_columns(["chunk", "places", "times"])
        return rest.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    texts = found.where(F.col("pair").isNull()).drop("pair", "place", "docs").withColumnRenamed("id", id_col)
    return texts.groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(add_up, result)
