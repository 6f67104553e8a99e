"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A huge text is cut into chunks that overlap. Both encodings of an overlap are compared, and the
counts are spliced at a token boundary that both have and that no merge can cross: a space after
another character, since no piece of the vocabulary holds one inside. An overlap without such a
boundary is widened, and a chunk without any grows until it has one or the text ends.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of more bytes than this are encoded in chunks of it.
CHUNK_BYTES = 40_000
#: Bytes that neighbouring chunks share at first.
OVERLAP_BYTES = 200
#: How the model writes a space.
SPACE = "▁"
#: A space after a character that is none, in UTF-8.
SEPARATION = re.compile(b"(?<! )(?<!" + SPACE.encode() + b") ")


class TokenCounter:
    """Counts the tokens of texts with a SentencePiece BPE model."""

    def __init__(self, model: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        #: False for a vocabulary that joins words; its texts are never cut.
        self.separable = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def _begins(self, raw: bytes, start: int, end: int) -> tuple[list[int], int]:
        """Where the tokens of ``raw[start:end]`` begin in ``raw``, and the end, moved to a character's start."""
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end += 1
        pieces = self.model.encode(raw[start:end].decode(), return_type="proto").pieces
        return [start + piece.begin for piece in pieces], end

    def count(self, text: str) -> int:
        """Number of tokens of the whole text, without begin, end or added tokens."""
        if len(text) <= self.chunk // 4 or not self.separable:
            return len(self.model.encode(text))
        raw = text.encode()
        if len(raw) <= self.chunk:
            return len(self.model.encode(text))
        total = start = counted = 0
        tokens, end = self._begins(raw, 0, self.chunk)
        while end < len(raw):
            found, overlap = None, self.overlap
            while found is None and overlap < 2 * (end - counted):
                found = self._splice(raw, tokens, max(counted, end - overlap), end)
                overlap *= 2
            if found is None:
                tokens, end = self._begins(raw, start, min(len(raw), end + (end - start)))
                continue
            total += bisect_left(tokens, found[0]) - bisect_left(tokens, counted)
            counted, start, tokens, end = found
        return total + len(tokens) - bisect_left(tokens, counted)

    def _splice(self, raw: bytes, tokens: list[int], start: int, end: int) -> tuple[int, int, list[int], int] | None:
        """The common stable boundary of a chunk's ``tokens`` and of the next chunk, begun at ``start``.

        With it come the next chunk's start, tokens and end. None if ``raw[start:end]`` has no such boundary.
        """
        while raw[start] & 0xC0 == 0x80:
            start -= 1
        stable = [m.start() for m in SEPARATION.finditer(raw, start + 1, end)]
        if not stable:
            return None
        after, after_end = self._begins(raw, start, min(len(raw), max(end + 1, start + self.chunk)))
        for at in stable:
            if all(k < len(side) and side[k] == at for side in (tokens, after) for k in [bisect_left(side, at)]):
                return at, start, after, after_end
        return None


_loaded: dict[bytes, TokenCounter] = {}


def _counter(model: bytes) -> TokenCounter:
    """The worker's counter for a model, made once and kept between tasks."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = TokenCounter(model)
    return _loaded[model]


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens)`` for every row; a null text counts as empty.

    The model file is read here and sent to the executors, which need no copy of it.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    chosen = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    chosen = chosen.select(id_col, F.octet_length("_text").cast("long").alias("n_bytes"), "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             [id_col, "n_bytes", "n_tokens"])

    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
