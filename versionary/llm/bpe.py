"""Byte-level BPE encoding and decoding, with merges chosen by a segment tree.

The tree's leaves hold, for each adjacent pair of symbols, its merge rank and position; the root
is then the leftmost pair of lowest rank. A merge updates three leaves, so a word of n symbols
takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level vocabularies, and the same rule for texts of ASCII only.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ASCII_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")

#: Distinct words whose encoding a Python worker keeps; beyond that the oldest half goes.
CACHED_WORDS = 300_000
NONE = 1 << 62


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Encoder(dict):
    """Encodes and decodes texts with a byte-level BPE vocabulary in the ``tokenizers`` format.

    As a mapping it holds the encoded words met so far: UTF-8 text to ids as 32-bit integers.
    """

    def __init__(self, vocabulary: str | bytes):
        super().__init__()
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.base = [ids[letter] for letter in letters]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
        self.special = {text: array("I", [i]).tobytes() for text, i in special.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.bytes = {i: bytes(map(byte_of.__getitem__, piece)) for piece, i in ids.items() if all(c in byte_of for c in piece)}
        self.bytes |= {i: text.encode() for text, i in special.items()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            for old in [w for w, _ in zip(self, range(CACHED_WORDS // 2))]:
                del self[old]
        found = array("I", self.merge([self.base[b] for b in word.encode()])).tobytes()
        if len(word) < 100:
            self[word] = found
        return found

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges, leftmost lowest rank first, until no adjacent pair has one."""
        n = len(symbols)
        if n < 2:
            return symbols
        merges = self.merges
        leaves = 1 << (n - 2).bit_length() if n > 2 else 1
        tree = [NONE] * (2 * leaves)
        some = False
        for at in range(n - 1):
            found = merges.get((symbols[at], symbols[at + 1]))
            if found:
                tree[leaves + at] = found[0] << 32 | at
                some = True
        if not some:
            return symbols
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != NONE:
            at = tree[1] & 0xFFFFFFFF
            gone = after[at]
            symbols[at] = merges[symbols[at], symbols[gone]][1]
            symbols[gone] = -1
            right = after[at] = after[gone]
            left = before[at]
            changes = [(at, NONE)]
            if right < n:
                before[right] = at
                found = merges.get((symbols[at], symbols[right]))
                if found:
                    changes = [(at, found[0] << 32 | at)]
            if gone < n - 1:
                changes.append((gone, NONE))
            if left >= 0:
                found = merges.get((symbols[left], symbols[at]))
                changes.append((left, found[0] << 32 | left if found else NONE))
            for leaf, value in changes:
                node = leaves + leaf
                if tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers.

        Special tokens written out in the text become those tokens.
        """
        if self.split is None:
            parts = [text]
        else:
            parts = self.split.split(text)
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                words = (ASCII_PATTERN if part.isascii() else PATTERN).findall(part)
                out.append(b"".join(map(self.__getitem__, words)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


_loaded: dict[int, Encoder] = {}


def loaded(vocabulary: bytes) -> Encoder:
    """The worker's encoder for a vocabulary, made once and kept between tasks."""
    key = hash(vocabulary)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Encoder(vocabulary)
    return _loaded[key]


def round_trip(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
               with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again: ``(id_col, n_tokens, ids_sha256, decoded_sha256)``.

    ``with_ids`` adds the ids themselves as an array, ``ids``. A null text counts as empty.
    The vocabulary file is read here and sent to the executors, which need no copy of it.
    """
    with open(vocabulary_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for text in part.column(1):
                    ids = encoder.encode(text.as_py() or "")
                    rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest(),
                                 *([memoryview(ids).cast("I").tolist()] if with_ids else [])))
                types = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(values, kind) for values, kind in zip(zip(*rows), types))], names)

    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if with_ids else [])]
    kind = chosen.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                             + (", ids array<int>" if with_ids else ""))
