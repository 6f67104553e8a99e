"""Token alignment against a plain version that compares every token with every other."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from versionary.llm import queries, token_alignment
from versionary.llm.bpe import byte_letters

# made-up pieces of text: white space of several kinds, special tokens written out, other scripts
PIECES = [" ", "  ", "\n", "\t", "a", "b", "the", "ing", "é", "　", "▁", "<|endoftext|>", "</s>", "<0x41>", "漢字",
          "\x85", "᠎", "\x1c", "\x00", "'s", "12", ".", "😀", "​", "\xa0", "ﬁ"]


@pytest.fixture(scope="module")
def files():
    return queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")


def plain(docs, files):
    """What ``align_corpus`` should return for ``{id: text}``."""
    a_side, b_side = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}

    def spans(pieces):
        end = 0
        return [(end, end := end + len(piece)) for piece in pieces]

    aligned = {}
    for i, text in docs.items():
        a, b = a_side.encode(" " + (text or ""), add_special_tokens=False).ids, b_side.encode(text or "")
        a_pieces = [bytes(byte_of[c] for c in a_side.id_to_token(x)) for x in a]
        b_pieces = [bytes([int(b_side.id_to_piece(x)[3:-1], 16)]) if b_side.is_byte(x) else b_side.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or {b"".join(a_pieces), b"".join(b_pieces)} != {b" " + text.encode()}:
            aligned[i] = None
            continue
        a_spans, b_spans = spans(a_pieces), spans(b_pieces)
        links = [(a[m], b[n]) for m, (s, e) in enumerate(a_spans) for n, (t, f) in enumerate(b_spans) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            groups.append("|".join(",".join(str(x) for x, (s, _) in zip(ids, side) if start <= s < end) for ids, side in ((a, a_spans), (b, b_spans))))
            start = end
        aligned[i] = len(a), len(b), groups, links
    count = Counter(pair for found in aligned.values() if found for pair in set(found[3]))
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    return {(i, *((found[0], found[1], len(found[2]), len(found[3]), sha256(";".join(found[2]).encode()).hexdigest(),
                   sum(count[p] == most[p[0]] for p in found[3]), sum(count[p] for p in found[3])) if found else (0, 0, 0, 0, "", 0, 0)))
            for i, found in aligned.items()}


def test_alignment_equals_the_plain_version(spark, files, monkeypatch):
    rnd = random.Random(1)
    docs = {i: "".join(rnd.choices(PIECES[:9] if i % 2 else PIECES, k=rnd.randint(0, 30))) for i in range(600)}
    docs |= {1000: None, 1001: "", 1002: " ", 1003: "the same words", 1004: "the same words", 1005: "longer words " * 3000, 1006: "x" * 200_000}
    # the long texts are compared with themselves cut small, as the plain version is too slow for them
    short = {i: text for i, text in docs.items() if len(text or "") < 1000}
    rows = spark.createDataFrame([(i, text, "kept out") for i, text in short.items()], "doc_id long, text string, n_a string")
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 500)  # several chunks a task
    assert {tuple(r) for r in token_alignment.align_corpus(rows.repartition(3), *files).collect()} == plain(short, files)
    long = spark.createDataFrame([(i, docs[i]) for i in (1005, 1006)], "doc_id long, text string")
    found = {r.doc_id: r for r in token_alignment.align_corpus(long, *files).collect()}
    assert found[1005].n_a == 6001 and found[1005].n_links >= 6001
    assert found[1006].n_groups > 0


def test_alignment_of_no_documents_and_repeated_rows(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_corpus(none, *files).count() == 0
    twice = spark.createDataFrame([(None, "a word"), (None, "a word")], "doc_id long, text string")
    first, second = token_alignment.align_corpus(twice, *files).collect()
    assert first == second and first.count_sum == 2 * first.n_links


def test_a_vocabulary_with_ids_in_another_order_is_refused(files):
    vocabulary = b'{"model": {"vocab": {"a": 0, "ab": 2, "abb": 1}, "merges": ["a b", "ab b"]}}'
    with open(files[1], "rb") as model, pytest.raises(ValueError, match="order of its merges"):
        token_alignment.Aligner(vocabulary, model.read())


def test_tokenizer_folder_is_named_by_the_environment():
    assert queries.tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
