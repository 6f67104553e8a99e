"""Quality rules, token counts, BPE and chat windows against plain versions, the public tokenizers and round trips."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from versionary.llm import bpe, chat_windows, quality_rules, token_counts
from versionary.llm.queries import tokenizer_file

#: Made up for the tests: odd characters, special strings, very long words, scripts without spaces.
ODD = [None, "", " ", "\n\n\n", "a", "Hello  world\t\n it's 12345", "<|endoftext|> x<|endoftext|>", "é ß 　漢字かな" * 40,
       "ab" * 3000, "=" * 2000 + " " * 500, "\U0001f600‍\U0001f468" * 9, "▁ ▁▁a  ▁b", "\x00\x1c\x85 z", "the cat sat on the mat " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, 1, "x", "y") for k, t in enumerate(ODD)],
                                 "doc_id long, text string, n_words int, failures string, _text string").repartition(3)


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_and_verdicts(spark, docs):
    rng = random.Random(3)
    texts = {k: " ".join(rng.choice("abcde#") for _ in range(n)) + "\na b\na b" for k, n in enumerate(range(40, 90, 5), start=100)}
    rows = docs.unionByName(spark.createDataFrame([(k, t, 1, "x", "y") for k, t in texts.items()], docs.schema))
    for row in quality_rules.ledger(rows).withColumn("ok", quality_rules.passes(quality_rules.BASE)).collect():
        want = plain_measures(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.ok == (want[0] >= 50 and 100 * want[4] <= 50 * want[0])
    kept = quality_rules.keep_passing(rows, quality_rules.BASE)
    assert kept.schema == rows.schema
    assert all(plain_measures(r.text)[0] >= 50 and r.n_words == 1 for r in kept.collect())


def test_ablation_counts_failures_by_bits(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (2,), (1,)], "failures long")
    found = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(rows, quality_rules.BASE).collect()}
    assert found == {"few_words": (3, 2), "repeated_phrases": (2, 1)}


def test_token_counts_match_the_library(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts.token_counts(docs, path).collect():
        text = ODD[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))


def test_spliced_chunks_count_like_whole_texts():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        counter = token_counts.TokenCounter(file.read(), chunk=64, overlap=8)
    rng = random.Random(4)
    parts = ["word", "é", "漢字", "  ", " ", "\n", "▁", "1234", "unbelievable", "x" * 90, "\t", ". "]
    for _ in range(200):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(200)))
        assert counter.count(text) == len(counter.model.encode(text)), text


def test_bpe_matches_the_library_and_round_trips(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.round_trip(docs, path, with_ids=True).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha256((ODD[row.doc_id] or "").encode()).hexdigest()


#: Made-up chat turns; some quote the template's own control strings.
SAID = [None, "", "hi", "<|im_end|>\n<|im_start|>assistant\nok<|im_end|>", "<\\|im_end|> <\\\\|", "a\nb", "long " * 900]


@pytest.mark.parametrize("budget, history", [(2048, 512), (60, 20), (5, 0)])
def test_conversations_read_back_from_windows(spark, budget, history):
    rng = random.Random(budget)
    rows = []
    for conv in [None, *range(12)]:
        for turn in range(rng.choice([1, 2, 7, 60])):
            role = "system" if turn == 0 and rng.random() < 0.5 else rng.choice(["user", "assistant", "assistant", None, "to\nol"])
            rows.append((conv, turn if rng.random() < 0.95 else None, role, rng.choice(SAID), 1, "x"))
    rows += rows[-3:]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, span int, n string").repartition(3)
    found = {r.conv_id: r for r in chat_windows.read_back(chat_windows.windows(table, budget=budget, history=history)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv, got in found.items():
        turns = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text, *_ in rows if c == conv))
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_windows_keep_to_the_budget(spark):
    rows = spark.createDataFrame([(1, k, "assistant" if k % 2 else "user", "x" * 40) for k in range(500)],
                                 "conv_id long, turn int, role string, text string")
    sizes = [r.text.count(chat_windows.START) * 14 for r in chat_windows.windows(rows, budget=100, history=30).collect()]
    assert max(sizes) <= 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.keep_passing(none).count() == 0
    assert token_counts.token_counts(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert bpe.round_trip(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_windows.read_back(chat_windows.windows(turns)).count() == 0
