"""Near duplicates, boilerplate lines and repeated passages against plain-Python versions on small rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from versionary.llm import line_dedup, sentence_spans, simhash
from versionary.llm.components import connected_components
from versionary.session import materialize

DOCS = "doc_id long, text string, fp string, _text string, row int"


def prose(rng, n):
    return " ".join(rng.choice("ash birch cedar elm fir hazel larch maple oak pine rowan yew".split()) + str(rng.randrange(9))
                    for _ in range(n))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), seed=42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "one", "One two THREE", "É É é a b", "a b c\x1cd e f", "x " * 5000])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def plain_components(prints):
    root = list(range(len(prints)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints[i + 1:]) <= 4) + i + 1:
            root[find(int(j))] = find(i)
    groups = {}
    for k in range(len(prints)):
        groups.setdefault(find(k), set()).add(int(prints[k].view(np.int64)))
    return {frozenset(g) for g in groups.values() if len(g) > 1}


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 3])
def test_links_connect_what_all_pairs_connect(spark, crowded):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:25]:
        for _ in range(4):  # chains of flips, some too far apart to link
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            prints.add(start)
    prints = np.array(sorted(prints), np.uint64)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    groups = {}
    for row in connected_components(simhash.fingerprint_links(rows, crowded=crowded)).collect():
        groups.setdefault(row.root, set()).add(row.node)
    assert {frozenset(g) for g in groups.values()} == plain_components(prints)


def test_near_duplicates_with_odd_rows(spark):
    text = prose(random.Random(1), 300)
    rows = [(7, text), (3, text), (3, text), (None, text), (5, None), (9, ""), (4, "something else entirely")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], DOCS)
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 3), (3, 3), (3, 3), (4, 4), (5, 5), (7, 3), (9, 5)]
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5]


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rng = random.Random(8)
    copied, own, other = (prose(rng, 300) for _ in range(3))
    rows = [(3, copied), (7, copied), (7, own), (7, own), (8, other)]
    kept = simhash.keep_first(spark.createDataFrame([(*r, "x", "y", 1) for r in rows], DOCS))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, copied), (7, own), (8, other)]


def test_lines_frequent_within_a_host_go(spark):
    rows = [("a", f"own {k}\n  Menu \n\nmore {k}") for k in range(8)] + [("b", "Menu\nrest")]
    rows += [("a", None), ("a", ""), (None, "Menu")]
    pages = spark.createDataFrame([(k, *r, "x", 1) for k, r in enumerate(rows)], "id int, host string, text string, line string, known int")
    out = {r.id: r for r in line_dedup.drop_boilerplate(pages, "host", dropped_col="n").collect()}
    assert [out[k].text for k in range(8)] == [f"own {k}\n\nmore {k}" for k in range(8)]
    assert out[0].n == 1 and out[0].line == "x"
    assert [(out[k].text, out[k].n) for k in range(8, 12)] == [("Menu\nrest", 0), (None, 0), ("", 0), ("Menu", 0)]


def test_copies_of_a_page_do_not_make_its_text_boilerplate(spark):
    pages = spark.createDataFrame([("a", "same text")] * 30 + [("a", f"page {k}") for k in range(30)], "host string, text string")
    assert line_dedup.drop_boilerplate(pages, "host").where("text = 'same text'").count() == 30


def test_edited_copies_of_a_page_do_not_make_its_text_boilerplate(spark):
    rng = random.Random(6)
    page = [f"{prose(rng, 12)}. {prose(rng, 12)}." for _ in range(2)]
    copies = []
    for k in range(40):  # one word changed, or a line added
        lines = list(page)
        words = lines[k % 2].split()
        words[rng.randrange(24)] = f"edit{k}"
        lines[k % 2] = " ".join(words)
        copies.append("\n".join(lines if k % 4 else [*page, f"copy {k}"]))
    others = [prose(rng, 20) for _ in range(60)]
    pages = spark.createDataFrame([(k, "a", f"Menu\n{text}") for k, text in enumerate(copies + others)], "id int, host string, text string")
    out = {r.id: r.text for r in line_dedup.drop_boilerplate(pages, "host").collect()}
    assert [out[k] for k in range(100)] == copies + others


def test_later_passages_go_and_the_first_stays(spark):
    rng = random.Random(2)
    passage = ". ".join(prose(rng, 15) for _ in range(5)) + "."
    own = [prose(rng, 30) + "." for _ in range(6)]
    rows = [(2, f"{own[0]} {passage} {own[1]}"), (1, f"{own[2]}\n{passage}\n{own[3]}"), (3, passage), (4, None), (5, ""),
            (6, f"{own[4]} {passage.upper()}\n\n{own[5]}")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], DOCS)
    out = {r.doc_id: r for r in sentence_spans.drop_repeated(docs, dropped_col="n").collect()}
    assert out[1].text == rows[1][1]
    assert out[2].text == f"{own[0]} {own[1]}" and out[2].n == 5 and out[2].row == 1
    assert (out[3].text, out[4].text, out[5].text) == ("", None, "")
    assert out[6].text == f"{own[4]} {own[5]}"


@pytest.mark.parametrize("text", ["", "One. Two!  Three?\n\nfour 3.5 five", "\n\n a", "no end", "...", "a.\n"])
def test_sentences_join_to_the_text(text):
    assert "".join(sentence_spans.sentences(text)) == text


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_first(none).count() == 0
    assert line_dedup.drop_boilerplate(none, "source").count() == 0
    assert sentence_spans.drop_repeated(none).count() == 0


def test_fingerprint_keys_are_not_broadcast(spark):
    prints = materialize(spark.range(500).selectExpr("xxhash64(id) AS fp"))
    plan = simhash.fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
