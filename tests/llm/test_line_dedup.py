"""Boilerplate lines against a plain version, on made-up sites."""

import random
from collections import Counter, defaultdict

import pytest

from versionary.llm import line_dedup


def plain(pages):
    """Texts without the lines on over 5% and at least 5 of a host's distinct texts, for sites without edited copies."""
    hosts = defaultdict(set)
    for _, host, text in pages:
        hosts[host].add(text or "")
    known = {host: {line for line, n in Counter(line for text in texts for line in {x.strip() for x in text.split("\n")} if line).items()
                    if n >= 5 and n > 0.05 * len(texts)} for host, texts in hosts.items()}
    return {i: text if text is None else "\n".join(x for x in text.split("\n") if x.strip() not in known[host]) for i, host, text in pages}


def cleaned(spark, pages):
    rows = spark.createDataFrame(pages, "doc_id long, host string, text string")
    return {r.doc_id: r.text for r in line_dedup.drop_boilerplate(rows, "host").collect()}


def prose(rnd, n):
    return " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.mark.parametrize("words", [4, 60])
def test_menus_go_from_short_and_long_pages(spark, words):
    rnd = random.Random(4)
    menu = [f"Entry {k} of the menu" for k in range(10)]
    pages = [(n, "site" if n % 3 else None, "\n".join([*menu[:5], "", *(prose(rnd, words) for _ in range(2)), *menu[5:], "  Imprint "]))
             for n in range(400)]
    pages += [(1000, "site", None), (1001, "site", ""), (1002, "small", "\n".join(menu)), (1003, "site", " \n\t\n")]
    pages += [(2000 + n, "site", pages[1][2]) for n in range(50)]  # exact copies count once
    found = cleaned(spark, pages)
    assert found == plain(pages)
    assert "Entry" not in found[1] and "Entry" in found[1002]


def test_edited_copies_keep_their_text(spark):
    rnd = random.Random(5)
    article = [prose(rnd, 12) for _ in range(20)]
    pages = []
    for n in range(150):  # a third of the site are copies of one article, each with two words changed
        copy = [line.split() for line in article]
        for _ in range(2):
            copy[rnd.randrange(20)][rnd.randrange(12)] = prose(rnd, 1)
        pages.append((n, "site", "\n".join(["Home | News | Contact", *map(" ".join, copy)])))
    pages += [(n, "site", "\n".join(["Home | News | Contact", *(prose(rnd, 12) for _ in range(5))])) for n in range(150, 450)]
    found = cleaned(spark, pages)
    assert found == {n: text.removeprefix("Home | News | Contact\n") for n, _, text in pages}


def test_a_very_long_text_and_no_pages(spark):
    long = "\n".join(f"line {n}" for n in range(100_000))
    assert cleaned(spark, [(1, "site", long)]) == {1: long}
    assert cleaned(spark, []) == {}
