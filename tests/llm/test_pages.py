"""Main text of made-up pages: what the region leaves out, odd containers and malformed pages."""

import time

import pytest

from versionary.llm import html_extraction, sentence_spans
from versionary.llm.columns import sample_bound

WEIGHTS = html_extraction.learn([f"<body><nav>{'<a>home</a>' * 9}</nav><article><p>{'word ' * 50}</p></article></body>"])
PROSE = "A long article about the rivers and lakes of the north and the people who live there."


def text(html):
    return html_extraction.extract(html, WEIGHTS)


def test_the_region_leaves_link_lists_in_plain_containers_out():
    links = "<div>" + "".join(f"<div><a href='/{n}'>Topic</a></div>" for n in range(30)) + "</div>"
    page = f"<body>{links}<div><p>{PROSE}</p><p>{PROSE}</p></div>{links}</body>"
    assert text(page) == f"{PROSE}\n\n{PROSE}"
    # every one of these blocks scores; only the region of the highest total tells them apart
    assert len([1 for _, score, _ in html_extraction.blocks(page, WEIGHTS) if score > 0]) == 62


def test_a_form_around_a_page_is_no_form_for_input():
    page = f"<body><form id='page'><header>Site</header><div><h1>Rivers</h1><p>{PROSE}</p></div><form><p>Your name</p></form></form></body>"
    assert text(page) == f"Rivers\n\n{PROSE}"


def test_a_section_named_by_its_headline_stays():
    page = f"<article><p>{PROSE}</p><section id='related-work'><h2>Related work</h2><p>{PROSE}</p></section><section id='comments'><p>No!</p></section></article>"
    assert text(page) == f"{PROSE}\n\nRelated work\n\n{PROSE}"


@pytest.mark.parametrize("html", [None, "", " \n", "<article></article>", "<p></p><!-- nothing"])
def test_pages_without_text(html):
    assert text(html) == ""


@pytest.mark.parametrize("part", ["<a", "<div>", "<div></section>", "<a \"<b '", "<form>", "<!--", "<script ", "<"])
def test_malformed_pages_take_linear_time(part):
    start = time.process_time()
    text(part * (1_000_000 // len(part)) + ">")
    assert time.process_time() - start < 20


@pytest.mark.parametrize("part", [".", ". .", "a. ", "\n", "?!"])
def test_sentences_of_odd_long_texts_take_linear_time(part):
    start, whole = time.process_time(), part * (1_000_000 // len(part))
    assert "".join(sentence_spans.sentences(whole)) == whole
    assert time.process_time() - start < 20


def test_samples_of_huge_tables_are_not_empty():
    share = (sample_bound(500, 10 ** 11) + (1 << 63)) / (1 << 64)
    assert share * 10 ** 11 == pytest.approx(500)
    assert sample_bound(500, 20) == sample_bound(500, 0) == (1 << 63) - 1
