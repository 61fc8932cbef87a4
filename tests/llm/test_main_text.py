"""Main text of made-up pages: parsing by HTML's rules, and the comparison across a host."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest

from standcast.llm.main_text import extract_main_text, page_blocks

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing near old river".split()


@pytest.mark.parametrize("html, blocks", [
    ("<p class='notice'>Notice<p>Article paragraph", ["Article paragraph"]),
    ("<ul><li class='share'>Share<li>one<li>two<ul><li>three</ul><li>four</ul>", ["one", "two", "three", "four"]),
    ("<article><h2 id='search-algorithms'>A</h2><section id='related-work' class='related-work'>B</section>", ["A", "B"]),
    ("<p>See <span class='ad'>Buy <span>x</span> now</span> the rest</p>", ["See the rest"]),
    ("<dl><dt>a<dd class='promo'>b<dt>c<dd>d</dl><table><tr><td>1<td>2<tr><th>3</table>", ["a", "c", "d", "1", "2", "3"]),
    ("<article>x<div class='comments-area'><p>no</div><div role='search'>no</div>y</article>z", ["x", "y"]),
    ("<p title=it's>one</p><p>don't <img alt='a>b'>a &lt; b</p>3 < 4", ["one", "don't a < b", "3 < 4"]),
    ("a<!-- x > -->b<script>var t='</p><p>c';</script>d<br>e&nbsp;f", ["abd e f"]),
    ('<a href="no end>one</a> <p>two', ["one", "two"]),
    ("<body class='menu'><header>no</header><article><header>yes</header>", ["yes"]),
    (None, []), ("", []), ("<", ["<"])])
def test_blocks(html, blocks):
    assert page_blocks(html)[0] == blocks


@pytest.mark.parametrize("html", [
    "<a " * 350_000, '<a ="' * 200_001, "<" * 1_000_000, "<b>" * 150_000 + "</i>" * 150_000, "<a title='\">" * 80_001,
    "<p><table><td>" + "<b><div>" * 100_000, "<span class=ad>" + "<p>x" * 200_000, "<!--" * 250_000])
def test_a_megabyte_of_broken_markup_takes_no_longer_than_its_length(html):
    def seconds(text: str) -> float:
        start = time.process_time()
        page_blocks(text)
        return time.process_time() - start
    assert seconds(html) < 20 * seconds(html[:len(html) // 4]) + 1


def plain_comparison(pages: list[list[str]]) -> list[str]:
    """Every run of 20 tokens on a tenth of the texts goes, and blocks of runs of 6 that most texts have."""
    texts = {" ".join(blocks) for blocks in pages}

    def covered(tokens: list[str], size: int, share: float) -> set[int]:
        having = Counter(run for text in texts for run in {
            tuple(text.split()[i:i + size]) for i in range(len(text.split()) - size + 1)})
        return {i + k for i in range(len(tokens) - size + 1) for k in range(size)
                if having[tuple(tokens[i:i + size])] >= max(2, share * len(texts))}
    found = []
    for blocks in pages:
        tokens = " ".join(blocks).split()
        short, long, at, kept = covered(tokens, 6, 0.5), covered(tokens, 20, 0.1), 0, []
        for block in blocks:
            here = range(at, at + len(block.split()))
            at = here.stop
            left = [] if short >= set(here) else [tokens[i] for i in here if i not in long]
            kept += [" ".join(left)] * bool(left)
        found.append("\n".join(kept))
    return found


def test_host_comparison_equals_plain_version(spark):
    rng = random.Random(3)

    def words(n: int) -> str:
        return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))
    top, notice, shared = words(8), words(25), words(30)
    pages = [[top, words(40), *[notice] * (i % 5 == 0), words(15), words(3)] for i in range(40)]
    pages[7][1] = pages[8][1] = shared  # two edited copies of one article
    pages.append(pages[3])
    rows = [(i, f"http://h/{i}", "".join(f"<div>{b}</div>" for b in blocks), "x") for i, blocks in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert [found[i] for i in range(len(pages))] == plain_comparison(pages)
    assert shared in found[7] and shared in found[8]
    assert not any(top in text or notice in text for text in found.values())
