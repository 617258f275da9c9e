"""Page trees: tree matching against brute force, odd and very large pages made up here."""

from __future__ import annotations

import random
import time

import pytest

from kinoscope.llm.wrappers import Node, TreeMatcher, main_text, page_texts, parse


def largest_match(a, b):
    if a.label != b.label:
        return 0
    x, y = a.children(), b.children()
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i, p in enumerate(x):
        for j, q in enumerate(y):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + largest_match(p, q))
    return 1 + best[-1][-1]


def some_tree(rng, depth):
    node = Node(tag := rng.choice("ab"), tag, False)
    node.parts = [some_tree(rng, depth - 1) for _ in range(rng.randrange(5))] if depth else []
    return node


def test_alignment_is_a_largest_match():
    rng = random.Random(1)
    matcher = TreeMatcher()
    for _ in range(400):
        a, b = some_tree(rng, 3), some_tree(rng, 3)
        pairs = matcher.align(matcher.add(a), matcher.add(b))
        assert len(pairs) == largest_match(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs) and all(x.label == y.label for x, y in pairs)


def test_long_lists_and_many_shapes_are_matched_in_full():
    rng = random.Random(3)
    for cells in (1, 6, 40):
        matcher = TreeMatcher(cells)
        for _ in range(100):
            a, b = some_tree(rng, 3), some_tree(rng, 3)
            assert len(matcher.align(matcher.add(a), matcher.add(b))) == largest_match(a, b)
    # Made-up lists of sections that all differ in shape; the second lacks the first 30 of them.
    sections = ["<div>" + "".join(f"<{'ul' if i >> bit & 1 else 'ol'}></{'ul' if i >> bit & 1 else 'ol'}>" for bit in range(7)) + "</div>" for i in range(100)]
    page, model = parse("".join(sections) + "<p>x"), parse("".join(sections[30:]) + "<h1>y")
    matcher = TreeMatcher()
    assert len(matcher.align(matcher.add(page), matcher.add(model))) == 1 + 70 * 8


def test_an_extra_element_in_front_moves_nothing():
    page = "<div>a<p>b</p></div><div>c<ul><li>d<li>e</ul></div>"
    matcher = TreeMatcher()
    assert len(matcher.align(matcher.add(parse("<div>new</div>" + page)), matcher.add(parse(page)))) == 7


@pytest.mark.parametrize("page, text", [
    ("<div>" * 30_000 + "x", "x"), ("<p>x" * 50_000, "\n\n".join("x" * 50_000)), ("x <a " * 100_000, "x"), ('<a "' * 50_000 + ">", ""), ("<!--" * 50_000, ""),
    ("5 < 6 & 7", "5 < 6 & 7"), ("</p></p>a", "a"), ("<script>if (a<b) '</p>'", ""), ("a<b>b</b>c<i", "abc")])
def test_odd_pages_take_little_time(page, text):
    start = time.time()
    tree = parse(page)
    matcher = TreeMatcher()
    other = matcher.add(parse(f"<h1>y</h1>{page}<ul><li>z</ul>"))
    assert matcher.align(matcher.add(tree), other)
    assert main_text(tree, set()) == text and time.time() - start < 20


def test_articles_keep_blocks_with_any_class(spark):
    body = "<div class=related>one</div><p class='notice share'>two<div class=comments>no</div><div class='top-ad'>no</div><section role=navigation>three</section>"
    rows = [(1, None, f"<div class=related>no</div><article>{body}</article><p class=notice>no"), (1, None, "<div>" * 2000 + "deep"), (1, None, "<div>" * 2000 + "deep")]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == ["deep", "deep", "one\n\ntwo\n\nthree"]
