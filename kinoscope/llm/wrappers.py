"""Main text of web pages by wrapper induction.

Pages of a host share a template, or a few.  Their element trees are aligned by simple
tree matching with the tree of one page of the same layout, and with one of the host's
commonest layout: what stays the same from page to page is template, what varies is a slot.  The text of a page is what its slots hold, without the
parts that HTML itself marks as navigation, notices, forms and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoscope.llm.common import lookup, map_rows, read, row_key, saved

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
# Elements that never hold the article, and words in class, id or role that say so.
CHROME = frozenset("head nav footer aside form script style title noscript template iframe svg button select textarea dialog menu object canvas audio video".split())
CHROME_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice notices pagination popup promo related respond search share sharing sidebar social sponsor sponsored subscribe".split())
# Inside an article only these words mark parts that are not its own.
FOREIGN_WORDS = frozenset("ad ads advert adverts advertisement advertising banner comment comments disqus promo sponsor sponsored".split())
# Elements that authors use as they need them, so that pages of one layout differ in them.
CONTENT = frozenset("address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table tbody td tfoot th thead tr ul".split())
SHAPES = 50_000  # of elements that a task remembers
# An element that begins ends these open ones, up to the nearest of the limits.
_BLOCKS = "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul"
CLOSES = {**{t: ({"p"}, {"button", "td", "th", "table"}) for t in _BLOCKS.split()},
          "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
          "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}),
          "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
_PART = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*|[^>]*)>", re.DOTALL)
_UNFINISHED = re.compile(r"<[A-Za-z/!?]")
_NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPLIT = re.compile(r"[^a-z0-9]+")


class Node:
    """A block element: its label, whether it is chrome, and its texts and child blocks in order."""

    __slots__ = ("tag", "label", "chrome", "parts", "number", "shape", "own")

    def __init__(self, tag: str, label: str, chrome: bool):
        self.tag, self.label, self.chrome, self.parts, self.number, self.shape, self.own = tag, label, chrome, [], -1, -1, None

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def texts(self) -> list[str]:
        """The blocks of text directly inside, white space turned into single blanks."""
        out, run = [], []
        for part in [*self.parts, None]:
            if isinstance(part, str):
                run.append(part)
            elif run:
                text = " ".join(unescape("".join(run)).split())
                out += [text] if text else []
                run = []
        return out


def parse(html: str | None) -> Node:
    """The tree of block elements of a page; inline elements melt into the text around them.

    Takes time in proportion to the page, however deeply it is nested.
    """
    root, html = Node("", "", False), html or ""
    stack, at, last = [root], 0, html.rfind(">") + 1
    open_tags: Counter = Counter()
    while found := _PART.search(html, at, last):
        if found.start() > at:
            stack[-1].parts.append(html[at : found.start()])
        at = found.end()
        end, tag, named = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        inside = bool(open_tags["article"] or open_tags["main"])
        if tag in INLINE or tag in VOID and tag != "hr":
            if tag == "br":
                stack[-1].parts.append(" ")
            # Only those that are no part of the article are kept apart from the text around them.
            if not (open_tags[tag] if end else named and tag not in VOID and _chrome(named, inside)):
                continue
        if end:
            if open_tags[tag]:
                while True:
                    gone = stack.pop().tag
                    open_tags[gone] -= 1
                    if gone == tag:
                        break
            continue
        closes, limits = CLOSES.get(tag, ((), ()))
        if any(open_tags[t] for t in closes):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in closes:
                    open_tags.subtract(n.tag for n in stack[i:])
                    del stack[i:]
                    if not any(open_tags[t] for t in closes):
                        break
                elif stack[i].tag in limits:
                    break
        label = " ".join([tag, *sorted(m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(named) if m[1].lower() == "class")])
        node = Node(tag, label, tag in CHROME or _chrome(named, inside) or tag == "header" and not inside)
        stack[-1].parts.append(node)
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif tag != "hr":
            stack.append(node)
            open_tags[tag] += 1
    stack[-1].parts.append(_UNFINISHED.split(html[at:], maxsplit=1)[0])
    return root


def _chrome(named: str, inside: bool) -> bool:
    """Whether class, id or role say that an element is no part of the article around or beside it."""
    words = FOREIGN_WORDS if inside else CHROME_WORDS
    return any(not words.isdisjoint(_SPLIT.split((m[2] or m[3] or m[4] or "").lower())) for m in _NAMED.finditer(named)) if named else False


class TreeMatcher:
    """Simple tree matching: the largest match of two trees that keeps order and parents.

    Elements match if their labels are equal and their parents match.  Subtrees of equal
    shape are compared once.  Lists of children with over ``cells`` pairs are halved where
    a largest match can be cut, so that they take more time but no more memory.
    """

    def __init__(self, cells: int = 4_000_000):
        self.cells = cells
        self.shapes: dict[tuple, int] = {}
        self.labels: list[str] = []
        self.below: list[tuple[int, ...]] = []  # shapes of the children, which have lower numbers
        self.sizes: dict[tuple[int, int], int] = {}  # of the largest match of two shapes
        self.places: dict[tuple[int, int], list[tuple[int, int]]] = {}  # of the children that it pairs

    def add(self, root: Node) -> Node:
        """Number the shapes of a tree from its leaves up."""
        order, stack = [], [root]
        while stack:
            node = stack.pop()
            order.append((node, node.children()))
            stack += order[-1][1]
        for node, children in reversed(order):
            key = (node.label, *(c.shape for c in children))
            node.shape = self.shapes.setdefault(key, len(self.shapes))
            if node.shape == len(self.labels):
                self.labels.append(node.label)
                self.below.append(key[1:])
        return root

    def _size(self, a: int, b: int) -> int:
        if a == b:
            return self._whole(a)
        # Only pairs with children on both sides are compared; of others the first elements match.
        return self.sizes.get((a, b), 1) if self.labels[a] == self.labels[b] else 0

    def _sizes(self, a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sizes of the matches of the distinct shapes in two lists, and which of them each place has."""
        (one, at), (other, to) = np.unique(a, return_inverse=True), np.unique(b, return_inverse=True)
        return np.array([[self._size(x, y) for y in other.tolist()] for x in one.tolist()], np.int32), at, to

    @staticmethod
    def _rows(size: np.ndarray, at: np.ndarray, to: np.ndarray) -> Iterator[np.ndarray]:
        """For each beginning of one list: sizes of its largest matches with all beginnings of the other."""
        best = np.zeros(len(to) + 1, np.int32)
        yield best
        for row in at:
            new = np.zeros_like(best)
            new[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + size[row, to]))
            best = new
            yield best

    def _cut(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[list[tuple[int, int]], list[int], list[int]]:
        """Places of equal shapes at both ends of two lists, which some largest match pairs, and the places left to match between them."""
        ends, p, q = [], range(len(a)), range(len(b))
        for again in (False, True):
            low, high, most = 0, 0, min(len(p), len(q))
            while low < most and a[p[low]] == b[q[low]]:
                low += 1
            while high < most - low and a[p[-1 - high]] == b[q[-1 - high]]:
                high += 1
            ends += [*zip(p[:low], q[:low]), *zip(p[len(p) - high :], q[len(q) - high :])]
            p, q = p[low : len(p) - high], q[low : len(q) - high]
            if again or not p or not q:
                break
            # What has no counterpart at all may have kept equal ends apart.
            common = {self.labels[a[i]] for i in p} & {self.labels[b[j]] for j in q}
            p, q = [i for i in p if self.labels[a[i]] in common], [j for j in q if self.labels[b[j]] in common]
        return (ends, list(p), list(q)) if p and q else (ends, [], [])

    def compare(self, a: int, b: int) -> None:
        """Find the sizes of the largest matches below two shapes."""
        asked, stack = {(a, b)}, [(a, b)]
        while stack:
            x, y = stack.pop()
            left, right = self.below[x], self.below[y]
            _, p, q = self._cut(left, right)
            by_label: dict[str, list[int]] = {}
            for other in {right[j] for j in q}:
                if self.below[other]:
                    by_label.setdefault(self.labels[other], []).append(other)
            for one in {left[i] for i in p}:
                if self.below[one]:
                    new = {(one, other) for other in by_label.get(self.labels[one], ()) if one != other} - asked - self.sizes.keys()
                    asked |= new
                    stack += new
        for x, y in sorted(asked):
            left, right = self.below[x], self.below[y]
            ends, p, q = self._cut(left, right)
            size = 1 + sum(self._whole(left[i]) for i, _ in ends)
            if p:
                for row in self._rows(*self._sizes([left[i] for i in p], [right[j] for j in q])):
                    pass
                size += int(row[-1])
            self.sizes[x, y] = size

    def _whole(self, shape: int) -> int:
        """The number of elements of a shape."""
        if (shape, shape) not in self.sizes:
            stack = [shape]
            while stack:
                low = [s for s in set(self.below[stack[-1]]) if (s, s) not in self.sizes]
                if low:
                    stack += low
                else:
                    top = stack.pop()
                    self.sizes[top, top] = 1 + sum(self.sizes[s, s] for s in self.below[top])
        return self.sizes[shape, shape]

    def align(self, page: Node, model: Node) -> list[tuple[Node, Node]]:
        """The pairs of a largest match of two trees that ``add`` has seen."""
        if page.label != model.label:
            return []
        if (page.shape, model.shape) not in self.sizes:
            self.compare(page.shape, model.shape)
        pairs, stack = [], [(page, model)]
        while stack:
            x, y = stack.pop()
            pairs.append((x, y))
            if self.below[x.shape] and self.below[y.shape]:
                a, b = x.children(), y.children()
                stack += [(a[i], b[j]) for i, j in self._paired(x.shape, y.shape)]
        return pairs

    def _paired(self, x: int, y: int) -> list[tuple[int, int]]:
        """Places of the children that a largest match of two shapes pairs."""
        if (x, y) in self.places:
            return self.places[x, y]
        a, b = self.below[x], self.below[y]
        out, p, q = self._cut(a, b)
        if p:
            out += [(p[i], q[j]) for i, j in self._matched(*self._sizes([a[i] for i in p], [b[j] for j in q]))]
        self.places[x, y] = out
        return out

    def _matched(self, size: np.ndarray, at: np.ndarray, to: np.ndarray) -> list[tuple[int, int]]:
        """Places that a largest match of two lists pairs."""
        out, parts = [], [(0, len(at), 0, len(to))]
        while parts:
            i, k, j, h = parts.pop()
            if k - i > 1 and (k - i) * (h - j) > self.cells:
                # The best place to cut the other list is where the halves' largest matches have the highest sum.
                middle = (i + k) // 2
                for first in self._rows(size, at[i:middle], to[j:h]):
                    pass
                for second in self._rows(size, at[middle:k][::-1], to[j:h][::-1]):
                    pass
                cut = j + int((first + second[::-1]).argmax())
                parts += [(i, middle, j, cut), (middle, k, cut, h)]
                continue
            best, n, m = np.array(list(self._rows(size, at[i:k], to[j:h]))), k - i, h - j
            while n and m:
                if best[n, m] == best[n - 1, m]:
                    n -= 1
                elif best[n, m] == best[n, m - 1]:
                    m -= 1
                else:
                    n, m = n - 1, m - 1
                    out.append((i + n, j + m))
        return out


def number(root: Node) -> Node:
    """Number the elements of a model tree in page order."""
    stack, n = [root], 0
    while stack:
        node = stack.pop()
        node.number, n = n, n + 1
        stack += reversed(node.children())
    return root


def main_text(root: Node, template: set[int]) -> str:
    """Blocks of a page outside chrome and outside ``template`` elements (by identity), in page order."""
    articles, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag in ("article", "main") and not node.chrome:
            articles.append(node)
        elif not node.chrome:
            stack += reversed(node.children())
    out: list[str] = []
    stack = list(reversed(articles or [root]))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        elif not node.chrome:
            run, parts = [], []
            for part in [*node.parts, None]:
                if isinstance(part, str):
                    run.append(part)
                    continue
                text = " ".join(unescape("".join(run)).split())
                if text and id(node) not in template:
                    parts.append(text)
                run = []
                if part is not None:
                    parts.append(part)
            stack += reversed(parts)
    return "\n\n".join(out)


def layout(root: Node) -> str:
    """A digest of the paths at which a page has elements other than chrome and content."""
    paths, stack = set(), [(root, "")]
    while stack:
        node, above = stack.pop()
        if not node.chrome and node.tag not in CONTENT:
            path = blake2b(f"{above}/{node.label}".encode(), digest_size=8).hexdigest()
            paths.add(path)
            stack += [(n, path) for n in node.children()]
    return blake2b(" ".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _own(node: Node) -> str:
    """The text directly inside an element that is parsed to the end."""
    if node.own is None:
        node.own = "\n".join(node.texts())
    return node.own


def page_host(url: Column) -> Column:
    """The host of an address in lower case; empty for null or other text."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = 8,
               share: float = 0.9) -> DataFrame:
    """``id``, ``url`` and ``text`` of every row: the article, blocks joined by a blank line.

    An element is template if its text is the same on ``share`` of the different pages
    that have it, and on ``least`` of them, in the page's layout or on the whole host.
    Copies of a page count once, so a host of copies keeps its articles.  Null and empty
    pages have an empty text; pages without a host are taken as one host.
    """
    html, url = F.col(f"`{html_col}`"), F.col(f"`{url_col}`")
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), *row_key(pages, id_col, html_col), url.alias("url"), page_host(url).alias("host"), html.alias("html"))
    named = ["host", "key", "part"]
    filled = rows.where("html is not null").select(*named, "html")

    def describe(batch: dict[str, list]) -> dict[str, list]:
        trees = [parse(page) for page in batch.pop("html")]
        texts = [main_text(tree, set()) for tree in trees]
        return batch | {"layout": [layout(tree) for tree in trees], "empty": [not text for text in texts],
                        "digest": [blake2b(text.encode(), digest_size=16).digest() for text in texts]}

    known = saved(map_rows(filled, describe, f"host string, key {dict(rows.dtypes)['key']}, part int, layout string, empty boolean, digest binary")
                  .groupBy(*named).agg(*[F.any_value(c).alias(c) for c in ("layout", "empty", "digest")], F.count("*").alias("times")))
    # One page stands for all copies in its layout, and one of these for all on the host.
    # If its row is repeated, the repeats share its vote.
    first = F.row_number().over(Window.partitionBy("host", "digest").orderBy("layout")) == 1
    voters = saved(known.groupBy("host", "layout", "digest").agg(F.min(F.struct("key", "part", "times", "empty")).alias("one"))
                   .withColumn("first", first).select("host", "layout", "one.*", "first"))
    layouts = voters.groupBy("host", "layout").agg(F.count("*").alias("n"), F.min_by(F.struct("key", "part"), F.when(~F.col("empty"), F.xxhash64("key", "part"))).alias("one")).where("one is not null")
    hosts = layouts.groupBy("host").agg(F.lit("").alias("layout"), F.sum("n").alias("n"), F.max_by("one", F.struct("n", "layout")).alias("one"))
    chosen = lookup(layouts.unionByName(hosts).where(F.col("n") >= least).select("host", "layout", "one.*"))
    models = saved(filled.join(chosen, named).groupBy("host", "layout").agg(F.any_value("html").alias("model")))

    def with_models(table: DataFrame, models: DataFrame) -> DataFrame:
        """``table`` with what ``models`` has for each row's host and for its layout there."""
        facts = F.struct(*[c for c in models.columns if c not in ("host", "layout")])
        return (table.join(lookup(models.where("layout = ''").select("host", facts.alias("of_host"))), "host", "left")
                .join(lookup(models.where("layout <> ''").select("host", "layout", facts.alias("of_layout"))), ["host", "layout"], "left"))

    # A task keeps its models from slice to slice, until they have too many shapes.
    matcher, trees = TreeMatcher(), {}

    def matches(batch: dict[str, list]) -> Iterator[tuple[int, Node, list[tuple]]]:
        """Each page's place in the batch, its tree, and its pairs with each model: (host, layout), the model's facts, pairs."""
        if len(matcher.labels) > SHAPES:
            matcher.__init__()
            trees.clear()
        for i, (host, own, page) in enumerate(zip(batch["host"], batch["layout"], batch["html"], strict=True)):
            tree, found, pairs = matcher.add(parse(page)), [], {}
            for group, facts in (((host, ""), batch["of_host"][i]), ((host, own), batch["of_layout"][i])):
                if facts:
                    model = facts["model"]
                    if model not in trees:
                        trees[model] = number(matcher.add(parse(model)))
                    if model not in pairs:  # in the commonest layout both are the same
                        pairs[model] = matcher.align(tree, trees[model])
                    found.append((group, facts, pairs[model]))
            yield i, tree, found

    def compare(batch: dict[str, list]) -> dict[str, list]:
        """Per model and element: on how many pages it is found, and with which text."""
        counts: Counter = Counter()
        for i, _, found in matches(batch):
            for group, _, pairs in found:
                if group[1] or batch["first"][i]:
                    for n, m in pairs:
                        if not n.chrome and m.parts:
                            counts[*group, m.number, _own(n) == _own(m)] += 1 / batch["times"][i]
        return {name: [k[i] for k in counts] for i, name in enumerate(("host", "layout", "node", "same"))} | {"n": list(counts.values())}

    counted = (map_rows(with_models(filled.join(lookup(voters.drop("empty")), named), models), compare, "host string, layout string, node int, same boolean, n double")
               .groupBy("host", "layout", "node").agg(F.round(F.sum(F.when(F.col("same"), F.col("n")).otherwise(0)), 3).alias("same"), F.round(F.sum("n"), 3).alias("n")))
    constant = (counted.where((F.col("same") >= least) & (F.col("same") >= share * F.col("n"))).groupBy("host", "layout").agg(F.collect_list("node").alias("constant")))
    wrappers = saved(models.join(constant, ["host", "layout"]))  # models with template text only

    def extract(batch: dict[str, list]) -> dict[str, list]:
        out = []
        for _, tree, found in matches(batch):
            template = {id(n) for _, facts, pairs in found for n, m in pairs if m.number in facts["constant"] and _own(n) == _own(m)}
            out.append(main_text(tree, template))
        return {"id": batch["id"], "url": batch["url"], "text": out}

    placed = rows.join(lookup(known.select(*named, "layout")), named, "left").drop("key", "part")
    return map_rows(with_models(placed, wrappers), extract, f"id {dict(rows.dtypes)['id']}, url string, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every landed page and its length."""
    found = page_texts(read(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
