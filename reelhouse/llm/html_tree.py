"""Extract the main text of web pages with a style tree per site.

The pages of a site are laid over each other: elements with the same path from the root become
one node of its tree.  What differs from page to page is content; menus, notices and the like
repeat.  A node's importance is therefore the entropy of what stands in it, layout and texts
together.  Texts that are links from end to end count as equal outside articles, because a menu
stays one when its entries change.  Branches of low importance are cut from every page.  What
remains is its text, without elements whose names say that they frame the page, for reader
comments vary as much as articles do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import written
from reelhouse.llm.url_filter import url_host

LEAST_IMPORTANCE = 0.55
#: Pages that a node's name counts for: any node is taken for content until some pages speak
#: against it, and what stands in an article for longer.
CONTENT_PAGES, ARTICLE_PAGES = 5, 200
ARTICLE = re.compile(r"(article|main)\b")
#: Elements that frame a page, unless they hold its article, by tag and by class or id.
FRAME_TAG = re.compile(r"(head|nav|footer|aside|form|menu|dialog|button|select|textarea)\b")
FRAME_CLASS = re.compile(
    r"[.](WORDS)(?![a-z])|[-_](WORDS)(?=[.]|$)|[.][a-z]+nav(?![a-z])".replace(
        "WORDS", "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer"
        "|menu|modal|nav|navbar|newsletter|notice|popup|promo|related|replies|share|sidebar|social"
        "|sponsored|subscribe|widget"))
#: Headers of a site, as opposed to those of an article.
HEADER = re.compile(r"header\b|.*[.]((site|page|top|main)[-_])?header(?![a-z])")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label "
                   "mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
#: An element that ends when another of the listed ones begins, though its end tag is missing.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>
      | <[a-z/!?][^>]*>?""", re.I | re.S | re.X)
NAMES = re.compile(r"""(?<![\w-])(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def element_name(tag: str, attributes: str) -> str:
    """The tag with its classes and id, digits left out: div.ad for <div class="ad" id="7">."""
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    parts = sorted(set(re.sub(r"[\d>.]", "", names).lower().split()))
    return ".".join([tag, *parts])


@dataclass
class Page:
    """The elements of a page in the order in which they open, so parents come first.

    Every element has its parent, its name, a hash of its path from the root, whether an article
    holds it, and, once closed, a hash of all that stands in it.  Blocks of text name the element
    that they stand in.  All of it grows with the length of the page, however deep it is nested.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: [""])
    paths: list[int] = field(default_factory=lambda: [0])
    in_article: list[bool] = field(default_factory=lambda: [False])
    contents: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def add(self, parent: int, name: str) -> int:
        self.parents.append(parent)
        self.names.append(name)
        self.paths.append(signed_hash(f"{self.paths[parent]}>{name}"))
        self.in_article.append(self.in_article[parent] or bool(ARTICLE.match(self.names[parent])))
        self.contents.append(0)
        return len(self.names) - 1


def signed_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def read_page(html: str | None, host: str = "") -> Page:
    """The elements and texts of a page.

    Missing end tags are put in as browsers do: a new block ends an open paragraph, and an end
    tag closes whatever is open inside its element.  The site's own name, ``host``, is no
    difference between it and its pages.
    """
    html = html or ""
    page = Page()
    # Open elements: tag, number and what stood in them so far.
    stack: list[tuple[str, int, list[str]]] = [("", 0, [])]
    open_tags: Counter = Counter()
    text: list[str] = []
    in_link, all_links = False, True

    def add_text(piece: str) -> None:
        nonlocal all_links
        text.append(piece)
        if all_links and not in_link and re.search(r"\w", unescape(piece)):
            all_links = False

    def end_block() -> None:
        nonlocal in_link, all_links
        words = " ".join(unescape("".join(text)).split())
        if words:
            _, element, inside = stack[-1]
            page.blocks.append((element, words))
            article = page.in_article[element] or ARTICLE.match(page.names[element])
            inside.append("link" if all_links and not article
                          else str(signed_hash(words.replace(host, "") if host else words)))
        text.clear()
        in_link, all_links = False, True

    def close() -> None:
        tag, element, inside = stack.pop()
        open_tags[tag] -= 1
        page.contents[element] = signed_hash(" ".join(inside))
        stack[-1][2].append(f"{page.names[element]}:{page.contents[element]}")

    at = 0
    for token in TOKEN.finditer(html):
        add_text(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag == "a":
            in_link = not token[2]
        if not tag or tag == "br" or tag in INLINE:
            continue
        end_block()
        if token[2]:
            if open_tags[tag]:
                while stack[-1][0] != tag:
                    close()
                close()
        elif tag not in VOID:
            while stack[-1][0] in ENDED_BY and (ENDED_BY[stack[-1][0]] is None
                                                or tag in ENDED_BY[stack[-1][0]]):
                close()
            stack.append((tag, page.add(stack[-1][1], element_name(tag, token[4])), []))
            open_tags[tag] += 1
    add_text(html[at:])
    end_block()
    while len(stack) > 1:
        close()
    return page


def observed_nodes(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each content was seen in a node of a host's pages."""
    for batch in pages:
        seen: Counter = Counter()
        for host, html in zip(batch["host"], batch["html"]):
            page = read_page(html, host)
            known = [article or bool(ARTICLE.match(name))
                     for article, name in zip(page.in_article, page.names)]
            seen.update((host, *node) for node in
                        list(zip(page.paths, known, page.contents))[1:])
        yield pd.DataFrame([(*key, n) for key, n in seen.items()],
                           columns=["host", "path", "article", "content", "times"])


def site_trees(pages: DataFrame) -> DataFrame:
    """Importance of every node: host, path and importance, from host and html.

    Importance is the entropy of a node's contents as a share of the largest possible.
    """
    seen = pages.mapInPandas(observed_nodes, "host string, path long, article boolean, "
                                             "content long, times long")
    times, total = F.col("times"), F.sum("times")
    entropy = F.log(total) - F.sum(times * F.log(times)) / total
    nodes = (seen.groupBy("host", "path", "article", "content").agg(total.alias("times"))
             .groupBy("host", "path", "article").agg(
                 total.alias("total"),
                 F.coalesce(F.try_divide(entropy, F.log(total)), F.lit(1.0)).alias("variety")))
    known = F.when(F.col("article"), ARTICLE_PAGES).otherwise(CONTENT_PAGES)
    return nodes.select("host", "path", ((F.col("variety") * F.col("total") + known)
                                         / (F.col("total") + known)).alias("importance"))


def frames_page(name: str, in_article: bool) -> bool:
    """Whether the name of an element says that it frames a page.

    Headers of articles do not, nor do paragraphs of articles, whatever their class.
    """
    if in_article and re.match(r"p\b", name):
        return False
    return bool(FRAME_TAG.match(name) or FRAME_CLASS.search(name)
                or not in_article and HEADER.match(name))


def without_branches(page: Page, roots: set[int]) -> list[tuple[int, str]]:
    """The blocks of ``page`` that stand in none of the elements ``roots``."""
    gone = [False] * len(page.names)
    for element, parent in enumerate(page.parents):
        gone[element] = element in roots or element > 0 and gone[parent]
    return [(element, text) for element, text in page.blocks if not gone[element]]


def framing_elements(page: Page) -> set[int]:
    """The elements that frame a page.

    An element that holds the article is none, whatever its name.  The article is the longest
    one in the fewest framing elements; without any, whatever holds most of the text counts.
    """
    named = {element for element, name in enumerate(page.names)
             if frames_page(name, page.in_article[element])}
    length, depth = [0] * len(page.names), [0] * len(page.names)
    for element, text in page.blocks:
        length[element] += len(text)
    for element in range(len(page.names) - 1, 0, -1):
        length[page.parents[element]] += length[element]
    for element in range(1, len(page.names)):
        depth[element] = depth[page.parents[element]] + (element in named)
    articles = [element for element, name in enumerate(page.names)
                if length[element] and ARTICLE.match(name)]
    if not articles:
        return {element for element in named if 2 * length[element] <= length[0]}
    element = min(articles, key=lambda e: (depth[e], -length[e], e))
    while element > 0:
        named.discard(element)
        element = page.parents[element]
    return named


def main_text(html: str | None, cut: set[int]) -> str:
    """The text of a page without the branches that begin at the paths ``cut`` and its frame."""
    page = read_page(html)
    page.blocks = without_branches(page, {e for e, path in enumerate(page.paths) if path in cut})
    return "\n".join(text for _, text in without_branches(page, framing_elements(page)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with url and html) with the column text, their main text.

    One line per block, in page order, with character references decoded and white space inside
    a block made single.  Null html gives an empty text.  Pages without host form a site.  An
    input column named text is replaced.
    """
    sited = pages.withColumn("__host", url_host(F.col("url")))
    trees = site_trees(sited.select(F.col("__host").alias("host"), "html"))
    cuts = written(trees.where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host")
                   .agg(F.collect_set("path").alias("__cut")), "cut-branches")

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, cut in batches:
            yield pd.Series([main_text(page, set(() if paths is None else paths))
                             for page, paths in zip(html, cut)], dtype=object)
    return (sited.join(cuts.withColumnRenamed("host", "__host"), "__host", "left")
            .withColumn("text", text_of("html", "__cut")).drop("__host", "__cut"))
