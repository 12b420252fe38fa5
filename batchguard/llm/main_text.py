"""The main text of web pages by composite text density.

Menus, notices and adverts hold little text per tag, and much of it in links.
Every block of a page's tree gets a density: its characters per tag, lowered by
the share of its links. The block whose children have the largest sum of densities
holds the main text. The least density on the way from it up to the page's body is
the threshold that blocks beside this way must reach to be part of the text, too.

Blocks that name themselves as page furniture, by tag, role or class, are left
out before. Inline markup (such as bold or line breaks) belongs to its block's text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchguard.sources.tables import table_path

# Tags that do not interrupt a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby "
             "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Tags without any text for readers of the article.
FURNITURE_TAGS = set("aside audio button canvas datalist dialog embed footer form head iframe input menu nav "
                     "noscript object script select style svg template textarea video".split())
FURNITURE_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "navigation", "search"}
# Words in class names and ids of such blocks.
FURNITURE_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
                      "comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar "
                      "navigation newsletter notice notices pager pagination popup promo promotion related "
                      "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Names like "has-sidebar" describe a block's surroundings.
OTHER_NAMES = re.compile(r"(has|no|with|without|show|hide)[-_]")

# A page's header is furniture, an article's header holds its title.
HEADERS = {"header"}
ARTICLES = {"article", "main"}

# Tags whose end may be left out: they end where one of the others starts, unless a
# tag of the second list lies between.
ENDED_BY_SELF = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                 "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
                 "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
PARAGRAPH = ({"p"}, {"button", "table", "td", "th", "caption", "object", "template"})


class Page(HTMLParser):
    """A page's blocks, parents first, and its lines of text with the block of each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.left_out = ["page"], [-1], [False]
        self.links, self.link_chars, self.in_link = [0], [0], False
        self.open, self.opened, self.lines, self.joined = [0], Counter(), [], False
        self.feed(html)
        self.close()

    def unknown_decl(self, data: str) -> None:
        """Sections such as CDATA mean nothing in pages."""

    def close_up_to(self, ends: set, barriers: set) -> None:
        if not any(self.opened[tag] for tag in ends):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in barriers:
                return
            if tag in ends:
                self.opened.subtract(self.tags[b] for b in self.open[depth:])
                del self.open[depth:]
                self.joined = False
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag == "a":
                self.in_link = True
                self.links[self.open[-1]] += 1
            elif tag == "br":
                self.handle_data(" ")
            return
        self.close_up_to(*PARAGRAPH)
        if tag in ENDED_BY_SELF:
            self.close_up_to(*ENDED_BY_SELF[tag])
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.left_out.append(self.left_out[self.open[-1]] or self.is_furniture(tag, dict(attrs)))
        self.links.append(0)
        self.link_chars.append(0)
        self.joined = False
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.close_up_to({tag}, {"article"} if tag in ("p", "li") else set())

    def handle_data(self, data: str) -> None:
        block = self.open[-1]
        if self.left_out[block]:
            return
        if self.in_link:
            self.link_chars[block] += len(data)
        if self.joined:
            self.lines[-1][1].append(data)
        else:
            self.lines.append((block, [data]))
            self.joined = True

    def is_furniture(self, tag: str, attrs: dict) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag in FURNITURE_TAGS or "hidden" in attrs or attrs.get("role") in FURNITURE_ROLES:
            return True
        if re.search(r"display\s*:\s*none", attrs.get("style") or ""):
            return True
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
        words = {w for name in names if not OTHER_NAMES.match(name) for w in re.split(r"[-_]+", name)}
        in_article = any(self.opened[article] for article in ARTICLES)
        return bool(words & FURNITURE_WORDS) or not in_article and (tag in HEADERS or "header" in words)


def density(chars: int, tags: int, link_chars: int, links: int, body_chars: int, body_links: int) -> float:
    """Characters per tag, divided by what links take of them; link-free text keeps most."""
    if not chars:
        return 0.0
    plain = max(chars - link_chars, 1)
    base = math.log(chars / plain * link_chars + body_links / body_chars * chars + math.e)
    return chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1) + 1) / math.log(base + 1)


def main_text(html: str | None) -> str:
    """The blocks of the main text, one per line, white space within them collapsed."""
    page = Page(html or "")
    lines = [(block, " ".join("".join(parts).split())) for block, parts in page.lines]
    lines = [(block, text) for block, text in lines if text]
    if not lines:
        return ""
    size = len(page.tags)
    chars, tags = [0] * size, [1] * size
    link_chars, links = page.link_chars, page.links
    for block, text in lines:
        chars[block] += len(text)
    for b in range(size - 1, 0, -1):
        if not page.left_out[b]:
            for counts in (chars, tags, link_chars, links):
                counts[page.parents[b]] += counts[b]
    densities = [0.0 if page.left_out[b] else density(
        chars[b], tags[b], min(link_chars[b], chars[b]), links[b], chars[0], link_chars[0]) for b in range(size)]
    sums = [0.0] * size
    for b in range(1, size):
        sums[page.parents[b]] += densities[b]
    best = max(range(size), key=lambda b: (sums[b], densities[b]))

    way = [best]
    while page.parents[way[-1]] >= 0:
        way.append(page.parents[way[-1]])
    article = next((b for b in way if page.tags[b] in ARTICLES), None)
    if article is not None:  # a page that marks its article says where the text ends
        best, way = article, []
    threshold, way = min((densities[b] for b in way), default=math.inf), set(way)
    taken = [False] * size
    for b in range(size):
        beside = page.parents[b] in way and b not in way
        taken[b] = b == best or b > 0 and taken[page.parents[b]] or beside and (
            densities[b] >= threshold or page.tags[b] == "h1")
    return "\n".join(text for block, text in lines if taken[block] or block in way and len(text) >= threshold)


def with_main_text(pages: DataFrame, html: str | Column = "html", output: str = "text") -> DataFrame:
    """Add the main text of every page; a missing or empty page has an empty one."""
    extract = F.pandas_udf(lambda column: pd.Series([main_text(h) for h in column], dtype=object), "string")
    return pages.withColumn(output, extract(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text",
                                        F.char_length("text").cast("long").alias("n_chars"))
