"""Extract the main text of web pages with one style tree per site.

All pages of a host are merged into a tree of element paths. For each path the
tree knows how its presentation (the sequence of child tags) and its content
vary from page to page. A branch whose presentation and content are nearly the
same everywhere has low entropy, hence low importance, and is removed from each
page. What a page declares itself, such as a menu, an advert or the article, has
a fixed importance: such parts may vary from page to page without being content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanscope.llm.staging import staged

# Branches of less importance go; a host needs this many different pages to tell.
MIN_IMPORTANCE = 0.2
MIN_PAGES = 5

# Reads on without ever going back: a quote without its partner is a character like any
# other, and a tag without an end takes the rest of the page, as in browsers.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>?""",
    re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is no markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "center", "figure", "details"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "html", "body", "main"}
# Parts that pages declare as something else than content, by tag or by a word of their name.
# A name doesn't count if the part holds the page's heading, main part or article.
NOISE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
NOISE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
               "footer", "gdpr", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}


# Elements nested deeper than this count as siblings, as in browsers.
MAX_DEPTH = 512
BASE, PRIME = 1_000_003, (1 << 61) - 1


class Branch:
    """One element of a page: its path of tags and names, its child tags, texts and elements."""

    __slots__ = ("tag", "path", "parent", "barred", "named", "noise", "region", "children", "parts",
                 "container")

    def __init__(self, tag: str, names: str, parent: Branch | None, dropped: frozenset[int]):
        words = set(re.split(r"[^a-z0-9]+", names))
        self.tag = tag
        self.parent = parent
        self.path = xxh64_intdigest(f"{tag}.{names}", parent.path if parent else 0) >> 1
        self.barred = bool(parent and parent.barred) or tag in NOISE_TAGS or self.path in dropped
        self.named = tag not in HEADINGS and not words.isdisjoint(NOISE_NAMES)
        self.container = tag in CONTAINERS
        self.children: list[str] = []
        self.parts: list[str | Branch] = []
        self.settle()

    def settle(self) -> None:
        """Set ``noise`` and ``region`` by the element itself and what it lies in."""
        up = self.parent
        self.noise = self.barred or self.named or bool(up and up.noise)
        self.region = up.region if up else 0
        if not self.noise and self.tag in ("article", "main"):
            self.region = max(self.region, 2 if self.tag == "article" else 1)


def contents(elements: list[Branch]) -> dict[Branch, int]:
    """A number per element that tells the texts in it, in order, however they are nested.

    ``elements`` are in page order, so what an element holds is known before it.
    """
    out: dict[Branch, tuple[int, int]] = {}
    for branch in reversed(elements):
        value, length = 0, 0
        for part in branch.parts:
            own, size = out[part] if isinstance(part, Branch) else (xxh64_intdigest(part), 1)
            value, length = (value * pow(BASE, size, PRIME) + own) % PRIME, length + size
        out[branch] = value, length
    return {branch: value for branch, (value, _) in out.items()}


def keep_centre(elements: list[Branch], texts: list[tuple[Branch, str]]) -> None:
    """Let no name alone hide the heading, the main part or the article of a page.

    Articles in named parts may also be comments or teasers. They count if the page
    shows no other article and less text than they hold; if named so themselves, only
    if it shows no text at all.
    """
    def free(found: list[Branch]) -> None:
        for branch in found:
            while branch:
                branch.named = False
                branch = branch.parent
        for branch in elements if found else ():
            branch.settle()

    free([b for b in elements if b.noise and not b.barred and b.tag in ("h1", "main")])
    articles = [b for b in elements if b.tag == "article" and not b.barred]
    if not articles or not all(b.noise for b in articles):
        return
    shown = sum(len(part.strip()) for branch, part in texts if not branch.noise)
    hidden = [b for b in articles if not b.named] or ([] if shown else articles)
    inside, held = set(hidden), 0
    for branch, part in texts if hidden else ():
        while branch and branch not in inside:
            branch = branch.parent
        held += len(part.strip()) if branch else 0
    if held > shown:
        free(hidden)


def walk(page: str, dropped: frozenset[int] = frozenset()) -> tuple[list[Branch], list[tuple]]:
    """Read a page: its elements, and its texts as (region, text), both in page order.

    Texts in noise or in ``dropped`` branches are left out. Region 2 lies in an
    article, 1 in the main part, 0 elsewhere. Tags that end blocks give a space.
    """
    stack, elements, texts, at, end = [Branch("", "", None, dropped)], [], [], 0, len(page)
    unclosed: Counter[str] = Counter()

    def text(a: int, b: int) -> None:
        if b > a:
            top, part = stack[-1], html.unescape(page[a:b])
            top.parts.append(part)
            if not top.barred:
                texts.append((top, part))

    def close(depth: int) -> None:
        unclosed.subtract(b.tag for b in stack[depth:])
        del stack[depth:]

    while m := MARKUP.search(page, at):
        text(at, m.start())
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            texts.append((stack[-1], " "))
        if m[1]:
            if unclosed[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag in RAW:
            closed = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = closed.start() if closed else end
        elif tag not in VOID:
            if tag not in INLINE and unclosed["p"] > 0:
                # A new block ends an open paragraph and what is open in it.
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].container:
                        break
                    if stack[i].tag == "p":
                        close(i)
                        break
            if len(stack) > MAX_DEPTH:
                close(MAX_DEPTH)
            names = " ".join(x.strip("\"'").lower() for x in NAMES.findall(m[3]))
            stack[-1].children.append(tag)
            branch = Branch(tag, names, stack[-1], dropped)
            stack[-1].parts.append(branch)
            stack.append(branch)
            elements.append(branch)
            unclosed[tag] += 1
    text(at, end)
    if any(b.noise and not b.barred and b.tag in ("h1", "main", "article") for b in elements):
        keep_centre(elements, texts)
    return elements, [(b.region, part) for b, part in texts if not b.noise or part == " "]


def main_text(page: str | None, dropped: frozenset[int] = frozenset()) -> str:
    """The page's text in its article, else its main part, else anywhere, without noise."""
    _, texts = walk(page or "", dropped)
    region = max((r for r, part in texts if not part.isspace()), default=0)
    return " ".join("".join(part for r, part in texts if r == region).split())


def site_trees(pages: DataFrame) -> DataFrame:
    """The merged tree of each host: ``host``, ``path``, ``pages`` and ``importance``.

    Importance is the mean entropy, from 0 to 1, of a branch's presentation and its
    content over the host's different pages; copies of a page count once. Counts are
    summed per task before they go to a host's path, so one host may hold most pages.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for host, page in zip(batch["host"], batch["html"]):
                own: dict[int, list[str]] = {}
                copy = xxh64_intdigest(page) >> 1
                for b, content in contents(walk(page)[0]).items():
                    if b.container:
                        both = own.setdefault(b.path, ([], []))
                        both[0].append(" ".join(b.children))
                        both[1].append(str(content))
                out += [(host, path, kind, xxh64_intdigest("|".join(value)) >> 1, copy)
                        for path, both in own.items() for kind, value in enumerate(both)]
            yield pd.DataFrame(out, columns=["host", "path", "kind", "value", "copy"])

    seen = pages.where("html is not null and host is not null").select("host", "html").mapInPandas(
        features, "host string, path bigint, kind int, value bigint, copy bigint").distinct()
    n = F.col("n")
    entropy = F.log("pages") - F.col("spread") / F.col("pages")
    return (seen.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
            .groupBy("host", "path", "kind")
            .agg(F.sum("n").alias("pages"), F.sum(n * F.log(n)).alias("spread"))
            .withColumn("entropy", F.when(F.col("pages") > 1, entropy / F.log("pages")).otherwise(1))
            .groupBy("host", "path")
            .agg(F.max("pages").alias("pages"), F.avg("entropy").alias("importance")))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``, one row per input row; other columns are
    ignored. A null page or one without content gives an empty text. Without a url,
    or on a host of fewer than ``MIN_PAGES`` different pages, only declared noise is removed.
    """
    pages = pages.select("page_id", "url", "html", F.lower(
        F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)).alias("host"))
    noise = staged(site_trees(pages)
                   .where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
                   .groupBy("host").agg(F.collect_set("path").alias("dropped")), "site-noise")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page, frozenset(() if gone is None else gone))
                    for page, gone in zip(batch["html"], batch["dropped"])]
            yield batch[["page_id", "url"]].assign(text=text)

    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.join(noise, "host", "left").select("page_id", "url", "html", "dropped").mapInPandas(
        rows, f"page_id {types['page_id']}, url {types['url']}, text string")
