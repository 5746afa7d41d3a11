"""Main text of web pages: the best-scoring contiguous run of words and tags.

Words score positive and tags negative. How much comes from labelled pages,
those that mark their article: a word counts by how often words like it belong to
the article, a tag by how often tags like it don't. Words are alike when they
stand in the same way to an article element or, on pages without one, in blocks of
like length and share of links. One pass finds the run with the largest sum.
Within that run, boxes such as adverts and forms are then left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.common import read_table
from presswork.workers import map_arrow

# Comments, elements whose content is not markup, and single tags; quoted ">" don't end a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Elements that run inside a line of text; every other tag ends a block. A line break is white space.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold no article text.
APART = set("head title nav header footer aside form menu button select dialog".split())
# These may carry a layout's name, such as "sidebar", but hold the page.
NEVER_NAMED = {"html", "body", "main", "article"}
# Class names, ids and roles that say the same of any other element.
APART_NAMES = set("ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "complementary contentinfo consent cookie cookies disqus footer masthead menu modal nav navbar "
                  "navigation newsletter notice pagination popup promo promoted recommended related respond search share "
                  "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# What may stand before and after them in a compound name: "article-comments" and "related-posts", not "has-sidebar".
BEFORE_NAME = set("article entry post reader site user".split())
AFTER_NAME = set("area bar block bottom box buttons container form icons items left links list posts right section "
                 "signup slot stories thread top unit wrapper".split())
# Elements and names that stand beside a text, while others also interrupt it.
BESIDE = set("head title nav header footer menu breadcrumb breadcrumbs comment comments contentinfo disqus masthead "
             "navbar navigation pagination respond sidebar".split())
# An article inside one of these means that its end tag is missing.
LEFT_OPEN = {"head", "nav", "header", "form"}
ARTICLE = {"article", "main"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# A tag that never occurs in an article weighs as much as this many words of one; the others weigh their share.
TAG_WORDS = 20.0
UNKNOWN_TAG = -0.3
SAMPLE_PAGES = 2000


@dataclass
class Token:
    """A tag, such as ``<p>``, or a stretch of text, whose ``tag`` is "".

    ``apart`` is the element or name that keeps it out of the text, or "".
    """

    tag: str
    words: int
    text: str
    ends_block: bool
    in_article: bool
    apart: str
    linked: bool = False


def apart_name(attributes: str) -> str:
    """The word for which an element with these attributes holds no article text, or ""."""
    for value in NAMING.findall(attributes):
        for name in value.lower().strip("\"'").split():
            parts = [w for w in re.split(r"[^a-z]+", name) if w]
            while len(parts) > 1 and parts[0] in BEFORE_NAME:
                del parts[0]
            if parts and parts[0] in APART_NAMES and all(w in APART_NAMES or w in AFTER_NAME for w in parts):
                return parts[0]
    return ""


def scan(page: str, opened: set[int]) -> tuple[list[Token], dict[int, int], dict[int, int]]:
    """The tokens of a page, and the words of each article and form that is set apart, by position.

    An article at a position in ``opened`` ends the element set apart around it; a form there is not set apart.
    """
    found, articles, forms = [], {}, {}
    apart, why, depth, inside, at = "", "", 0, 0, 0
    form, open_form, held, linked = -1, False, [], False

    def add_text(start: int, end: int) -> None:
        text = html.unescape(page[start:end])
        words = len(text.split())
        found.append(Token("", words, text, False, inside > 0, why, linked))
        if apart and held:
            articles[held[0]] = articles.get(held[0], 0) + words
        if apart and form >= 0:
            forms[form] = forms.get(form, 0) + words

    for m in MARKUP.finditer(page):
        if m.start() > at:
            add_text(at, m.start())
        at = m.end()
        closing, name, rest = m[2], (m[3] or "").lower(), m[4] or ""
        if not name:
            continue
        if name == "br":
            found.append(Token("<br>", 0, " ", False, inside > 0, why))
            continue
        linked = not closing if name == "a" else linked
        before = why
        if name in ARTICLE:
            if not closing:
                if apart in LEFT_OPEN or m.start() in opened:
                    apart = ""
                if apart:
                    held.append(m.start())
                else:
                    inside += 1
            elif apart and held:
                held.pop()
            elif inside:
                inside -= 1
                apart = ""  # what was set apart in the article ends with it
        if apart and name == "body":
            apart = ""
        elif apart and apart == name:
            depth += -1 if closing else 1
            if not depth:
                apart = ""
        elif not apart and not closing and name not in VOID and name not in NEVER_NAMED:
            named = "hidden" if HIDDEN.search(QUOTED.sub("", rest)) else apart_name(rest) if "=" in rest else ""
            if name == "form" and m.start() in opened:
                open_form = True
            elif named or name in APART and not (name == "header" and inside) and not (name == "form" and open_form):
                apart, why, depth = name, named or name, 1
                form = m.start() if name == "form" and not named and not inside else -1
        if name == "form" and closing:
            open_form = False
        if not apart:
            why, form, held = "", -1, []
        found.append(Token(f"<{name}>", 0, "", name not in INLINE, inside > 0 and name not in ARTICLE,
                           before if closing else why))
    if at < len(page):
        add_text(at, len(page))
    return found, articles, forms


def tokens(page: str) -> list[Token]:
    """The tags and texts of a page, in order.

    An element set apart may wrap the page itself. So an article in it counts
    if it is longer than the text outside, while comments and teasers, which
    can be articles too, stay apart. On pages without an article, a form counts
    that leaves hardly any text outside.
    """
    opened: set[int] = set()
    while True:
        found, inner, forms = scan(page, opened)
        own = sum(t.words for t in found if t.in_article and not t.apart)
        if not own:
            # Shorter stretches are mostly links.
            own = sum(t.words for t in found if t.words > 4 and not t.apart)
            if not inner:
                inner = {at: words / 4 for at, words in forms.items()}
        longest = max(inner, key=inner.get, default=-1)
        if longest in opened or inner.get(longest, 0) <= own:
            return found
        opened.add(longest)


def token_kinds(found: list[Token], marked: bool) -> list[str]:
    """What each token's weight is learned for; kinds of tags start with "<".

    On a ``marked`` page this is the side of the article's border on which a token
    stands. On others it is a tag's name and, for words, the length of their block
    and how much of it is links.
    """
    if marked:
        return ["<> " * bool(t.tag) + ("in an article" if t.in_article else "beside an article") for t in found]
    kinds, block = [t.tag for t in found], []
    for i, t in enumerate([*found, Token("<end>", 0, "", True, False, "")]):
        if not t.tag:
            block.append(i)
        elif t.ends_block and block:
            words = sum(found[j].words for j in block)
            links = sum(found[j].words for j in block if found[j].linked)
            for j in block:
                kinds[j] = f"{min(words.bit_length(), 6)} bits of words, {'mostly' if 2 * links > words else 'few'} links"
            block = []
    return kinds


def article_counts(page: str) -> Counter:
    """Words and tags of each kind inside and outside the marked article; empty without one.

    Tags in elements that are set apart don't count, as menus in an article look like any other.
    """
    found = tokens(page)
    counts = Counter()
    if any(t.in_article for t in found):
        for marked in (True, False):
            for t, kind in zip(found, token_kinds(found, marked)):
                if not t.apart or not (t.tag or t.in_article):
                    counts[kind, t.in_article] += 1 if t.tag else t.words
    return counts


def weights_from(counts: Counter) -> dict[str, float]:
    """The weight of each kind of word, between 0 and 1, and of each tag, between -TAG_WORDS and 0."""
    weights = {}
    for kind in {k for k, _ in counts}:
        inside = (counts[kind, True] + 0.001) / (counts[kind, True] + counts[kind, False] + 0.002)
        weights[kind] = -TAG_WORDS * (1 - inside) - 0.01 if kind.startswith("<") else inside
    return weights


def best_run(found: list[Token], weights: dict[str, float]) -> slice:
    """The tokens with the largest sum of weights.

    What is set apart within the article doesn't count, so text on both sides
    of it stays together. On pages that mark no article, this holds for
    everything but menus, comments and the like, which end a text.
    """
    marked = any(t.in_article and t.words and not t.apart for t in found)
    best, run, total, start = 0.0, slice(0, 0), 0.0, 0
    for i, (t, kind) in enumerate(zip(found, token_kinds(found, marked))):
        if not t.apart:
            total += weights.get(kind, UNKNOWN_TAG) if t.tag else weights.get(kind, 0.5) * t.words
        elif not (t.in_article if marked else t.apart not in BESIDE) and t.words:
            total -= TAG_WORDS  # for the tags around it
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, run = total, slice(start, i + 1)
    return run


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text blocks of the best run, joined by an empty line; "" if no run scores above zero."""
    found = tokens(page)
    blocks, block = [], []
    for t in found[best_run(found, weights)]:
        if t.ends_block:
            blocks.append("".join(block))
            block = []
        elif not t.apart:
            block.append(t.text)
    blocks.append("".join(block))
    return "\n\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Token weights from about ``sample_pages`` pages, chosen by a hash of page_id, that mark their article."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    share = F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(1_000_000 * sample_pages / max(1, marked.count())) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total.update(article_counts(page))
        rows = [{"kind": k, "inside": there, "n": n} for (k, there), n in total.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    rows = (map_arrow(marked.where(share).select("html"), count, "kind string, inside boolean, n long")
            .groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect())
    return weights_from(Counter({(r.kind, r.inside): r.n for r in rows}))


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The main text of every page, from its whole html.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, also where they stand inside the article.
    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by an empty line. A NULL or empty page gives an empty
    text. Rows are kept as they come, repeated ones too. Without ``weights``,
    they are learned from these pages.

    Returns page_id, url, text, n_chars.
    """
    weights = weights or learn_weights(pages)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return map_arrow(pages.select(F.col("page_id").cast("long"), "url", "html"), work,
                     "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
