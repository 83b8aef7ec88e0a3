"""The main text of web pages, by block rules in two passes.

A page is cut into blocks at block-level tags. Blocks in elements that never
hold an article, such as menus and forms, are left out by their tag or name. A
name around an article or main element says nothing about that element, since
layout wrappers are often named after the sidebar next to it; within an article,
only the class of a box or list counts, since headings and sections are named
after what they are about. The first pass decides what it can from a block
alone: many links speak against it, length together with a usual share of stop
words speaks for it, or length alone on a page in a language without known ones.
Blocks that are short or unusual stay open. The second pass gives them the
label of the nearest decided neighbour; inside an article element, open blocks
belong to the article, and links speak against none, as headlines and
references are often linked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was we were
    which with you aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht noch sich sie
    sind und von war wie wird zu zum zur au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous ou par pas pour que
    qui sa se son sur un une vous al como con del el ella en es esta la las lo los más no o para pero por que se sin su sus un una y""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul""".split()
)
HIDDEN_TAGS = frozenset("applet audio button canvas datalist embed head iframe input math noscript object script select style svg template textarea title video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Words in class names, ids and roles that mark what is not part of an article.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    header menu modal nav navbar navigation newsletter notice notices pagination popup promo related reply replies respond share sharing
    sidebar social sponsor sponsored subscribe subscription toolbar widget complementary contentinfo search""".split()
)
#: Names of readers' comments, each of which may be an article element of its own.
COMMENT_NAMES = frozenset("comment comments reply replies".split())
#: Names that mark readers' comments wherever they are a whole class or id.
WHOLE_COMMENT_NAMES = COMMENT_NAMES | frozenset("commentlist comment-list comments-area disqus_thread respond".split())
#: With these, a name that holds "sidebar" is that of a layout, such as content-sidebar-wrap. What it
#: holds is left out only if the page marks its article, which is then elsewhere.
LAYOUT_NAMES = frozenset("content has no with".split())
LAYOUT = "sidebar layout"
#: Elements whose class counts within an article.
NAMED_IN_ARTICLES = frozenset("aside div ol ul".split())
#: Elements that end where the next one of their kind starts; a paragraph ends at any block.
ENDED_BY_NEXT = frozenset("dd dt li option td th tr".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MOST_LINKED = 0.3
LEAST_CHARS = 70
LEAST_STOP_WORDS = 0.2
# Pages with a smaller share of stop words are in a language without known ones.
KNOWN_LANGUAGE = 0.05


class _Blocks(HTMLParser):
    """Collects a page's blocks: text, characters within links, what rules it out, and whether it is in an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, frozenset[str], bool]] = []
        self.open: list[tuple[str, bool, bool, frozenset[str]]] = []  # tag, hidden, boilerplate by tag, names around it
        self.open_tags: Counter[str] = Counter()
        self.names: frozenset[str] = frozenset()  # boilerplate names that hold here
        self.hidden = self.ruled_out = self.links = self.linked = self.articles = 0
        self.parts: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.names | {"tag"} if self.ruled_out else self.names, self.articles > 0))
        self.parts, self.linked = [], 0

    def boilerplate_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """What an element's class, id and role say against it."""
        given = [(name, token.lower(), token) for name, value in attrs if name in ("class", "id", "role") and value for token in value.split()]
        if any(name != "role" and token in WHOLE_COMMENT_NAMES for name, token, _ in given):
            return COMMENT_NAMES
        found: set[str] = set()
        for name, _, token in given:
            if self.articles and tag not in ARTICLE_TAGS and (tag not in NAMED_IN_ARTICLES or name != "class"):
                continue
            parts = {part.lower() for part in NAME_PART.findall(token)}
            found |= {LAYOUT} if "sidebar" in parts and parts & LAYOUT_NAMES else BOILERPLATE_NAMES & parts
        return frozenset(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            while self.open and (self.open[-1][0] == "p" or (self.open[-1][0] == tag and tag in ENDED_BY_NEXT)):
                self.close_last()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self.links += 1
        names = self.boilerplate_names(tag, attrs)
        hidden = tag in HIDDEN_TAGS or any(name == "hidden" for name, _ in attrs)
        # A header inside an article holds its headline; a page's own header does not.
        ruled_out = tag in BOILERPLATE_TAGS and not (tag == "header" and self.articles)
        self.open.append((tag, hidden, ruled_out, self.names))
        if tag in ARTICLE_TAGS:
            # Names around it end here, but not for a comment among comments or an article within another one.
            comment = names & COMMENT_NAMES and self.names & COMMENT_NAMES
            if not comment and not (tag == "article" and self.open_tags[tag]):
                self.names = frozenset()
        elif tag not in ("html", "body"):
            self.names |= names
        self.hidden += hidden
        self.ruled_out += ruled_out
        self.articles += tag in ARTICLE_TAGS
        self.open_tags[tag] += 1

    def close_last(self) -> str:
        tag, hidden, ruled_out, self.names = self.open.pop()
        self.open_tags[tag] -= 1
        self.hidden -= hidden
        self.ruled_out -= ruled_out
        self.links -= tag == "a"
        self.articles -= tag in ARTICLE_TAGS
        return tag

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        # Closes what was left open inside, too.
        while self.open_tags[tag] and self.close_last() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def stop_word_share(text: str) -> float:
    """The share of the words that are known stop words."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / max(1, len(words))


def first_pass(text: str, linked: int, in_article: bool, known_language: bool = True) -> bool | None:
    """True for main text, False for boilerplate, None for a block that the second pass decides."""
    if linked > MOST_LINKED * len(text):
        return None if in_article else False
    return True if len(text) >= LEAST_CHARS and (not known_language or stop_word_share(text) >= LEAST_STOP_WORDS) else None


def second_pass(labels: list[bool | None], in_article: list[bool]) -> list[bool]:
    """Gives open blocks the label of the nearest decided one; main text wins a tie, and where nothing is decided."""

    def nearest(order: range) -> list[tuple[int, bool]]:
        found, last = [(len(labels), False)] * len(labels), None
        for i in order:
            if labels[i] is not None:
                last = i
            elif last is not None:
                # False sorts before True, so the smaller pair is the nearer label and main text at a tie.
                found[i] = (abs(i - last), not labels[last])
        return found

    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    return [article or not min(a, b)[1] if label is None else label for label, a, b, article in zip(labels, before, after, in_article)]


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in order, one per line; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    layout = frozenset() if any(article for *_, article in parser.blocks) else frozenset((LAYOUT,))
    blocks = [(text, linked, article) for text, linked, against, article in parser.blocks if against <= layout]
    known = stop_word_share(" ".join(text for text, *_ in blocks)) >= KNOWN_LANGUAGE
    kept = second_pass([first_pass(*block, known) for block in blocks], [article for *_, article in blocks])
    return "\n".join(text for (text, *_), keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page, one row per input row.

    White space inside a block becomes one space, character references are
    decoded. A null or empty page, or one without main text, gives an empty
    text. Markup that is not well formed is read as browsers do, as far as
    blocks are concerned; an unclosed element ends with the one around it.
    """

    @F.pandas_udf("string")
    def text_of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in pages:
            yield html.map(main_text, na_action=None)

    rows = pages.select(F.col(id_col), F.col(url_col), text_of(F.col(html_col)).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
