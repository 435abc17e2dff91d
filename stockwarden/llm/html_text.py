"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Stripping the markup leaves one line per text block, and blank lines at layout boundaries or where
boilerplate was removed. Text density, the sum of line lengths over a sliding window, rises at the
start of the article and drops to zero at its end. No DOM tree or shuffle is needed.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.columns import sanitize_text

# Unterminated markup extends to the end of the page, matching browser behavior.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
      (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*+>|\Z))
    | <[!?][^>]*+>?
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary table th tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)

# Class, id and role tokens that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply respond share sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar".split()
)
# Names such as `has-sidebar` or `tag-social` describe the article and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_PAGE, _LINK, _ARTICLE, _FORM, _FURNITURE = range(5)
_BLANKS_PER_EDGE = 2
# Weight applied to the text following the title, so that long comments do not outscore it.
_TITLE_WEIGHT = 8


class _Element(NamedTuple):
    """An open element. Blocks with the same path of tags and attribute tokens share a `style`."""

    tag: str
    zone: int
    number: int = 0
    style: int = 0
    block: int = 0
    parent_block: int = 0


class _Line(NamedTuple):
    text: str = ""
    style: int = -1
    parent_block: int = -1
    in_article: bool = False
    is_title: bool = False


class _HtmlStripper:
    """Parses the HTML of one page into text `lines`.

    Elements are numbered in opening order, and attribute tokens are ignored for those in `unnamed`.
    `wrappers` holds the ancestors of the first article headline found inside boilerplate.
    """

    def __init__(self, html: str, unnamed: frozenset[int] = frozenset()) -> None:
        self.lines = [_Line()]
        self.wrappers: frozenset[int] = frozenset()
        self._unnamed = unnamed
        self._open = [_Element("", _PAGE)]
        self._open_tags: Counter[str] = Counter()
        self._styles: dict[tuple, int] = {}
        self._parts: list[tuple[str, int]] = []
        self._elements = self._blocks = self._edges = position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), markup["attributes"], bool(markup["closing"])
                )
        self._add_text(html[position:])
        self._end_line()

    def _add_text(self, text: str) -> None:
        zone = self._open[-1].zone
        if text and zone not in (_FORM, _FURNITURE):
            self._parts.append((_unescape_html(text), zone))

    def _add_tag(self, tag: str, attributes: str, closing: bool) -> None:
        prev_zone = self._open[-1].zone
        if tag in _BLOCK_TAGS and prev_zone != _FURNITURE:
            self._end_line()
        if closing:
            self._close(tag)
        elif tag not in _VOID_TAGS:
            if tag in _BLOCK_TAGS:
                self._close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self._add_tag(tag, "", closing=True)
            if attributes != "/" and not attributes.endswith((" /", '"/', "'/")):
                self._enter(tag, attributes)
        self._edges += tag in _LAYOUT_TAGS and _PAGE in (prev_zone, self._open[-1].zone)

    def _enter(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        self._elements += 1
        tokens = (
            frozenset() if self._elements in self._unnamed else _attribute_tokens(attrs)
        )
        is_headline = tag == "h1" and self._open_tags["article"]
        if is_headline and parent.zone == _FURNITURE and not self.wrappers:
            self.wrappers = frozenset(element.number for element in self._open)
        block_info = parent.style, parent.block, parent.parent_block
        if tag in _BLOCK_TAGS:
            style = self._styles.setdefault(
                (parent.style, tag, tokens), len(self._styles) + 1
            )
            self._blocks += 1
            block_info = style, self._blocks, parent.block
        zone = _classify_zone(tag, attrs, tokens, parent.zone)
        self._open.append(_Element(tag, zone, self._elements, *block_info))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        """Flush buffered text as a line, preceded by blank lines for pending layout boundaries.

        A line with high link density is emitted as blank. Adjacent sibling blocks with the same
        style are treated as paragraphs of one text, regardless of tag, and are not separated.
        """
        parts, self._parts = self._parts, []
        if not (text := " ".join("".join(part for part, _ in parts).split())):
            return
        link_chars = sum(len(part.strip()) for part, zone in parts if zone == _LINK)
        non_link_chars = sum(len(part.strip()) for part, zone in parts if zone != _LINK)
        block, prev_line = self._open[-1], self.lines[-1]
        is_sibling = (block.style, block.parent_block) == (
            prev_line.style,
            prev_line.parent_block,
        )
        if not (is_sibling and block.parent_block and block.tag != "td"):
            self.lines += [_Line()] * (_BLANKS_PER_EDGE * self._edges)
        self._edges = 0
        in_article = any(zone == _ARTICLE for _, zone in parts)
        line = _Line(
            text, block.style, block.parent_block, in_article, self._open_tags["h1"] > 0
        )
        self.lines.append(_Line() if link_chars > 3 * non_link_chars else line)


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits; eight already exceed every code point.
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _attribute_tokens(attrs: dict[str, str]) -> frozenset[str]:
    """Tokenize an element's class, id and role attributes."""
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    token_sets = (
        {part.lower() for part in _NAME_PART.findall(label)} for label in labels
    )
    return frozenset().union(
        *(parts for parts in token_sets if parts.isdisjoint(_MODIFIER_WORDS))
    )


def _classify_zone(
    tag: str, attrs: dict[str, str], tokens: frozenset[str], parent_zone: int
) -> int:
    """Return an element's content zone based on its tag, attributes and parent zone."""
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main" or attrs.get("role") == "main":
        return _ARTICLE if parent_zone == _ARTICLE else _PAGE
    if (
        parent_zone == _FURNITURE
        or tag in _BOILERPLATE_TAGS
        or not tokens.isdisjoint(_BOILERPLATE_NAMES)
        or (parent_zone != _ARTICLE and "header" in (tag, *tokens))
        or "hidden" in attrs
        or _INVISIBLE.search(attrs.get("style", ""))
    ):
        return _FURNITURE
    # Some sites wrap the whole page in a form, so an article overrides an enclosing form zone.
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        return _ARTICLE
    if tag == "form":
        return _FORM
    return (
        _LINK
        if tag == "a" and "href" in attrs and parent_zone == _PAGE
        else parent_zone
    )


def main_text(html: str, window_lines: int = 3, min_density: int = 160) -> str:
    """Return the text from the article's first dense run of lines through its last.

    Runs are separated by windows with no text. A run is dense if one of its windows has at least
    `min_density` characters, or half as many as the densest window on a page with little text.
    The article spans the highest-scoring dense run, others that share its style, and the title.
    """
    lines = _page_lines(html.removeprefix("\ufeff"))
    lengths = _lengths(lines)
    if not lengths.any():
        return ""
    # Window i ends at line i, so a run of non-empty windows starts at its first line of text.
    density = np.convolve(lengths, np.ones(window_lines, np.int64))
    boundaries = np.flatnonzero(np.diff(density > 0, prepend=False, append=False))
    runs = [slice(start, stop) for start, stop in boundaries.reshape(-1, 2)]
    threshold = min(min_density, density.max() / 2)
    dense_runs = [run for run in runs if density[run].max() >= threshold]

    title_idx = next(
        (i for i, line in enumerate(lines) if line.is_title and lengths[i]),
        len(density),
    )
    title_run = next((run for run in dense_runs if run.stop > title_idx), None)
    scores = [
        lengths[run].sum() * (_TITLE_WEIGHT if run == title_run else 1)
        for run in dense_runs
    ]
    styles = {line.style for line in lines[dense_runs[np.argmax(scores)]] if line.text}
    article_runs = [
        run for run in dense_runs if any(line.style in styles for line in lines[run])
    ]
    start, stop = article_runs[0].start, article_runs[-1].stop
    if (
        article_runs[0] == title_run
        and np.count_nonzero(lengths[title_idx:start]) <= window_lines
    ):
        start = min(start, title_idx)
    return "\n".join(lines[start + i].text for i in np.flatnonzero(lengths[start:stop]))


def _page_lines(html: str) -> list[_Line]:
    """Parse a page into lines, retrying if a name like `content-sidebar-wrap` hid its only article.

    The second pass is used only if it more than doubles the text, which rules out teasers.
    """
    first_pass = _HtmlStripper(html)
    if not first_pass.wrappers or any(
        line.in_article or line.is_title for line in first_pass.lines
    ):
        return first_pass.lines
    second_pass = _HtmlStripper(html, unnamed=first_pass.wrappers)
    first_len, second_len = (
        sum(len(line.text) for line in page.lines) for page in (first_pass, second_pass)
    )
    return second_pass.lines if second_len > 2 * first_len else first_pass.lines


def _lengths(lines: list[_Line]) -> np.ndarray:
    """Return line lengths, zeroing lines outside the marked article if there is one.

    If the title and most of the text are outside it, the article is a teaser and all lines count.
    """
    lengths = np.array([len(line.text) for line in lines])
    article_lengths = lengths * [line.in_article for line in lines]
    title_in_article = {line.in_article for line in lines if line.is_title}
    is_teaser = (
        title_in_article == {False} and 2 * article_lengths.sum() < lengths.sum()
    )
    return article_lengths if article_lengths.any() and not is_teaser else lengths


def extract_main_text(
    pages: DataFrame, window_lines: int = 3, min_density: int = 160
) -> DataFrame:
    """Replace the `html` column with a `text` column containing each page's `main_text`.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed.
    Null, empty and boilerplate-only pages yield an empty string; long and malformed pages are
    parsed in full. All rows and other columns are preserved, but an existing `text` is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = [
            main_text(html.as_py(), window_lines, min_density) for html in html_batch
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(sanitize_text("html"))).drop("html")
