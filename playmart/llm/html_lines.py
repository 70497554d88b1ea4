"""Strip markup and marked boilerplate from a page, leaving one line per block and blank lines around containers."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Matches a comment, a declaration, an element with no page text, or a single tag. Unclosed ones match to end of input.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tag categories: tags that end a line, tags that also open a layout container, and void tags.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINE_BREAK_TAGS = _HEADING_TAGS | frozenset(
    "p br hr li dt dd tr td th pre blockquote ul ol dl caption figcaption figure address summary details legend "
    "section".split()
)
_CONTAINER_TAGS = frozenset(
    "html body div article main table center nav header footer aside form menu dialog fieldset".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose end tag may be omitted before another element of the same type.
_OPTIONAL_END_TAGS = frozenset("p li dt dd tr td th option".split())
# Tags, and class, id or role keywords, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog button select svg object".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Class, id or role keywords that describe an element's position or layout rather than its content.
_LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box buttons col column container content global inner item left links list "
    "main outer page panel post posts primary reader right secondary section site slot text thread top unit user wrap "
    "wrapper".split()
)


class Line(NamedTuple):
    """A block's text and the number of its characters that are inside links."""

    text: str
    linked: int = 0
    is_heading: bool = False


class _BoilerplateSignal(IntEnum):
    """Confidence that an element is boilerplate: a partial name match, a full name match, or certain."""

    NONE = 0
    WORD = 1
    NAME = 2
    SURE = 3


class _OpenElement(NamedTuple):
    """An open element, with the line, block tag and headline counts at the point where it was opened."""

    name: str
    sign: _BoilerplateSignal
    lines: int
    blocks: int
    headlines: int


class ParsedPage:
    """An HTML page parsed in a single pass."""

    def __init__(self, html: str):
        self._lines: list[Line | None] = []
        self._suspects: list[tuple[_BoilerplateSignal, int, int, bool]] = []
        self._opened: list[_OpenElement] = []
        self._inside, self._pieces = Counter(), []
        self._linked = self._blocks = self._headlines = position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
        self._add_text(html[position:])
        self._end_line()
        while self._opened:
            self._close_last()

    def lines(self, with_wrappers: bool = False) -> list[Line]:
        """Return the non-boilerplate lines. ``with_wrappers`` keeps elements that wrap an ``h1``, ``main`` or ``article``.

        A partial name match is weak evidence: such an element is removed only if its link density is at least 25%.
        """
        lines = self._lines
        cum_chars = [0, *accumulate(len(line.text) if line else 0 for line in lines)]
        cum_link_chars = [0, *accumulate(line.linked if line else 0 for line in lines)]
        depth_deltas = [0] * (len(lines) + 1)
        for signal, start, stop, is_wrapper in self._suspects:
            is_boilerplate = (
                signal > _BoilerplateSignal.WORD
                or 4 * (cum_link_chars[stop] - cum_link_chars[start])
                >= cum_chars[stop] - cum_chars[start]
            )
            if is_boilerplate and not (is_wrapper and with_wrappers):
                depth_deltas[start] += 1
                depth_deltas[stop] -= 1
        content_lines = []
        for line, boilerplate_depth in zip(lines, accumulate(depth_deltas)):
            # Skip blank lines after a heading so it stays attached to the content that follows.
            if (
                line
                and not boilerplate_depth
                and (line.text or not (content_lines and content_lines[-1].is_heading))
            ):
                content_lines.append(line)
        return content_lines

    def _add_text(self, text: str) -> None:
        if text and not self._inside[_BoilerplateSignal.SURE]:
            self._pieces.append(unescape(text))
            self._linked += (
                len(" ".join(self._pieces[-1].split())) if self._inside["a"] else 0
            )

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._lines.append(
                Line(
                    text, self._linked, any(self._inside[tag] for tag in _HEADING_TAGS)
                )
            )
        self._pieces, self._linked = [], 0

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if is_block := tag in _LINE_BREAK_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()
        if is_closing or (
            tag in _OPTIONAL_END_TAGS and self._opened and self._opened[-1].name == tag
        ):
            target_depth = self._inside[tag] - 1
            while self._inside[tag] > target_depth >= 0:
                self._close_last()
        if is_closing:
            return
        self._blocks += is_block
        self._headlines += tag in ("h1", "main", "article")
        if tag not in _VOID_TAGS and not f" {attributes}".endswith(('"/', "'/", " /")):
            signal = self._sign(tag, attributes, is_block)
            self._opened.append(
                _OpenElement(
                    tag, signal, len(self._lines), self._blocks, self._headlines
                )
            )
            self._inside.update((tag, signal))
            # None is a placeholder for a second blank line, filled in on close if the container needs a wide gap.
            self._lines += [Line(""), None] * (tag in _CONTAINER_TAGS)

    def _close_last(self) -> None:
        element = self._opened.pop()
        self._inside.subtract((element.name, element.sign))
        if element.name in _CONTAINER_TAGS:
            # A table, or a div with no nested blocks, may be just a paragraph. Other containers get a wider gap.
            needs_wide_gap = (
                self._blocks > element.blocks
                if element.name == "div"
                else element.name != "table"
            )
            self._lines[element.lines + 1] = Line("") if needs_wide_gap else None
            self._lines += [Line("")] * (1 + needs_wide_gap)
        if element.sign:
            self._suspects.append(
                (
                    element.sign,
                    element.lines,
                    len(self._lines),
                    self._headlines > element.headlines,
                )
            )

    def _sign(self, tag: str, attributes: str, is_block: bool) -> _BoilerplateSignal:
        attrs = {
            key.lower(): "".join(value_groups)
            for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        style = "".join(attrs.get("style", "").lower().split())
        in_article = self._inside["article"] or self._inside["main"]
        if tag in ("html", "body", "main"):
            return _BoilerplateSignal.NONE
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or "display:none" in style
        ):
            return _BoilerplateSignal.SURE
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
            return _BoilerplateSignal.SURE
        # Ignore class and id names on headings, links and code, where they describe the topic or syntax.
        if (
            tag in _HEADING_TAGS
            or tag == "a"
            or self._inside["pre"]
            or self._inside["code"]
        ):
            return _BoilerplateSignal.NONE
        keywords = _BOILERPLATE_NAMES if in_article else _BOILERPLATE_NAMES | {"header"}
        signal = _BoilerplateSignal.NAME if tag == "form" else _BoilerplateSignal.NONE
        for token in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = {part.lower() for part in _NAME_PART_PATTERN.findall(token)}
            if words & keywords:
                signal = max(
                    signal,
                    (
                        _BoilerplateSignal.NAME
                        if words - keywords <= _LAYOUT_NAMES
                        else _BoilerplateSignal.WORD
                    ),
                )
        if is_block:
            return signal
        # Inline elements cannot be removed from a line later, so decide now.
        return (
            _BoilerplateSignal.SURE
            if signal is _BoilerplateSignal.NAME
            else _BoilerplateSignal.NONE
        )
