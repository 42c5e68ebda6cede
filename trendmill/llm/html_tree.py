"""Lenient, non-recursive HTML parser that runs in linear time.

Like a browser, it accepts any input: unmatched end tags are ignored and missing ones are implied.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Block-level elements. All others are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Void elements have no end tag. Raw text content is neither parsed as markup nor emitted as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Start tag -> (tags it implicitly closes, scope boundary tags that prevent this if opened later).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "option": (("option",), ()),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(HEADINGS, (HEADINGS, ())),
}

# Every alternative succeeds once its prefix matches, so backtracking never rescans the page.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class TextRun(NamedTuple):
    """Text between two tags, with the indices of its parent element and its block."""

    element: int
    block: int
    text: str


class Page:
    """A parsed page: its elements in document order (parents first) and its text runs.

    Element 0 is always the body, even if the page has no body tag. A single `<br>` counts as
    whitespace, and consecutive ones end a block.
    """

    def __init__(self, source: str):
        self.tags = ["body"]
        self.attributes = [""]
        self.parents = [0]
        self.runs: list[TextRun] = []
        self._open, self._open_blocks = [0], [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block, self._after_break = 0, False

        position = 0
        while match := _MARKUP.search(source, position):
            self._add_text(source[position : match.start()])
            position, (slash, name, attributes) = match.end(), match.groups()
            tag = (name or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if slash:
                self._end(tag)
            elif tag not in _RAW_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_END_PATTERNS[tag].search(source, position).start()
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate decimal references to eight digits, which already exceeds the maximum code
            # point. Thousands of digits would hit Python's integer conversion limit.
            text = html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        if text:
            self.runs.append(TextRun(self._open[-1], self._block, text))
            self._after_break &= text.isspace()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Return the innermost open element with one of `tags`, or the body if there is none."""
        return max((self._open_by_tag[tag][-1] for tag in tags), default=0)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._close(self._open_by_tag["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            to_close, scope_boundary = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if to_close > max(scope_boundary, 0 if is_block else self._open_blocks[-1]):
                self._close(to_close)
        self._block += is_block or (tag == "br" and self._after_break)
        if tag == "br":
            self._add_text(" ")
            self._after_break = True

        element = len(self.tags)
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.parents.append(self._open[-1])
        is_self_closing = attributes.endswith("/") and not is_block and tag != "a"
        if tag not in _VOID_TAGS and not is_self_closing:
            self._open.append(element)
            self._open_by_tag[tag].append(element)
            if is_block:
                self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        element = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        if tag in BLOCK_TAGS or element > self._open_blocks[-1]:
            self._close(element)

    def _close(self, element: int) -> None:
        """Close an element and its open descendants. The body is never closed."""
        while element and self._open[-1] >= element:
            tag = self.tags[self._open.pop()]
            self._open_by_tag[tag].pop()
            if tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._block += 1
