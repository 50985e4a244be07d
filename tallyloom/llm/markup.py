"""Lenient HTML parser that builds a tree of block elements and their text blocks."""

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

TEXT_NODE = "#text"
MAX_DEPTH = 100
# Text with a higher fraction of its characters inside links is classified as a menu.
MAX_LINK_DENSITY = 0.7

# Block elements for prose and for page layout. All other elements are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption address".split()
)
LAYOUT_TAGS = frozenset(
    """article aside caption center details dialog div fieldset footer form header hgroup main menu
    nav section summary table tbody td tfoot th thead tr""".split()
)
BREAK_TAGS = frozenset("body br head hr html".split())
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion
    foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(script|style|title|noscript|template|textarea|select|svg|iframe)(?=[\s>])[^>]*+
      (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
# Classes such as "has-sidebar" describe the page layout, not the element they are set on.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class TextBlock(NamedTuple):
    """Text between two block boundaries, with the number of its characters that are inside links."""

    text: str
    link_chars: int
    label: str = TEXT_NODE
    has_headline: bool = False

    @property
    def is_menu(self) -> bool:
        """Whether the text is mostly links."""
        return self.link_chars > MAX_LINK_DENSITY * len(self.text)


@dataclass(slots=True)
class Element:
    """A block element. ``furniture`` is the tag or keyword that marks it as boilerplate, if any."""

    tag: str
    name: str = ""
    furniture: str = ""
    children: list["Element | Block"] = field(default_factory=list)
    label: str = ""
    has_headline: bool = False

    def close(self) -> None:
        """Compute the label used to align pages, and whether the element contains the headline."""
        self.has_headline = self.tag == "h1" or any(
            child.has_headline for child in self.children
        )
        self.label = f"{self.tag}.{self.name}" if self.name else self.tag
        if self.label in ("div", "section", "table", "tr") and self.children:
            # Distinguish unnamed containers by their first child, and cells by their column index.
            first_child = self.children[0]
            child_label = (
                "#menu"
                if first_child.label == TEXT_NODE and first_child.is_menu
                else first_child.label
            )
            self.label = ".".join([self.tag, *child_label.split(".")[:3]])
        if self.tag == "tr":
            for position, cell in enumerate(
                c for c in self.children if c.label != TEXT_NODE
            ):
                cell.label += f".{position}"


def parse_html(page: str | None) -> Element:
    """Parse a possibly malformed page, stripping scripts, styles, comments and inline markup.

    Elements nested deeper than ``MAX_DEPTH`` become children of their ancestor at that depth.
    """
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(page or "")
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.add_text(text)
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(parts[-1])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("page")]
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.muting: list[str] = []

    def add_text(self, text: str) -> None:
        if not self.muting:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
            self.parts.append(text)
            self.link_chars += len(text) * self.in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self.open[-1].tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in tags_to_close
            ):
                self.open.pop().close()
            element = Element(tag, *_classify_element(tag, attributes))
            self.open[min(len(self.open), MAX_DEPTH) - 1].children.append(element)
            self.open.append(element)
        elif tag in BREAK_TAGS:
            self._end_block()
        elif self.muting[-1:] == [tag] or (
            not self.muting and _suppresses_text(tag, attributes)
        ):
            self.muting.append(tag)
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self._end_block()
            self.in_link = False
            if self.open[-1].tag == tag or any(
                e.tag == tag for e in self.open[-MAX_DEPTH:]
            ):
                while (element := self.open.pop()).tag != tag:
                    element.close()
                element.close()
        elif self.muting[-1:] == [tag]:
            self.muting.pop()
        elif tag == "a":
            self.in_link = False

    def finish(self) -> Element:
        self._end_block()
        for element in reversed(self.open):
            element.close()
        return self.open[0]

    def _end_block(self) -> None:
        self.muting.clear()
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.open[-1].children.append(
                    TextBlock(text, min(self.link_chars, len(text)))
                )
            self.parts, self.link_chars = [], 0


def _suppresses_text(tag: str, attributes: str) -> bool:
    check_attributes = tag in ("span", "small", "ins") or (
        tag == "a" and "class" in attributes
    )
    return bool(_classify_element(tag, attributes if check_attributes else "")[1])


def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    boilerplate_marker = tag if tag in BOILERPLATE_TAGS else ""
    if not attributes:
        return "", boilerplate_marker
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Numbers in an id, and long or suffixed numbers in a class, are usually page or item counters.
    name = re.sub(r"\d{3,}|[-_]\d+", "", attrs.get("class", ""))
    name = name or re.sub(r"\d", "", attrs.get("id", ""))
    hints = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    keywords = BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", hints)))
    )
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        boilerplate_marker = "hidden"
    elif keywords and not boilerplate_marker and tag not in ("h1", "main"):
        boilerplate_marker = min(keywords)
    return "-".join(name.split())[:80], boilerplate_marker
