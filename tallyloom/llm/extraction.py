"""Extract the main text of web pages by matching each page against its site's induced wrapper.

The wrapper holds site-wide text statistics for every slot. The article is the container whose slots
have the most non-link, non-template text, so it is found even on a page dominated by comments.
"""

import re
from collections.abc import Iterator
from copy import copy
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyloom.llm.markup import (
    LAYOUT_TAGS,
    MAX_LINK_DENSITY,
    PROSE_TAGS,
    TEXT_NODE,
    Element,
    parse_html,
)
from tallyloom.llm.texts import map_text_slices
from tallyloom.llm.wrappers import (
    Wrapper,
    fallback_label,
    extract_host,
    is_fallback_label,
    learn_wrappers,
)
from tallyloom.operators.joins import lookup_join

# Weight of text found on every page of a site. Non-zero, as the pages may be duplicate articles.
STATIC_TEXT_WEIGHT = 0.1
# Minimum number of pages an article element must appear on to count as part of the site template.
MIN_PAGES_FOR_TEMPLATE = 4
# An element below this share of the article's text may be an insert, such as a byline or advert.
MINOR_CONTENT_RATIO = 0.15
# Score multiplier for each article signal: an ``article`` tag, and a nearby headline.
ARTICLE_BONUS = 3
# An element marked as boilerplate is treated as a layout frame if it contains the headline, most
# of the site's text, and more than this many non-link characters per page.
MIN_FRAME_CHARS = 200

# These tags are too generic for their elements to be classified by the tag's fallback node.
_CONTAINER_TAGS = LAYOUT_TAGS | {"ul", "ol"}
# Keywords in a class or id that indicate article content.
_CONTENT_NAME_PATTERN = re.compile(
    "abstract|body|caption|code|content|intro|lead|para|quote|summary|text|title"
)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. The text is empty for a null page or one without an article.
    ``wrappers`` is the output of :func:`learn_wrappers` and is learned from ``pages`` by default; a
    page without a known host is processed on its own. Duplicate rows are not deduplicated.
    """
    wrappers = learn_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = batch["wrapper"].dictionary_encode()
        templates = [
            Template(Wrapper.from_json(text)) for text in encoded.dictionary.to_pylist()
        ]
        texts = []
        for index, html in zip(encoded.indices.to_pylist(), batch["html"].to_pylist()):
            page = parse_html(html)
            template = Template(Wrapper.of(page)) if index is None else templates[index]
            texts.append(extract_page_text(page, template))
        return batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    schema = pages_with_host.select("page_id", "url", lit("").alias("text")).schema
    return map_text_slices(
        lookup_join(pages_with_host, wrappers, ["host"], "left"),
        extract_batch,
        schema,
        text="html",
    )


class Template:
    """A wrapper node with the text statistics of its slots aggregated across the site.

    ``prose`` counts the non-link characters in its own paragraphs, with static text down-weighted
    and nested containers excluded.
    """

    def __init__(self, wrapper: Wrapper):
        self.wrapper = wrapper
        self.children = {
            label: Template(child) for label, child in wrapper.children.items()
        }
        self.repeated = {
            label
            for group in wrapper.groups
            if group.repeated
            for label in group.labels
        }
        self.paragraphs = {
            label: child
            for label, child in self.children.items()
            if label.partition(".")[0] in PROSE_TAGS
            or (label in self.repeated and not child.children)
        }
        self.holds_headline = any(label.startswith("h1") for label in self.children)
        self.has_catch_all = any(
            is_fallback_label(label) or child.has_catch_all
            for label, child in self.children.items()
        )
        static_chars = (
            sum(wrapper.fixed.values()) * wrapper.pages if wrapper.pages > 1 else 0
        )
        self.fixed_chars = static_chars + sum(
            child.fixed_chars for child in self.children.values()
        )
        self.chars = wrapper.chars + sum(
            child.chars for child in self.children.values()
        )
        self.link_chars = wrapper.link_chars + sum(
            c.link_chars for c in self.children.values()
        )
        self.plain_chars_per_page = (self.chars - self.link_chars) / wrapper.pages
        self.prose = (
            wrapper.chars - wrapper.link_chars - (1 - STATIC_TEXT_WEIGHT) * static_chars
        )
        self.prose += sum(child.prose for child in self.paragraphs.values())

    def with_containers_of(self, page: "Template") -> "Template":
        """Return a copy with the same statistics and a node for each container in ``page``.

        A fallback node cannot distinguish the article container from an adjacent sidebar, but the
        page's own template can.
        """
        merged = copy(self)
        merged.children, merged.paragraphs = dict(self.children), dict(self.paragraphs)
        for label, child in page.children.items():
            if label in self.children:
                merged.children[label] = self.children[label].with_containers_of(child)
            elif label.partition(".")[0] in _CONTAINER_TAGS:
                merged.children[label] = child
                if label in page.paragraphs:
                    merged.paragraphs[label] = child
        return merged

    def label_of(self, element: Element) -> str:
        """Return a child's label if it has its own template node, otherwise its fallback label."""
        if element.label in self.children:
            return element.label
        is_container = any(child.label != TEXT_NODE for child in element.children)
        return fallback_label(element.tag, is_container, bool(element.furniture))

    def of_child(self, element: Element) -> "Template":
        """Return a child's template node or fallback node, building one if neither exists."""
        return self.children.get(self.label_of(element)) or Template(
            Wrapper.of(element)
        )

    def is_menu(self) -> bool:
        """Return whether the link density exceeds ``MAX_LINK_DENSITY``."""
        return self.link_chars > MAX_LINK_DENSITY * self.chars

    def is_record(self) -> bool:
        """Return whether the node has fixed fields, like a comment, and no repeats or headings."""
        has_heading = any(
            label.startswith(("h1", "h2", "h3")) for label in self.children
        )
        return len(self.wrapper.groups) > 1 and not self.repeated and not has_heading


class Match(NamedTuple):
    """A page element with its matching template node and its parent match."""

    element: Element
    template: Template
    parent: "Match | None" = None

    def children(self) -> Iterator["Match"]:
        """Yield a match for each child element, skipping text nodes."""
        for child in self.element.children:
            if child.label != TEXT_NODE:
                yield Match(child, self.template.of_child(child), self)

    def lies_in(self, template: Template) -> bool:
        """Return whether this element or one of its ancestors matches the given template node."""
        return self.template is template or bool(
            self.parent and self.parent.lies_in(template)
        )

    def article(self) -> "Match | None":
        """Return the closest ``article`` element among this element and its ancestors."""
        return (
            self
            if self.element.tag == "article"
            else self.parent and self.parent.article()
        )


def extract_page_text(page: Element, template: Template) -> str:
    """Return the article's text blocks in document order, one per line."""
    if template.has_catch_all:
        template = template.with_containers_of(Template(Wrapper.of(page)))
    root = Match(page, template)
    candidates = list(_boxes(root, template.plain_chars_per_page))
    best = max(
        (box for box in candidates if box.element.tag != "h1"), key=_score_container
    )
    article = _Article(best.article() or best, best)
    return "\n".join(
        text for part in article.parts(candidates) for text in article.blocks(part)
    )


def _boxes(match: Match, page_chars: float) -> Iterator[Match]:
    """Yield the candidate article containers and the headlines in document order."""
    yield match
    for child in match.children():
        element = child.element
        if element.has_headline:
            is_frame = child.template.plain_chars_per_page > max(
                MIN_FRAME_CHARS, page_chars / 2
            )
            eligible = is_frame or not element.furniture
        else:
            eligible = not element.furniture and element.tag not in PROSE_TAGS
        if eligible:
            yield from _boxes(child, page_chars)


def _score_container(box: Match) -> float:
    """Score a container by its mean ``prose`` per occurrence, boosted for each article signal."""
    element, template, parent = box
    near_headline = bool(
        parent and (element.has_headline or parent.template.holds_headline)
    )
    boilerplate = {
        child.element.label for child in box.children() if child.element.furniture
    }
    if template.has_catch_all:
        boilerplate.update(
            label for label, p in template.paragraphs.items() if p.wrapper.furniture
        )
    excluded_chars = sum(
        template.paragraphs[label].prose
        for label in boilerplate & template.paragraphs.keys()
    )
    signals = near_headline + (box.article() is not None)
    return (
        (template.prose - excluded_chars)
        / template.wrapper.occurrences
        * ARTICLE_BONUS**signals
    )


class _Article(NamedTuple):
    """The page ``region`` containing the article, and its top-scoring container, ``core``."""

    region: Match
    core: Match

    def parts(self, candidates: list[Match]) -> list[Match]:
        """Return the region and its repetitions, with the preceding headline and lead-in text."""
        region = self.region
        parts = [box for box in candidates if box.template is region.template]
        if region.parent is None or any(part.element.has_headline for part in parts):
            return parts
        siblings = list(region.parent.children())
        if region.parent.element.tag == "main" or any(
            s.element.tag == "h1" for s in siblings
        ):
            is_body = [s.element.tag == "h1" or self._continues(s) for s in siblings]
            is_text = [
                s.element.tag in PROSE_TAGS and not self._is_aside(s) for s in siblings
            ]
            body_range = range(
                is_body.index(True), len(is_body) - is_body[::-1].index(True)
            )
            parts = [siblings[i] for i in body_range if is_body[i] or is_text[i]]
        if any(part.element.has_headline for part in parts):
            return parts
        preceding = takewhile(
            lambda box: box.element is not parts[0].element, candidates
        )
        headlines = [
            b for b in preceding if b.element.tag == "h1" and not b.template.fixed_chars
        ]
        return [box for box in headlines if box.template.plain_chars_per_page][
            -1:
        ] + parts

    def blocks(self, match: Match) -> Iterator[str]:
        """Yield the text blocks of one article part, skipping embedded boilerplate."""
        element, template = match.element, match.template
        for child in element.children:
            if child.label == TEXT_NODE:
                yield child.text
                continue
            child_match = Match(child, template.of_child(child), match)
            if child.furniture == "header" and match.parent is not None:
                for headline in (
                    box for box in _boxes(child_match, 0) if box.element.tag == "h1"
                ):
                    yield from self.blocks(headline)
            elif not self._is_aside(child_match):
                yield from self.blocks(child_match)

    def _continues(self, sibling: Match) -> bool:
        """Return whether a sibling is the region, or has the same tag and name and enough text."""
        region_elem = self.region.element
        sibling_elem = sibling.element
        is_same_kind = (region_elem.tag, region_elem.name) == (
            sibling_elem.tag,
            sibling_elem.name,
        )
        has_enough_text = (
            sibling.template.prose >= MINOR_CONTENT_RATIO * self.region.template.prose
        )
        return sibling_elem is region_elem or (is_same_kind and has_enough_text)

    def _is_site_wide(self, template: Template) -> bool:
        """Return whether a node occurs in enough distinct articles to count as site template."""
        region_template = self.region.template
        pages_are_duplicates = 2 * region_template.fixed_chars > region_template.chars
        min_pages = max(MIN_PAGES_FOR_TEMPLATE, region_template.wrapper.pages / 2)
        return not pages_are_duplicates and template.wrapper.pages >= min_pages

    def _is_aside(self, match: Match) -> bool:
        """Return whether an element in the region is boilerplate, a menu, comment or insert."""
        element, template, parent = match
        if self.core.lies_in(template):
            return False
        if element.furniture or (element.tag == "article" and parent.article()):
            return True
        if element.tag in ("div", "section", "ul", "ol") and template.is_menu():
            return True
        if element.tag == "div" and parent.parent is None:
            return element.label not in parent.template.paragraphs
        return self._is_site_wide(template) and self._is_insert(match)

    def _is_insert(self, match: Match) -> bool:
        """Return whether a site-wide element is an insert. Plain paragraphs are always kept."""
        element, template, parent = match
        is_div = element.tag == "div"
        if not (is_div or element.name) or _CONTENT_NAME_PATTERN.search(element.name):
            return False
        if template.fixed_chars + template.link_chars >= template.chars:
            return element.tag in ("div", "p", "section")
        if template.children:
            return (
                is_div
                and element.label in parent.template.repeated
                and template.is_record()
            )
        is_minor = template.chars < MINOR_CONTENT_RATIO * self.region.template.chars
        return is_div and is_minor and element.name != ""
