"""Wrapper induction: infer each site's template as a union-free regular expression over tokens.

A wrapper is initialized from one page and aligned with further pages one at a time (Crescenzi,
Mecca and Merialdo, "RoadRunner", 2001). Tokens missing from one side become optional, repeated or
reordered tokens become a repeated group, and text that differs becomes a slot. Each label occurs
once per level, so alignment and matching take linear time, and wrappers can be tree-reduced.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, nullif, pmod, regexp_extract, xxhash64

from tallyloom.llm.markup import TEXT_NODE, Element, parse_html
from tallyloom.llm.texts import map_text_slices, iter_text_slices
from tallyloom.runtime import materialize_table

# Pruning keeps this many of a level's most frequent labels. The rest go into fallback branches.
MAX_BRANCHES = 200
# Maximum number of partial wrappers per host in the final merge stage.
MERGE_FAN_IN = 64

_WRAPPER_SCHEMA = pa.schema([("host", pa.string()), ("wrapper", pa.string())])


class LabelGroup(NamedTuple):
    """One factor of the expression. A group with several labels repeats, each label optional."""

    labels: frozenset[str]
    optional: bool
    repeated: bool


@dataclass(slots=True)
class Wrapper:
    """The expression for one element's children, with statistics for its text slot.

    ``fixed`` maps the digest of each text that appears on all of its ``pages`` to the text's length
    excluding links. ``furniture`` is true if every occurrence was marked as boilerplate.
    """

    pages: int = 1
    occurrences: int = 0
    chars: int = 0
    link_chars: int = 0
    furniture: bool = True
    fixed: dict[str, int] = field(default_factory=dict)
    groups: list[LabelGroup] = field(default_factory=list)
    children: dict[str, "Wrapper"] = field(default_factory=dict)

    @classmethod
    def of(cls, element: Element) -> "Wrapper":
        """Build a wrapper from a single page or one of its subtrees."""
        wrapper = cls()
        wrapper._add_occurrence(element)
        return wrapper

    def _add_occurrence(self, element: Element) -> None:
        groups = fold([child.label for child in element.children])
        self.groups = align(self.groups, groups) if self.occurrences else groups
        self.occurrences += 1
        self.furniture &= bool(element.furniture)
        for child in element.children:
            if child.label == TEXT_NODE:
                self.chars += len(child.text)
                self.link_chars += child.link_chars
                self.fixed[digest(child.text)] = len(child.text) - child.link_chars
            else:
                if child.label not in self.children:
                    self.children[child.label] = Wrapper()
                self.children[child.label]._add_occurrence(child)
        self._pool_rare_branches()

    def absorb(self, other: "Wrapper") -> "Wrapper":
        """Merge ``other`` into this wrapper in place, so that it matches the pages of both."""
        self.pages += other.pages
        self.occurrences += other.occurrences
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.furniture &= other.furniture
        self.fixed = {
            key: length for key, length in self.fixed.items() if key in other.fixed
        }
        self.groups = align(self.groups, other.groups)
        for label, child in other.children.items():
            existing = self.children.get(label)
            self.children[label] = existing.absorb(child) if existing else child
        self._pool_rare_branches()
        return self

    def _pool_rare_branches(self) -> None:
        """Merge the least frequent labels into fallback branches, preserving their text counts."""
        if len(self.children) <= 2 * MAX_BRANCHES:
            return
        ranked = sorted(
            self.children, key=lambda label: (-self.children[label].pages, label)
        )
        label_map = {}
        for label in ranked[MAX_BRANCHES:]:
            if not is_fallback_label(label):
                rare_child = self.children.pop(label)
                fallback = fallback_label(
                    label.partition(".")[0],
                    bool(rare_child.children),
                    rare_child.furniture,
                )
                existing = self.children.get(fallback)
                self.children[fallback] = (
                    existing.absorb(rare_child) if existing else rare_child
                )
                label_map[label] = fallback
        for fallback in set(label_map.values()):
            self.children[fallback]._limit_pages(self.pages)
        self.groups = _relabel(self.groups, label_map)

    def _limit_pages(self, max_pages: int) -> None:
        """Cap page counts at the parent's, since merged labels may count the same page twice."""
        if self.pages > max_pages:
            self.pages = max_pages
            for child in self.children.values():
                child._limit_pages(max_pages)

    def expression(self) -> str:
        """Format the wrapper as a human-readable regular expression."""
        factors = []
        for labels, optional, repeated in self.groups:
            terms = [
                (
                    label
                    if label == TEXT_NODE
                    else f"{label}[{self.children[label].expression()}]"
                )
                for label in sorted(labels)
            ]
            factor = terms[0] if len(terms) == 1 else f"({'? '.join(terms)}?)"
            factors.append(factor + ("", "?", "+", "*")[optional + 2 * repeated])
        return " ".join(factors)

    def to_json(self) -> str:
        """Serialize the wrapper to JSON that :meth:`from_json` can read."""

        def to_serializable(value: Wrapper | frozenset):
            if isinstance(value, frozenset):
                return sorted(value)
            return {name: getattr(value, name) for name in value.__slots__}

        return json.dumps(self, default=to_serializable, separators=(",", ":"))

    @classmethod
    def from_json(cls, json_str: str) -> "Wrapper":
        """Deserialize a wrapper written by :meth:`to_json`."""

        def from_dict(fields: dict) -> Wrapper:
            groups = [
                LabelGroup(frozenset(labels), *flags)
                for labels, *flags in fields["groups"]
            ]
            children = {
                label: from_dict(child) for label, child in fields["children"].items()
            }
            return cls(**fields | {"groups": groups, "children": children})

        return from_dict(json.loads(json_str))


def digest(text: str) -> str:
    """Return the 64-bit hex digest of a text block."""
    return xxhash.xxh3_64_hexdigest(text.encode())


def fallback_label(tag: str, is_container: bool, is_boilerplate: bool) -> str:
    """Return a tag's fallback label. Text, containers and boilerplate are scored separately."""
    return f"{tag}.<other {'furniture ' * is_boilerplate}{'box' if is_container else 'text'}>"


def is_fallback_label(label: str) -> bool:
    """Check whether a label came from :func:`fallback_label`. Page labels never contain spaces."""
    return ".<other " in label


def _relabel(groups: list[LabelGroup], label_map: dict[str, str]) -> list[LabelGroup]:
    """Rename labels, merging groups from a label's first to last use into one repeated group."""
    renamed = [
        {label_map.get(label, label) for label in group.labels} for group in groups
    ]
    last_position = {
        label: position for position, labels in enumerate(renamed) for label in labels
    }
    merged, start, end = [], 0, 0
    for position, labels in enumerate(renamed):
        end = max(end, *(last_position[label] for label in labels))
        if position == end:
            optional = all(group.optional for group in groups[start : end + 1])
            repeated = end > start or groups[start].repeated
            merged.append(
                LabelGroup(
                    frozenset().union(*renamed[start : end + 1]), optional, repeated
                )
            )
            start = end + 1
    return merged


def fold(labels: Sequence[str]) -> list[LabelGroup]:
    """Convert a label sequence to an expression.

    The span from a recurring label's first to its last occurrence becomes one repeated group.
    """
    last_position = {label: position for position, label in enumerate(labels)}
    groups, start, end = [], 0, 0
    for position, label in enumerate(labels):
        end = max(end, last_position[label])
        if position == end:
            groups.append(
                LabelGroup(frozenset(labels[start : end + 1]), False, end > start)
            )
            start = end + 1
    return groups


def align(left: list[LabelGroup], right: list[LabelGroup]) -> list[LabelGroup]:
    """Merge two expressions into one that matches every sequence matched by either."""
    if left == right:
        return left
    sides = left, right
    label_positions = [
        {label: i for i, g in enumerate(side) for label in g.labels} for side in sides
    ]
    merged, cursors = [], [0, 0]
    while cursors[0] < len(left) or cursors[1] < len(right):
        for side in (0, 1):
            while cursors[side] < len(sides[side]):
                if (
                    not label_positions[1 - side]
                    .keys()
                    .isdisjoint(sides[side][cursors[side]].labels)
                ):
                    break
                merged.append(sides[side][cursors[side]]._replace(optional=True))
                cursors[side] += 1
        if cursors[0] < len(left):
            ends = _find_aligned_segment_ends(sides, label_positions, cursors)
            segments = [
                side[start:end] for side, start, end in zip(sides, cursors, ends)
            ]
            groups = segments[0] + segments[1]
            labels = frozenset().union(*(group.labels for group in groups))
            optional = any(
                all(group.optional for group in segment) for segment in segments
            )
            merged.append(
                LabelGroup(
                    labels, optional, len(groups) > 2 or any(g.repeated for g in groups)
                )
            )
            cursors = ends
    return merged


def _find_aligned_segment_ends(
    sides: Sequence[list[LabelGroup]], label_positions: list[dict], starts: list[int]
) -> list[int]:
    """Find the ends of the shortest segments from ``starts`` sharing no label with later groups."""
    cursors = list(starts)
    ends = [starts[0] + 1, starts[1] + 1]
    while cursors != ends:
        side = 0 if cursors[0] < ends[0] else 1
        for label in sides[side][cursors[side]].labels:
            ends[1 - side] = max(
                ends[1 - side], label_positions[1 - side].get(label, -1) + 1
            )
        cursors[side] += 1
    return ends


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Learn one JSON-serialized ``wrapper`` per ``host`` from its pages (``url``, ``html``).

    Pages are aligned map-side, so only partial wrappers are shuffled. These are merged in two
    stages, the first one salted, so a host with a large share of the pages does not cause skew.
    """

    def align_pages(batch: pa.RecordBatch) -> pa.RecordBatch:
        by_host: dict[str, Wrapper] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            wrapper = Wrapper.of(parse_html(html))
            by_host[host] = (
                by_host[host].absorb(wrapper) if host in by_host else wrapper
            )
        return pa.record_batch(
            [list(by_host), [w.to_json() for w in by_host.values()]], _WRAPPER_SCHEMA
        )

    host_pages = pages.select(extract_host("url").alias("host"), "html").dropna()
    partial_wrappers = map_text_slices(
        host_pages, align_pages, "host string, wrapper string", text="html"
    )
    salted = partial_wrappers.repartition(
        "host", pmod(xxhash64("wrapper"), lit(MERGE_FAN_IN))
    )
    return materialize_table(
        _merge_within_partitions(_merge_within_partitions(salted).repartition("host"))
    )


def _merge_within_partitions(partial_wrappers: DataFrame) -> DataFrame:
    def merge_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in iter_text_slices(batches, "wrapper")
            for row in batch.to_pylist()
        )
        for host, host_rows in groupby(rows, lambda row: row["host"]):
            wrappers = (Wrapper.from_json(row["wrapper"]) for row in host_rows)
            yield pa.record_batch(
                [[host], [reduce(Wrapper.absorb, wrappers).to_json()]], _WRAPPER_SCHEMA
            )

    return partial_wrappers.sortWithinPartitions("host", "wrapper").mapInArrow(
        merge_by_host, partial_wrappers.schema
    )
