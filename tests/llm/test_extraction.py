"""Tests for wrapper induction and article extraction on synthetic sites with different templates."""

import random
import re
import string
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyloom.llm.extraction import Template, extract_main_text, extract_page_text
from tallyloom.llm.markup import parse_html
from tallyloom.llm.wrappers import MAX_BRANCHES, Wrapper, align, fold
from tests.llm.corpus import prose
from tests.support import collect_tuples

SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1>
        <p>{note}</p></header>{body}<footer>{note}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{note}</p></aside>""",
    "named": """<div class="cookieBanner">{note}</div><div class="page has-sidebar">
        <div id="nav">{menu}</div><div class="post"><h1>{title}</h1>{body}
        <div class="ad-slot">{note}</div></div><div class="sidebar"><p>{note}</p></div></div>
        <form><label>Mail</label></form>""",
    "opaque": """<div class="k1">{menu}</div><div class="k2"><p>We use cookies.</p></div>
        <div class="k3"><h1>{title}</h1><div class="k4">{body}<p class="k9">Subscribe today.</p>
        <div class="k8">{menu}</div></div><div class="k5"><h3>Replies</h3>{comments}</div></div>
        <div class="k6"><p>{note}</p></div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div>{note}</div>""",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{note}<tr><td>All ours.</table>",
    "inserts": """<div class="with-sidebar"><article><h1>{title}</h1><div class="q1">{note}</div>
        {body}<div class="q2">{comments}</div></article></div>""",
    "lines": """<table><tr><td><a href="/">{note}</a><td>{title}<br>{lines}<td>{note}</table>""",
    "boxes": """{menu}<div class="w"><h1>{title}</h1>{boxes}</div>
        <div class="v">{comments}</div>""",
    "sections": """<div><h1>{title}</h1>{sections}<div>{comments}</div></div><p>{note}</p>""",
    "flat": """{menu}<div>{note}</div><h1>{title}</h1>{body}<div class="z">{note}</div>""",
}


def make_site_pages(template_name: str, num_pages: int) -> list[tuple[str, str]]:
    """Generate ``(html, expected_text)`` pairs. The first has a short article and long comments."""
    rng = random.Random(template_name)

    def make_line(num_words: int) -> str:
        return " ".join(prose(rng, num_words))

    pages = []
    for page_index in range(num_pages):
        title = make_line(5)
        blocks = (
            [make_line(50) for _ in range(rng.randint(2, 6))]
            if page_index
            else [make_line(6)]
        )
        blocks.append("Every article ends like this.")
        replies = [make_line(40) for _ in range(rng.randint(0, 4) if page_index else 5)]
        body_html = SITE_TEMPLATES[template_name].format(
            title=title,
            body="".join(f"<p>{block}</p>" for block in blocks),
            lines="<br><br>".join(blocks),
            boxes="".join(f'<div class="u">{block}</div>' for block in blocks),
            sections="".join(
                f"<section><{'pre' if n % 2 else 'p'}>{block}</section>"
                for n, block in enumerate(blocks)
            ),
            menu="<ul>"
            + "".join(f'<li><a href="/">{make_line(2)}</a>' for _ in range(5))
            + "</ul>",
            note=make_line(12),
            comments="".join(
                f"<div><b>{make_line(1)}</b><p>{reply}</p></div>" for reply in replies
            ),
        )
        pages.append(
            (
                f"<html><head><title>t</title></head><body>{body_html}",
                "\n".join([title, *blocks]),
            )
        )
    return pages


def add_synthetic_ids(
    pages: list[tuple[str, str]], tag_pattern: str
) -> list[tuple[str, str]]:
    """Replace the attributes of each opening tag matching ``tag_pattern`` with a random ``id``."""
    rng = random.Random(0)

    def with_random_id(match: re.Match) -> str:
        tag = match[0].strip("<>").split()[0]
        return f'<{tag} id="{"".join(rng.choices(string.ascii_lowercase, k=12))}">'

    return [(re.sub(tag_pattern, with_random_id, html), text) for html, text in pages]


def find_mismatched_pages(pages: list[tuple[str, str]]) -> list[int]:
    parsed = [parse_html(html) for html, _ in pages]
    template = Template(reduce(Wrapper.absorb, map(Wrapper.of, parsed)))
    return [
        i
        for i, page in enumerate(parsed)
        if extract_page_text(page, template) != pages[i][1]
    ]


def extract_single_page(html: str | None) -> str:
    page = parse_html(html)
    return extract_page_text(
        page, Template(Wrapper.from_json(Wrapper.of(page).to_json()))
    )


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><p>b</p><footer>c</footer>",
        "<h1>d</h1><hr><pre>e</pre><p>f<p>g<footer>c",
    ]
    wrapper = reduce(Wrapper.absorb, (Wrapper.of(parse_html(page)) for page in pages))
    assert wrapper.expression() == "h1[#text] pre[#text]? p[#text]+ footer[#text]"
    assert wrapper.children["footer"].fixed and not wrapper.children["h1"].fixed


@settings(deadline=None)
@given(st.lists(st.text("abcde", max_size=6), min_size=1, max_size=5))
def test_aligned_expression_matches_every_sequence(sequences):
    groups = reduce(align, map(fold, sequences))
    pattern = "".join(
        f"[{''.join(labels)}]{{{int(not optional)},{'' if repeated else 1}}}"
        for labels, optional, repeated in groups
    )
    assert all(re.fullmatch(pattern, sequence) for sequence in sequences)
    assert sum(len(group.labels) for group in groups) == len(set("".join(sequences)))


def test_extracts_exact_article_text_for_all_templates(table, at_scale):
    pages = [
        (name, *page) for name in SITE_TEMPLATES for page in make_site_pages(name, 12)
    ]
    rows = [
        (i, f"https://{name}.example.org/{i}", html)
        for i, (name, html, _) in enumerate(pages)
    ]
    result_df = extract_main_text(
        table(rows, "page_id long, url string, html string").repartition(5)
    )
    assert collect_tuples(result_df, "page_id", "text") == [
        (i, page[2]) for i, page in enumerate(pages)
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><p> a&amp;lt;\n<b>b</b>c &#233;<p>d<br>e</article>",
            "a&lt; bc é\nd\ne",
        ),
        ('<P title="x>y">1 < 2<script>"</p>"</script><!-- <p>no --> ok', "1 < 2 ok"),
        ("<p>a <button>Buy <b>now</b></button>b<span hidden>c</span><style>", "a b"),
        (
            "<article><h2>a</h2><ul><li>b<li>b</ul><table><tr><td>c<td>d</table>",
            "a\nb\nb\nc\nd",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        (
            '<h1>a</h1><main><div class="n-1"><p>b</div><div class="n-2"><p>c</div></main>',
            "a\nb\nc",
        ),
        ("just text", "just text"),
        ("<p>&#" + "1" * 5000 + ";", "�"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<p>word</p>" * 50_000, "\n".join(["word"] * 50_000)),
    ],
    ids=range(10),
)
def test_handles_malformed_and_edge_case_html(html, text):
    assert extract_single_page(html) == text


def test_wrapper_size_is_bounded_without_losing_page_text():
    pages = [
        parse_html(f'<div class="{chr(0x4E00 + i)}"><p>text {i}</p></div>')
        for i in range(1000)
    ]
    wrapper = reduce(Wrapper.absorb, map(Wrapper.of, pages))
    template = Template(wrapper)
    assert len(wrapper.children) <= 2 * MAX_BRANCHES
    assert [extract_page_text(page, template) for page in pages] == [
        f"text {i}" for i in range(1000)
    ]


def test_extracts_articles_from_large_site_with_unique_paragraph_ids(table):
    pages = add_synthetic_ids(make_site_pages("opaque", 3000), "(?<!</b>)<p>")
    rows = [
        (i, f"https://large.example.org/{i}", html) for i, (html, _) in enumerate(pages)
    ]
    result_df = extract_main_text(
        table(rows, "page_id long, url string, html string").repartition(5)
    )
    assert sum(
        text == pages[i][1] for i, text in collect_tuples(result_df, "page_id", "text")
    ) == len(pages)


def test_pooling_rare_labels_preserves_counts_within_and_across_pages():
    sizes = [1000, *[3] * 500]
    pages = add_synthetic_ids(
        [('<p>abc <a href="/">de</a>' * size, "") for size in sizes], "<p>"
    )
    wrapper = reduce(
        Wrapper.absorb, (Wrapper.of(parse_html(html)) for html, _ in pages)
    )
    template = Template(wrapper)
    branches = wrapper.children.values()
    assert (template.chars, template.link_chars) == (6 * sum(sizes), 2 * sum(sizes))
    assert sum(branch.occurrences for branch in branches) == sum(sizes)
    assert max(branch.pages for branch in branches) <= len(sizes)
    assert sorted(label for g in wrapper.groups for label in g.labels) == sorted(
        wrapper.children
    )
    assert len(branches) <= 2 * MAX_BRANCHES


def test_pooling_rare_container_labels_does_not_change_extracted_text(monkeypatch):
    pages = [
        parse_html(html)
        for html, _ in add_synthetic_ids(
            make_site_pages("opaque", 600), '<div class="k[45]">'
        )
    ]
    pooled = Template(reduce(Wrapper.absorb, map(Wrapper.of, pages)))
    monkeypatch.setattr("tallyloom.llm.wrappers.MAX_BRANCHES", 2 * len(pages))
    unpooled = Template(reduce(Wrapper.absorb, map(Wrapper.of, pages)))
    assert all(
        extract_page_text(page, pooled) == extract_page_text(page, unpooled)
        for page in pages
    )


def test_excludes_comments_marked_by_unique_reply_ids():
    page_template = '<div class="a"><p class="b">Story {0}</div><div class="c"><p>Long, long reply {0}</div>'
    pages = add_synthetic_ids(
        [(page_template.format(i), f"Story {i}") for i in range(600)], "<p>"
    )
    assert not find_mismatched_pages(
        [(html.replace('id="', 'id="reply-'), text) for html, text in pages]
    )


def test_preserves_text_of_edge_case_and_duplicate_rows(table):
    duplicates = [
        (4, "http://copies.example.org/", "<article><p>Same story.</p></article>")
    ] * 6
    rows = [
        (None, "no url", "<p>a"),
        (1, None, "<p>b"),
        (2, "http://a.example/", None),
        (3, "", ""),
    ]
    pages_df = table(rows + duplicates, "page_id long, url string, html string")
    result_df = extract_main_text(
        pages_df.withColumns({"text": lit(0), "host": lit(0)})
    )
    expected = [(None, "a"), (1, "b"), (2, ""), (3, ""), *[(4, "Same story.")] * 6]
    assert collect_tuples(result_df, "page_id", "text") == expected
