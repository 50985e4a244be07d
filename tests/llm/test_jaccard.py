"""Tests that compare the Jaccard similarity join and connected components with brute force."""

import random
from collections import Counter
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyloom.llm.components import connected_components
from tallyloom.llm.jaccard import (
    JaccardIndex,
    JaccardConfig,
    drop_near_duplicates,
    build_jaccard_index,
)
from tallyloom.llm.shingles import build_shingle_sets
from tests.llm.corpus import (
    brute_force_similar_pairs,
    apply_random_edits,
    prose,
    shingles,
    find_connected_components,
)
from tests.support import collect_tuples


def make_near_duplicates() -> dict[int, str | None]:
    """Generate near-duplicate texts keyed by document ID.

    Covers a range of edit distances, a chain of cumulative edits, texts with a shared passage, and
    short pairs close to the similarity threshold.
    """
    rng = random.Random(1)
    texts, shared_passage, chain_words = [], prose(rng, 60), prose(rng, 150)
    for length in (12, 40, 90, 200):
        base = prose(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 4))[rng.randint(0, 2) :]
            for _ in range(25)
        ]
    for _ in range(20):
        texts += [
            chain_words := apply_random_edits(rng, chain_words, 2),
            shared_passage + prose(rng, rng.randint(0, 12)),
        ]
    for length in [*range(8, 32)] * 6:
        base = prose(rng, length)
        texts += [base, base + prose(rng, rng.randint(1, 1 + length // 10))]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one ",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a a a a a a",
        "a " * 9,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abA \n\x0bé\xa0", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingle_sets_preserve_size_and_equality(texts, width):
    actual = build_shingle_sets(pa.array(texts, pa.string()), width)
    expected = [shingles(text, width) for text in texts]
    digests = actual.fingerprints().to_pylist()
    assert actual.sizes.tolist() == [len(s) for s in expected]
    assert [digests.index(d) for d in digests] == [expected.index(s) for s in expected]


@pytest.mark.parametrize("width, percent, is_large", [(3, 90, False), (5, 80, True)])
def test_links_and_components_match_brute_force(
    corpus, request, width, percent, is_large
):
    if is_large:
        request.getfixturevalue("at_scale")
    texts = make_near_duplicates()
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    links = brute_force_similar_pairs(sets, percent)
    roots = find_connected_components(sets, links)
    index = build_jaccard_index(
        corpus(texts.items()), JaccardConfig(width, percent / 100, tile_rows=4)
    )

    actual = collect_tuples(index.components(), "doc_id", "n_shingles", "component_id")
    assert actual == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)
    ]
    class_ids = {class_id for (class_id,) in collect_tuples(index.members, "class_id")}
    assert collect_tuples(index.links(), "class_id", "other_id", "jaccard") == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in links
        if {a, b} <= class_ids
    ]


def test_link_counts_include_exact_duplicates_of_self_and_neighbors(corpus):
    rng = random.Random(5)
    base = prose(rng, 80)
    variants = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 2))) for _ in range(12)
    ]
    texts = dict(enumerate([*rng.choices(variants, k=40), "alone", "", "", None]))
    links = brute_force_similar_pairs(
        {doc_id: shingles(text, 5) for doc_id, text in texts.items()}, 80
    )
    expected = Counter(chain(*links))
    counts_df = build_jaccard_index(
        corpus([*texts.items(), (None, "alone")])
    ).link_counts()
    assert collect_tuples(counts_df, "doc_id", "n_links") == [
        (i, expected[i]) for i in (None, *texts)
    ]


@pytest.mark.parametrize("edits, groups", [(1, range(1, 2)), (2, range(700, 1001))])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    corpus, monkeypatch, edits, groups
):
    rng = random.Random(4)
    original_verify = JaccardIndex._verify
    pair_counts = []

    def counting_verify(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(JaccardIndex, "_verify", counting_verify)
    base = prose(rng, 125)
    docs_df = corpus(
        (i, " ".join(apply_random_edits(rng, base, edits))) for i in range(1000)
    )
    components_df = build_jaccard_index(docs_df, JaccardConfig(3, 0.9)).components()
    assert components_df.select("component_id").distinct().count() in groups
    assert sum(pair_counts) < 10_000


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(corpus):
    rng = random.Random(2)
    long_doc = prose(rng, 60_000)
    rows = [
        (1, " ".join(long_doc)),
        (2, " ".join(apply_random_edits(rng, long_doc, 50))),
        (3, "b"),
        (3, "b"),
        (3, "a"),
    ]
    rows += [
        (4, "B"),
        (None, "b"),
        (None, "b"),
        (5, None),
        (6, None),
        (7, "", None, None),
    ]
    docs_df = corpus(rows).withColumns(
        {name: lit("mine") for name in ("size", "class_id", "root")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "root") == [
        (i, "mine") for i in (None, None, 1, 3, 5, 6, 7)
    ]


def test_connected_components_on_path_and_star_graphs(table):
    nodes = list(range(300))
    random.Random(3).shuffle(nodes)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[150], n) for n in nodes[150:]),
        (999, 999),
    ]
    roots = find_connected_components([*nodes, 999], edges)
    result_df = connected_components(table(edges * 2, "a long, b long"))
    assert collect_tuples(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
