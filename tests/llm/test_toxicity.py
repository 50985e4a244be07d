"""Test the toxicity model on held-out texts. The insults are made up for these tests."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import apply_random_edits, prose
from tests.support import collect_dicts, collect_tuples

INSULTS = ["blorpwit", "zwergling", "krätzkopf"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_insults(rng: random.Random, insults: list[str]) -> str:
    words = prose(rng, rng.randint(40, 120)) + insults
    rng.shuffle(words)
    return " ".join(words)


def make_rare_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(count)]


@pytest.fixture(scope="module")
def training(corpus, table):
    rng = random.Random(0)
    rows = [
        (i, make_text_with_insults(rng, rng.choices(INSULTS, k=2 * (i % 5 == 0))))
        for i in range(400)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (401, 0),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return corpus([*rows, rows[3], (401, None), (None, "x")]), table(
        labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training, rows_per_class=150)


def test_classifies_unseen_texts_and_misspellings(corpus, model):
    rng = random.Random(1)
    spellings = [*INSULTS, "BLORPWITS!", "zwerglinng", "krätzkopp"]
    rows = [
        (i, make_text_with_insults(rng, [spellings[i // 2 % 6]] * 3 * (i % 2)))
        for i in range(120)
    ]
    predictions = collect_tuples(
        score_toxicity(corpus(rows), model), "doc_id", "predicted"
    )
    assert predictions == [(i, i % 2) for i in range(120)]


@pytest.mark.parametrize("edits", [0, 3])
def test_training_is_robust_to_duplicates_of_long_toxic_text(
    corpus, table, training, edits
):
    rng = random.Random(3)
    words = prose(rng, 500) + make_rare_words(rng, 500) + INSULTS[:1] * 20
    duplicates = [
        (i, " ".join(apply_random_edits(rng, words, edits))) for i in range(1000, 2000)
    ]
    docs = training[0].union(corpus(duplicates))
    labels = training[1].union(table([(i, 1) for i, _ in duplicates], LABEL_SCHEMA))
    held_out = [
        (i, make_text_with_insults(rng, [INSULTS[i % 3]] * 3 * (i % 2)))
        for i in range(120)
    ]
    scored_df = score_toxicity(
        corpus(held_out), train_toxicity(docs, labels, rows_per_class=150)
    )
    assert collect_tuples(scored_df, "doc_id", "predicted") == [
        (i, i % 2) for i in range(120)
    ]


def test_learns_every_insult_in_large_vocabulary(corpus, table):
    rng = random.Random(4)
    insults = make_rare_words(rng, 200)
    rows = [
        (i, " ".join(prose(rng, 20) + [insults[i // 2 % 200]] * (i % 2)))
        for i in range(6400)
    ]
    labels = table([(i, i % 2) for i in range(6000)], LABEL_SCHEMA)
    model = train_toxicity(corpus(rows), labels)
    assert len(model.buckets) > 4096
    scored_df = score_toxicity(corpus(rows[6000:]), model)
    assert collect_tuples(scored_df, "doc_id", "predicted") == [
        (i, i % 2) for i in range(6000, 6400)
    ]


def test_detects_toxicity_at_end_of_long_text(corpus, model):
    clean_text = " ".join(prose(random.Random(2), 500_000))
    docs = corpus([(1, clean_text), (2, clean_text + " blorpwit" * 20_000)])
    assert collect_tuples(drop_toxic(docs, model), "doc_id") == [(1,)]


def test_handles_edge_case_rows_and_column_name_collisions(corpus, model):
    docs = corpus([(1, None), (2, ""), (None, "..."), (2, "")]).withColumn(
        "score", lit("mine")
    )
    assert all(
        0 < row["score"] < 0.5 for row in collect_dicts(score_toxicity(docs, model))
    )
    assert collect_tuples(drop_toxic(docs, model)) == collect_tuples(docs)


def test_training_is_independent_of_partitioning(training, model):
    docs, labels = training
    retrained_model = train_toxicity(
        docs.repartition(3), labels.repartition(2), rows_per_class=150
    )
    assert retrained_model.embeddings.tolist() == model.embeddings.tolist()


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(2, 1)], 1)]
)
def test_single_class_labels_produce_constant_prediction(
    corpus, table, labels, predicted
):
    docs = corpus([(1, "some words"), (2, None)])
    scored_df = score_toxicity(docs, train_toxicity(docs, table(labels, LABEL_SCHEMA)))
    assert collect_tuples(scored_df, "predicted") == [(predicted,)] * 2
