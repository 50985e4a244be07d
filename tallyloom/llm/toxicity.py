"""Train a toxicity classifier on labeled documents and score a corpus with it.

Words are represented as bags of character n-grams, so a misspelled or inflected insult shares
embeddings with the spellings seen in training. Scores depend only on the text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, xxhash64, zeroifnull

from tallyloom.llm.jaccard import deduplicate_by_id
from tallyloom.llm.subwords import (
    NgramBags,
    SubwordModel,
    build_ngram_bags,
    hash_subwords,
    train,
)
from tallyloom.llm.texts import (
    map_text_slices,
    lengths_to_offsets,
    mix_hash64,
    segment_prefix_indices,
    split_words,
    make_text_udf,
    window_hashes,
)
from tallyloom.operators.joins import unskewed_lookup_join
from tallyloom.runtime import materialize_table, spread

# Feature selection: an n-gram gets an embedding if its rate in toxic texts exceeds MIN_LIFT times
# its rate in clean texts, and the likelihood-ratio statistic (G-test) is at least MIN_EVIDENCE.
MIN_LIFT = 3
MIN_EVIDENCE = 10
# Each word expands to about 20 n-grams, so these tasks use smaller slices than the default.
SLICE_BYTES = 512 * 1024
# MinHash LSH: texts are duplicates if their signatures match in any band. Identical texts always
# match. The match probability is 99.8% at a Jaccard similarity of 0.8, and 0.1% at 0.2.
SHINGLE_WORDS = 5
LSH_BANDS = 20
HASHES_PER_BAND = 6


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 5000,
    seed: int = 0,
) -> SubwordModel:
    """Train a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Exact and near duplicates with the same label count as one example. Otherwise, ordinary words in
    a heavily duplicated text would be learned as toxic. Training uses the full text of at most
    ``rows_per_class`` examples per class, sampled by id hash and reweighted to the original class
    distribution. Feature selection, which has no cap on the number of n-grams, and bag construction
    run on the executors.

    Null ids and labels are ignored. An id with conflicting labels is treated as toxic, and an id
    with several texts uses the lexicographically greatest. If there are no toxic examples, the
    model classifies every text as clean.
    """
    examples = (
        labels.filter(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    examples = _deduplicate_examples(docs, examples)
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    if 1 not in class_sizes:
        return SubwordModel.accepting_all()
    sample_order = xxhash64("doc_id", lit(seed)), "doc_id"
    clean_ids, toxic_ids = (
        examples.filter(col("toxic") == label)
        .orderBy(*sample_order)
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    sample = sampled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    sample = materialize_table(spread(sample))
    buckets = _select_predictive_buckets(sample)
    bags, classes = _collect_bags(sample, buckets)
    weights = (
        np.array([class_sizes[label] for label in classes])
        / np.bincount(classes)[classes]
    )
    return train(buckets, bags, classes, weights, seed=seed)


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Every row is scored on its full text. Null or empty text gets the same score as a text with no
    predictive n-grams. Existing columns with these two names are replaced.
    """
    scored = docs.withColumn("score", _make_scoring_udf(model)("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_make_scoring_udf(model)("text") < threshold)


def _make_scoring_udf(model: SubwordModel):
    return make_text_udf(
        lambda texts: pa.array(model.probabilities(texts)), "double", SLICE_BYTES
    )


def _deduplicate_examples(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Keep the examples that have no exact or near duplicate with the same label and a lower id."""

    def explode_bands(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.select(["doc_id", "toxic"]).take(
            np.tile(np.arange(len(batch)), LSH_BANDS)
        )
        return rows.append_column(
            "band", pa.array(_compute_band_hashes(batch["text"]).ravel())
        )

    texts = docs.select("doc_id", "text").dropna(subset="doc_id")
    labeled_docs = deduplicate_by_id(unskewed_lookup_join(texts, examples, ["doc_id"]))
    schema = f"{labeled_docs.select('doc_id', 'toxic').schema.toDDL()}, band long"
    bands = map_text_slices(labeled_docs, explode_bands, schema, size=SLICE_BYTES)
    band_min_ids = bands.groupBy("toxic", "band").agg(F.min("doc_id").alias("doc_id"))
    deduped = (
        band_min_ids.groupBy("doc_id", "toxic")
        .count()
        .filter(col("count") == LSH_BANDS)
    )
    return materialize_table(deduped.drop("count"))


def _compute_band_hashes(texts: pa.Array) -> np.ndarray:
    """Return an LSH hash per band (row) and text (column). Texts without words hash identically."""
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    non_empty = lengths > 0
    shingle_counts = np.maximum(lengths[non_empty] - SHINGLE_WORDS + 1, 1)
    windows = window_hashes(words.hashes(), words.offsets, SHINGLE_WORDS)
    shingles = windows[
        segment_prefix_indices(words.offsets[:-1][non_empty], shingle_counts)
    ]
    starts = lengths_to_offsets(shingle_counts)[:-1]
    multipliers = (
        mix_hash64(np.arange(1, LSH_BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
    )
    bands = np.repeat(multipliers[:LSH_BANDS, None], len(texts), axis=1)
    for band, band_multipliers in zip(bands, multipliers.reshape(LSH_BANDS, -1)):
        for multiplier in band_multipliers:
            band[non_empty] = mix_hash64(
                band[non_empty] + np.minimum.reduceat(shingles * multiplier, starts)
            )
    return bands.view(np.int64)


def _select_predictive_buckets(sample: DataFrame) -> np.ndarray:
    """Select n-gram buckets significantly associated with toxicity. A word counts once per text."""

    def count_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        subwords = hash_subwords(batch["text"])
        text_idx, word_idx, _ = subwords.word_counts()
        buckets, bucket_idx = np.unique(subwords.buckets, return_inverse=True)
        columns = {"bucket": buckets}
        for label, name in enumerate(("clean", "toxic")):
            doc_freq = np.bincount(
                word_idx, batch["toxic"].to_numpy()[text_idx] == label
            )
            columns[name] = np.bincount(bucket_idx, doc_freq[subwords.entries]).astype(
                float
            )
        return pa.record_batch(columns)

    counts = map_text_slices(
        sample,
        count_buckets,
        "bucket int, clean double, toxic double",
        size=SLICE_BYTES,
    )
    counts = materialize_table(
        counts.groupBy("bucket").sum("clean", "toxic").toDF(*counts.columns)
    )
    clean_total, toxic_total = counts.select(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return np.array([], np.int32)
    pooled_rate = (col("clean") + col("toxic")) / (clean_total + toxic_total)
    rates = {"clean": col("clean") / clean_total, "toxic": col("toxic") / toxic_total}
    g_statistic = 2 * sum(
        col(c) * zeroifnull(log(rate / pooled_rate)) for c, rate in rates.items()
    )
    predictive = counts.filter(
        (rates["toxic"] > MIN_LIFT * rates["clean"]) & (g_statistic >= MIN_EVIDENCE)
    )
    return np.sort(predictive.select("bucket").toArrow()["bucket"].to_numpy())


def _collect_bags(
    sample: DataFrame, buckets: np.ndarray
) -> tuple[NgramBags, np.ndarray]:
    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = build_ngram_bags(batch["text"], buckets)
        list_arrays = [
            pa.ListArray.from_arrays(bags.offsets, v) for v in (bags.grams, bags.shares)
        ]
        return pa.record_batch(
            [batch["doc_id"], batch["toxic"], *list_arrays],
            ["doc_id", "toxic", "grams", "shares"],
        )

    label_schema = sample.select("doc_id", "toxic").schema.toDDL()
    schema = f"{label_schema}, grams array<long>, shares array<double>"
    table = (
        map_text_slices(sample, featurize, schema, size=SLICE_BYTES)
        .toArrow()
        .sort_by("doc_id")
    )
    grams = table["grams"].combine_chunks()
    shares = table["shares"].combine_chunks()
    bags = NgramBags(
        grams.offsets.to_numpy(), grams.values.to_numpy(), shares.values.to_numpy()
    )
    return bags, table["toxic"].to_numpy()
