"""Text cleaning, term counting and TF-IDF weighting.

Operators take tokens as an array column, produced by a tokeniser in
:mod:`tallyloom.functions.text`, and stop words as a table with the column ``word``. Term counts are
partially aggregated before the shuffle, so very frequent terms do not cause skew.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    to_json,
    trunc,
    year,
)

from tallyloom.functions.numeric import ratio_or_zero
from tallyloom.functions.stemming import stem_words
from tallyloom.functions.text import ascii_words, lowered_words
from tallyloom.functions.vectors import sparse_vector
from tallyloom.operators.joins import (
    balanced_join,
    lookup_join,
    null_safe_join,
    shuffle_join,
)
from tallyloom.operators.ordering import row_index, top_k
from tallyloom.operators.relational import unnest
from tallyloom.runtime import (
    bounded_tasks,
    fits_broadcast,
    materialize,
    get_shuffle_partitions,
)

MAX_INLINE_STOP_WORDS = 5_000
TOKENS_PER_TASK = 500_000
TEXT_BYTES_PER_TASK = 8_000_000
# Round weights to this many decimals when ranking, so summation order cannot affect ties.
TIE_DECIMALS = 9


def drop_stop_words(
    df: DataFrame,
    words: str,
    stop_words: DataFrame,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove stop words from an array column, preserving order and duplicates.

    Up to ``max_inline`` stop words are inlined in the plan as a hash set, which avoids a shuffle.
    Longer lists are applied with a join.
    """
    stop_list = [
        row.word for row in stop_words.select("word").dropna().take(max_inline + 1)
    ]
    if len(stop_list) <= max_inline:
        return df.withColumn(words, F.filter(words, lambda word: ~word.isin(stop_list)))
    tokens = (
        df.select(words).distinct().withColumn("word", explode(array_distinct(words)))
    )
    doc_hash = sha2(to_json(words), 256)
    matches = lookup_join(
        tokens.select(doc_hash.alias("_text"), "word"),
        stop_words,
        ["word"],
        "left_semi",
    )
    doc_stops = materialize(
        matches.groupBy("_text").agg(collect_list("word").alias("_stops"))
    )
    filtered = F.filter(
        words, lambda word: ~array_contains("_stops", word).eqNullSafe(True)
    )
    joined = lookup_join(df.withColumn("_text", doc_hash), doc_stops, ["_text"], "left")
    return joined.withColumn(words, filtered).drop("_text", "_stops")


def _drop_stop_terms(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    return lookup_join(
        counts, stop_words.select(col("word").alias("term")), ["term"], "left_anti"
    )


def clean_text(df: DataFrame, text: str, stop_words: DataFrame) -> DataFrame:
    """Add ``cleaned_text``: the lowercased a-z tokens without stop words, joined by spaces."""
    words = drop_stop_words(
        df.withColumn("_words", lowered_words(text)), "_words", stop_words
    )
    return words.withColumn("cleaned_text", array_join("_words", " ")).drop("_words")


def stem_corpus(df: DataFrame, text: str, stop_words: DataFrame) -> DataFrame:
    """Tokenise the text, remove stop words, then add the Porter stems as ``stems``."""
    words = drop_stop_words(
        df.withColumn("stems", ascii_words(text)), "stems", stop_words
    )
    return words.withColumn("stems", stem_words("stems"))


def word_frequencies(
    df: DataFrame, terms: str, stop_words: DataFrame, by: str, k: int = 200
) -> DataFrame:
    """Return the ``k`` most frequent terms per ``scope``: ``all`` and each non-null ``by``."""
    tokens = unnest(
        df.withColumn("scope", col(by).cast("string")), ["scope"], terms, "term"
    )
    counts = _drop_stop_terms(tokens.groupBy("scope", "term").count(), stop_words)
    scope_counts = (
        counts.withColumn("scope", explode(array_compact(array(lit("all"), "scope"))))
        .groupBy("scope", "term")
        .agg(F.sum("count").alias("occurrences"))
    )
    top = top_k(scope_counts, [desc("occurrences"), "term"], k, ["scope"])
    return top.select("scope", "position", "term", "occurrences")


def build_vocabulary(df: DataFrame, terms: str, max_features: int = 1500) -> DataFrame:
    """Return the top ``max_features`` terms by ``occurrences``, indexed alphabetically from 0."""
    counts = (
        unnest(df, (), terms, "term")
        .groupBy("term")
        .agg(count("*").alias("occurrences"))
    )
    top = counts.orderBy(desc("occurrences"), "term").limit(max_features)
    entries = top.select(
        sort_array(collect_list(struct("term", "occurrences"))).alias("all")
    )
    indexed = entries.select(posexplode("all").alias("term_index", "entry"))
    return materialize(indexed.select("entry.term", "term_index", "entry.occurrences"))


def _count_terms(
    df: DataFrame, keys: Sequence[str], terms: str, vocabulary: DataFrame
) -> DataFrame:
    """Count vocabulary terms per document.

    Shuffling whole documents moves far fewer rows than shuffling tokens, and later per-document
    steps reuse the partitioning. Those steps hold one row per token, so partitions are sized by
    token count rather than bytes.
    """
    token_count = df.select(F.sum(F.size(terms))).first()[0] or 0
    num_tasks = bounded_tasks(df.sparkSession, token_count, TOKENS_PER_TASK)
    documents = df.select(*keys, terms)
    can_broadcast = fits_broadcast(vocabulary)
    if can_broadcast:
        tokens = unnest(documents.repartition(num_tasks, *keys), keys, terms, "term")
        tokens = null_safe_join(tokens, broadcast(vocabulary), ["term"])
    else:
        # This join shuffles the tokens by term, so repartition by document afterwards.
        tokens = balanced_join(
            unnest(documents, keys, terms, "term"), vocabulary, ["term"], num_tasks
        )
        tokens = tokens.repartition(num_tasks, *keys)
    counts = tokens.groupBy(*keys, *vocabulary.columns)
    counts = counts.agg(count("*").cast("int").alias("term_count"))
    # Shuffled tokens arrive in any order; sort to keep per-document float sums deterministic.
    return counts if can_broadcast else counts.sortWithinPartitions(*keys, "term")


def bag_of_words(
    df: DataFrame, id_col: str, terms: str, vocabulary: DataFrame
) -> DataFrame:
    """Return ``term_index`` and ``term_count`` for each vocabulary term in each document."""
    return _count_terms(df, [id_col], terms, vocabulary.select("term", "term_index"))


def add_sparse_features(
    df: DataFrame, entries: DataFrame, id_col: str, value: str, size: int
) -> DataFrame:
    """Add the MLlib sparse vector ``features``, built from ``(id, term_index, value)`` rows.

    Rows without entries get a zero vector.
    """
    num_tasks = bounded_tasks(df.sparkSession, entries.count(), TOKENS_PER_TASK)
    cells = entries.repartition(num_tasks, id_col).groupBy(
        id_col, col("term_index").alias("index")
    )
    cells = cells.agg(F.sum(value).cast("double").alias("value"))
    sorted_cells = sort_array(collect_list(struct("index", "value"))).alias("_cells")
    joined = shuffle_join(
        df.repartition(num_tasks, id_col),
        cells.groupBy(id_col).agg(sorted_cells),
        [id_col],
        "left",
    )
    vector = sparse_vector(size, coalesce("_cells", array()))
    return joined.withColumn("features", vector).drop("_cells")


def fit_tfidf(
    df: DataFrame,
    terms: str,
    stop_words: DataFrame,
    min_df: int = 1,
    max_df: float = 1.0,
) -> DataFrame:
    """Return the vocabulary with each term's ``doc_frequency`` and smoothed ``idf``.

    Keeps terms that occur in at least ``min_df`` documents and in at most the fraction ``max_df``
    of all documents, including empty ones.
    """
    doc_count = df.count()
    doc_frequency = col("doc_frequency")
    counts = (
        df.select(explode(array_distinct(terms)).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("doc_frequency"))
        .filter(doc_frequency.between(min_df, int(doc_count * Fraction(str(max_df)))))
    )
    idf = log((1 + doc_count) / (1 + doc_frequency)) + 1
    return materialize(_drop_stop_terms(counts, stop_words).withColumn("idf", idf))


def tfidf(
    df: DataFrame, keys: Sequence[str], terms: str, vocabulary: DataFrame
) -> DataFrame:
    """Return one row per document and vocabulary term, with its L2-normalised TF-IDF ``weight``.

    ``keys`` identify a document and may include extra columns to pass through.
    """
    raw_weight = col("term_count") * col("idf")
    norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(*keys)))
    return (
        _count_terms(df, keys, terms, vocabulary)
        .withColumn("weight", raw_weight / norm)
        .drop("idf")
    )


def tfidf_search(
    documents: DataFrame, queries: DataFrame, id_col: str, query: str, k: int = 100
) -> DataFrame:
    """Return each query's top ``k`` documents by cosine ``score``, using :func:`tfidf` weights."""
    query_weights = materialize(
        queries.select(query, "term", col("weight").alias("_wanted"))
    )
    scores = (
        lookup_join(documents.select(id_col, "term", "weight"), query_weights, ["term"])
        .groupBy(query, id_col)
        .agg(F.sum(col("weight") * col("_wanted")).alias("score"))
    )
    top = top_k(scores, [F.round("score", TIE_DECIMALS).desc(), id_col], k, [query])
    return top.select(query, "position", id_col, "score")


def join_group_columns(weights: DataFrame, groups: DataFrame, id_col: str) -> DataFrame:
    """Join stored ``weights`` or scores to ``groups`` by document id, bounding partition size."""
    num_tasks = bounded_tasks(weights.sparkSession, weights.count(), TOKENS_PER_TASK)
    return shuffle_join(
        *(df.repartition(num_tasks, id_col) for df in (weights, groups)), [id_col]
    )


def repartition_by_text_length(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """Repartition stored documents by id, sized by text bytes, before exploding them to tokens."""
    total_bytes = df.select(F.sum(octet_length(text))).first()[0] or 0
    return df.repartition(
        bounded_tasks(df.sparkSession, total_bytes, TEXT_BYTES_PER_TASK), id_col
    )


def compute_group_centroids(
    weights: DataFrame, sizes: DataFrame, group: str
) -> DataFrame:
    """Compute ``mean_weight`` per group and term.

    ``sizes`` lists the groups to include and the ``size`` of each.
    """
    sums = weights.groupBy(group, "term").agg(F.sum("weight").alias("_sum"))
    mean = (col("_sum") / col("size")).alias("mean_weight")
    return lookup_join(sums, sizes, [group]).select(group, "term", mean, "size")


def get_top_centroid_terms(centroids: DataFrame, group: str, k: int = 50) -> DataFrame:
    """Return the ``k`` highest-weighted terms of each centroid."""
    top = top_k(
        centroids, [F.round("mean_weight", TIE_DECIMALS).desc(), "term"], k, [group]
    )
    return top.select(group, "position", "term", "mean_weight", "size")


def compute_pairwise_cosine(
    centroids: DataFrame, groups: DataFrame, group: str
) -> DataFrame:
    """Compute the full cosine similarity matrix between the centroids of ``groups``.

    Pairs with no shared terms get 0. Products are computed only for shared terms in the upper
    triangle, and partially aggregated before the shuffle. Each term has at most one entry per
    group, and the partition count grows with the vocabulary.
    """
    indexed_groups = row_index(groups.select(group), [group], name="_a")
    norms = centroids.groupBy(group).agg(
        sqrt(F.sum(col("mean_weight") ** 2)).alias("_length")
    )
    normalized = lookup_join(
        centroids, materialize(norms.join(indexed_groups, group)), [group]
    )
    normalized = materialize(
        normalized.select(
            "term", "_a", ratio_or_zero("mean_weight", "_length").alias("_x")
        )
    )
    num_tasks = bounded_tasks(
        normalized.sparkSession, normalized.count(), TOKENS_PER_TASK
    )
    upper_triangle = (
        normalized.repartition(
            max(num_tasks, get_shuffle_partitions(normalized.sparkSession)), "term"
        )
        .groupBy("term")
        .agg(collect_list(struct("_a", "_x")).alias("_entries"))
        .select("_entries", inline("_entries"))
        .select("_a", "_x", inline("_entries").alias("_b", "_y"))
        .filter(col("_a") <= col("_b"))
        .groupBy(array("_a", "_b").alias("_pair"))
        .agg(F.sum(col("_x") * col("_y")).alias("cosine"))
    )
    all_pairs = (
        indexed_groups.toDF(f"{group}_a", "_a")
        .withColumn(
            "_b", explode(sequence(lit(1).cast("long"), lit(indexed_groups.count())))
        )
        .join(indexed_groups.toDF(f"{group}_b", "_b"), "_b")
        .withColumn("_pair", sort_array(array("_a", "_b")))
    )
    matrix = all_pairs.join(upper_triangle, "_pair", "left").fillna(0.0, "cosine")
    return matrix.select(f"{group}_a", f"{group}_b", "cosine")


def find_trending_terms(
    df: DataFrame, day: str, terms: str, stop_words: DataFrame, k: int = 20
) -> DataFrame:
    """Return each month's top ``k`` terms by gain in document share on the prior calendar month."""
    month = col("month_start")
    documents = df.select(trunc(day, "month").alias("month_start"), terms).dropna(
        subset="month_start"
    )
    # Append a null sentinel term so the same aggregation also counts documents per month.
    terms_with_sentinel = array_append(array_distinct(terms), lit(None).cast("string"))
    counts = materialize(
        documents.select(month, explode(terms_with_sentinel).alias("term"))
        .groupBy(month, "term")
        .agg(count("*").alias("mentions"))
    )
    term_window = Window.partitionBy("term").orderBy(year(month) * 12 + F.month(month))
    previous_mentions = F.max("mentions").over(term_window.rangeBetween(-1, -1))
    totals = counts.filter(col("term").isNull()).select(
        month, col("mentions").alias("_texts"), previous_mentions.alias("_texts_before")
    )
    terms_by_month = _drop_stop_terms(counts.dropna(subset="term"), stop_words)
    with_previous = terms_by_month.withColumn(
        "_before", coalesce(previous_mentions, lit(0))
    )
    current, previous = (
        col(name).cast("decimal(18,0)") for name in ("mentions", "_before")
    )
    exact_gain = current * col("_texts_before") - previous * col("_texts")
    # The totals have one row per calendar month, so they are safe to broadcast.
    gains = with_previous.join(broadcast(totals), "month_start").withColumn(
        "_gain", exact_gain
    )
    return top_k(
        gains.filter(col("_gain") > 0), [desc("_gain"), "term"], k, [month]
    ).select(
        month,
        "position",
        "term",
        "mentions",
        (col("mentions") / col("_texts")).alias("share"),
        (col("_before") / col("_texts_before")).alias("previous_share"),
        (col("_gain").cast("double") / col("_texts") / col("_texts_before")).alias(
            "gain"
        ),
    )
