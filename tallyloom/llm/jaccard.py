"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple token orderings.

Under any global ordering of the shingles, the prefixes of two similar sets overlap. Each ordering
admits different false positives, so a pair is verified only if it passes under all of them (Rong et
al., "Efficient and Scalable Processing of String Similarity Join", 2013):

1. In hash order, prune documents whose prefix tokens are mostly unique. This removes most of them.
2. In ascending frequency order, bucket the remaining documents by prefix token to find candidates.
3. Under additional random orderings, require the prefixes of each candidate pair to overlap too.

Identical sets are joined once, as an equivalence *class* identified by its smallest ``doc_id``.
Nothing is capped or sampled; shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.components import connected_components
from tallyloom.llm.id_bitmaps import exclude_ids, filter_by_ids
from tallyloom.llm.shingles import PARITY_WORDS, ShingleSets, map_shingle_sets
from tallyloom.operators.joins import lookup_join, salted_join
from tallyloom.operators.ordering import dedup_by_key
from tallyloom.runtime import materialize_table

# Fraction of a set by which the prefilter extends the prefix, so common phrases alone do not pass.
SCREEN_MARGIN = Fraction(1, 5)
_POSTING_COLUMNS = ("size", "rest", "class_id", "parity")


@dataclass(frozen=True)
class JaccardConfig:
    """Documents match if the similarity of their ``width``-word shingle sets reaches ``threshold``.

    The other settings affect only performance: ``random_orders`` is the number of random orderings
    used for prefix filtering, and ``tile_rows`` is the tile size used to split large buckets.
    """

    width: int = 5
    threshold: float = 0.8
    random_orders: int = 2
    tile_rows: int = 256

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold lies in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of tokens a matching set can be missing, plus one."""
        return size + (-size * self.ratio.numerator) // self.ratio.denominator + 1

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with ``overlap`` common tokens meet the threshold."""
        union = size + other_size - overlap
        return overlap * self.ratio.denominator >= union * self.ratio.numerator


@dataclass(frozen=True)
class JaccardIndex:
    """Precomputed tables for the similarity join over a corpus.

    ``members`` has each document's ``doc_id``, ``n_shingles`` and ``class_id``. ``sets`` has the
    shingles and prefixes of the candidate classes. ``postings`` is an inverted index of their rare
    prefix tokens, with the set's suffix length from that token on (``rest``) and its ``parity``.
    """

    rule: JaccardConfig
    members: DataFrame
    sets: DataFrame
    postings: DataFrame

    def links(self) -> DataFrame:
        """Return all matching class pairs: ``class_id``, the greater ``other_id``, and ``jaccard``.

        Pairs grow quadratically with near-duplicate group size; :meth:`components` avoids listing them.
        """
        return self._verify(
            self._open_pairs(self.postings.withColumn("group", col("class_id")))
        )

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each one matches.

        Exact duplicates are counted without expanding pairs, so this costs the same as :meth:`links`.
        """
        class_sizes = self.members.dropna(subset="class_id").groupBy("class_id").count()
        symmetric_links = self.links().select(
            stack(lit(2), "class_id", "other_id", "other_id", "class_id")
        )
        neighbour_sizes = symmetric_links.toDF("class_id", "other_id").join(
            class_sizes.toDF("other_id", "count"), "other_id"
        )
        by_class = class_sizes.union(
            neighbour_sizes.select(*class_sizes.columns)
        ).groupBy("class_id")
        counts = materialize_table(by_class.agg((F.sum("count") - 1).alias("n_links")))
        with_counts = lookup_join(
            self.members, counts.filter("n_links > 0"), ["class_id"], "left"
        )
        return with_counts.fillna(0, "n_links")

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest ``doc_id`` in each one's component.

        Two likely candidates per posting connect most of a group. A second pass checks only pairs
        that are still in different groups, so the cost is linear in the number of near-duplicates.
        """
        groups = connected_components(
            self._verify(self._likely_pairs()).drop("jaccard")
        )
        pairs = self._open_pairs(
            _map_to_roots(self.postings, "class_id", groups, "group")
        )
        cross_group_links = _map_to_roots(
            self._verify(pairs), "class_id", groups, "class_id"
        )
        merged_groups = connected_components(
            _map_to_roots(cross_group_links, "other_id", groups, "other_id").drop(
                "jaccard"
            )
        )
        grouped_members = _map_to_roots(
            self.members, "class_id", groups, "component_id"
        )
        return _map_to_roots(
            grouped_members, "component_id", merged_groups, "component_id"
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each posting with its bucket's representative set and its predecessor by size."""
        posting = struct(*_POSTING_COLUMNS)
        representative = max_by(posting, struct(col("rest") / col("size"), "class_id"))
        buckets = self.postings.groupBy("token").agg(
            count("*").alias("rows"), representative.alias("leader")
        )
        bucketed = _join_buckets(
            self.postings, materialize_table(buckets.filter("rows > 1"))
        )
        # Odd and even tokens partition their buckets differently, which connects the tiles.
        tile = pmod(
            xxhash64("class_id", col("token").bitwiseAND(1)), self._tiles("rows")
        )
        neighbour = lag(posting).over(
            Window.partitionBy("token", tile).orderBy(posting)
        )
        candidates = bucketed.withColumn("other", array("leader", neighbour))
        return self._feasible(candidates.withColumn("other", explode("other")))

    def _open_pairs(self, grouped_postings: DataFrame) -> DataFrame:
        """Return all feasible pairs that share a bucket but not a ``group``.

        Only sets outside a bucket's largest group are on the probe side. Both sides are tiled to
        limit skew, so no join key has much more than ``tile_rows`` rows on either side.
        """
        grouped_postings = materialize_table(grouped_postings)
        group_sizes = grouped_postings.groupBy("token", "group").count()
        buckets = group_sizes.groupBy("token").agg(
            F.sum("count").alias("rows"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            max_by("group", struct("count", "group")).alias("largest"),
        )
        bucketed = _join_buckets(
            grouped_postings, materialize_table(buckets.filter("outsiders > 0"))
        )

        def assign_tiles(
            df: DataFrame, count_col: str, other_count_col: str
        ) -> DataFrame:
            other_tiles = explode(sequence(lit(0), self._tiles(other_count_col) - 1))
            tile = pmod(xxhash64("class_id"), self._tiles(count_col))
            return df.select(
                "*",
                tile.alias(f"{count_col}_tile"),
                other_tiles.alias(f"{other_count_col}_tile"),
            )

        join_keys = ["token", "rows_tile", "outsiders_tile"]
        probe_df = assign_tiles(
            bucketed.filter("group != largest"), "outsiders", "rows"
        )
        index_df = assign_tiles(bucketed, "rows", "outsiders").select(
            *join_keys, struct(*_POSTING_COLUMNS, "group").alias("other")
        )
        pairs = probe_df.join(index_df, join_keys).filter(
            "other.group = largest or other.group > group"
        )
        return self._feasible(pairs)

    def _tiles(self, count_col: str) -> Column:
        return ceil(col(count_col) / self.rule.tile_rows)

    def _feasible(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that could match if this were their first common token.

        The parity bitmaps prune similar pairs that fall short of the threshold, inside the join.
        """
        parity_diffs = (
            col("parity")[i].bitwiseXOR(col("other.parity")[i])
            for i in range(PARITY_WORDS)
        )
        max_matched_tokens = (
            col("size") + col("other.size") - sum(map(bit_count, parity_diffs))
        )
        max_overlap = least("rest", "other.rest", shiftright(max_matched_tokens, 1))
        pairs = pairs.filter(
            self.rule.is_met(max_overlap, col("size"), col("other.size"))
        )
        id_cols = "class_id", "other.class_id"
        ordered = pairs.select(
            least(*id_cols).alias("class_id"), greatest(*id_cols).alias("other_id")
        )
        return ordered.filter("class_id != other_id").distinct()

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Apply the prefix filter under each random ordering, then compare the full sets."""
        pairs = materialize_table(pairs)
        paired_ids = pairs.select(explode(array(*pairs.columns)).alias("doc_id"))
        sets = filter_by_ids(
            self.sets.withColumn("doc_id", col("class_id")), paired_ids
        )
        size = col("size")
        other_size = col("other_size")
        prefix_cols = [name for name in sets.columns if name.startswith("prefix_")]
        candidates = _join_shingle_sets(
            pairs, sets.select("class_id", "size", *prefix_cols)
        )
        for name in prefix_cols:
            max_suffix_length = greatest(
                size - F.size(name), other_size - F.size(f"other_{name}")
            )
            max_overlap = (
                F.size(array_intersect(name, f"other_{name}")) + max_suffix_length
            )
            candidates = candidates.filter(
                self.rule.is_met(max_overlap, size, other_size)
            )
        with_shingles = _join_shingle_sets(
            candidates.select(*pairs.columns),
            sets.select("class_id", "size", "shingles"),
        )
        # Emit the overlap from a generator so the intersection is not recomputed inside the filter.
        overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
        with_overlap = with_shingles.withColumn("shared", explode(array(overlap)))
        jaccard = col("shared") / (size + other_size - col("shared"))
        links = with_overlap.filter(self.rule.is_met(col("shared"), size, other_size))
        return links.select(*pairs.columns, jaccard.alias("jaccard"))


def build_jaccard_index(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> JaccardIndex:
    """Build the similarity join index over the full text of every document.

    A text with no words matches nothing. Rows that share an id are treated as one document, using
    the greatest of their texts. A row with a null id matches nothing and has a null class.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    members = _build_members(docs, config)

    def compute_set_columns(sets: ShingleSets) -> dict:
        lengths = config.prefix_length(sets.sizes)
        prefixes = {
            f"prefix_{order}": sets.reordered(order).heads(lengths) for order in orders
        }
        base_columns = {
            "size": sets.sizes,
            "parity": sets.parities(),
            "shingles": sets.heads(sets.sizes),
        }
        return base_columns | prefixes

    orders = range(1, config.random_orders + 1)
    array_cols = ["parity", "shingles", *(f"prefix_{order}" for order in orders)]
    schema_fields = ["size long", *(f"{name} array<long>" for name in array_cols)]
    candidates = filter_by_ids(docs, _prefilter_candidates(docs, members, config))
    sets = map_shingle_sets(
        candidates, config.width, compute_set_columns, ", ".join(schema_fields)
    )
    sets = materialize_table(sets.withColumnRenamed("doc_id", "class_id"))
    return JaccardIndex(config, members, sets, _build_frequency_postings(sets, config))


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged, plus all null-id rows."""
    components = build_jaccard_index(docs, config).components()
    return exclude_ids(
        deduplicate_by_id(docs), components.filter("doc_id != component_id")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each id. Only rows with duplicate ids are shuffled."""
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = counts.filter("count > 1").select("doc_id")
    if duplicate_ids.count() == 0:
        return docs
    unique_df, duplicate_df = (
        lookup_join(docs, duplicate_ids, ["doc_id"], how) for how in ("anti", "semi")
    )
    return unique_df.union(
        dedup_by_key(duplicate_df, ["doc_id"], ["text"], keep="last")
    )


def _build_members(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    def compute_digests(sets: ShingleSets) -> dict:
        return {"n_shingles": sets.sizes, "digest": sets.fingerprints()}

    digests = materialize_table(
        map_shingle_sets(
            docs, config.width, compute_digests, "n_shingles long, digest binary"
        )
    )
    classes = digests.groupBy("digest").agg(
        count("*").alias("rows"), F.min("doc_id").alias("first")
    )
    duplicate_digests = materialize_table(classes.filter("rows > 1").drop("rows"))
    is_duplicate = (col("n_shingles") > 0) & (col("first") < col("doc_id"))
    class_id = when(is_duplicate, col("first")).otherwise(col("doc_id"))
    members = lookup_join(digests, duplicate_digests, ["digest"], "left")
    return materialize_table(
        members.select("doc_id", "n_shingles", class_id.alias("class_id"))
    )


def _prefilter_candidates(
    docs: DataFrame, members: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return the classes whose extended hash-order prefix shares enough tokens with other prefixes.

    If every prefix omits at most the fraction ``suffix_ratio`` of its set, the prefixes of a
    matching pair overlap in at least the fraction ``threshold - suffix_ratio`` of either set.
    """
    suffix_ratio = max(config.ratio - SCREEN_MARGIN, Fraction(0))

    def compute_prefixes(sets: ShingleSets) -> dict:
        suffix_length = sets.sizes * suffix_ratio.numerator // suffix_ratio.denominator
        return {"prefix": sets.heads(sets.sizes - suffix_length)}

    representatives = exclude_ids(docs, members.filter("doc_id != class_id"))
    prefixes = map_shingle_sets(
        representatives, config.width, compute_prefixes, "prefix array<long>"
    )
    by_token = prefixes.select("doc_id", explode("prefix").alias("token")).groupBy(
        "token"
    )
    token_counts = by_token.agg(
        count("*").alias("rows"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        token_counts.filter("rows = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    classes = members.filter("doc_id = class_id and n_shingles > 0").join(
        unique_counts, "doc_id", "left"
    )
    size = col("n_shingles")
    margin = config.ratio - suffix_ratio
    suffix_length = call_function(
        "div", size * suffix_ratio.numerator, lit(suffix_ratio.denominator)
    )
    shared_count = size - suffix_length - zeroifnull("private")
    candidates = classes.filter(
        shared_count * margin.denominator >= size * margin.numerator
    )
    return candidates.select("doc_id")


def _build_frequency_postings(sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Index prefixes in exact frequency order. Unique tokens count toward a prefix but get no posting."""
    tokens = sets.select("class_id", "size", explode("shingles").alias("token"))
    frequencies = tokens.groupBy("token").agg(count("*").alias("rows"))
    shared_tokens = _join_buckets(
        tokens, materialize_table(frequencies.filter("rows > 1"))
    )
    frequency_window = Window.partitionBy("class_id").orderBy(
        desc("rows"), desc("token")
    )
    ranked = shared_tokens.withColumn(
        "rest", row_number().over(frequency_window).cast("long")
    )
    in_prefix = config.is_met(col("rest"), col("size"), col("rest"))
    postings = ranked.filter(in_prefix).drop("rows")
    return materialize_table(
        postings.join(sets.select("class_id", "parity"), "class_id")
    )


def _join_shingle_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join both sets' columns to each pair. Adaptive query execution handles skewed classes."""
    other_sets = sets.toDF("other_id", *(f"other_{name}" for name in sets.columns[1:]))
    return pairs.join(sets, "class_id").join(other_sets, "other_id")


def _join_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    return salted_join(df, buckets, ["token"], counts=buckets.select("token", "rows"))


def _map_to_roots(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of each row's ``node_col``."""
    joined = lookup_join(
        df, roots.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")
