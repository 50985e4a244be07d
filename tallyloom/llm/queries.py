"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    sequence,
    sha2,
    size,
    transform,
)

from tallyloom.llm import mixing, packing, pivot_search, quality, secret_scan, toxicity
from tallyloom.llm.extraction import extract_main_text
from tallyloom.llm.jaccard import JaccardConfig, build_jaccard_index
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.subwords import SubwordModel
from tallyloom.llm.token_ledger import TokenLedger
from tallyloom.llm.tokenizing import tokenizer_path
from tallyloom.runtime import materialize_table, new_scratch_path
from tallyloom.sources.tables import load_table

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


def embedding_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five inner product matches for every 50th embedding, excluding itself.

    Components are quantized to units of 1/256.
    """
    vectors_df = load_table(spark, folder, "embeddings").select(
        "vec_id", pivot_search.quantize("embedding", 256).alias("vector")
    )
    index = pivot_search.build_index(vectors_df)
    return pivot_search.search(index, index.table.filter("vec_id % 50 = 0"), k=5)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    plan_df = plan_source_mix(load_table(spark, folder, "documents"))
    exploded_df = plan_df.withColumn("rows", explode(sequence(lit(1), "rows")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return exploded_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs_df = load_table(spark, folder, "documents")
    scored_df = toxicity.score_toxicity(
        docs_df, fit_toxicity_model(spark, docs_df, folder)
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest that shuffles the documents into 40 shards balanced by row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = load_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(materialize_table(manifest_df), NUM_SHARDS).select(
        *manifest_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_token_totals(
    spark: SparkSession,
    folder: str,
    ledger_path: str | None = None,
    batch_id: str = "documents",
) -> DataFrame:
    """Upsert the documents into the token ledger as one batch and return the updated totals."""
    ledger = TokenLedger(spark, ledger_path or new_scratch_path(spark, "token-ledger"))
    ledger.upsert(
        batch_id, load_table(spark, folder, "documents"), tokenizer_path(TOKENIZER_FILE)
    )
    return ledger.totals()


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts per kind.

    ``base_sha256`` is a digest of the pattern-matched spans only.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    docs_df = load_table(spark, folder, "documents")
    return secret_scan.find_secrets(docs_df, whole_matches=True).select(
        "doc_id",
        *map(count_secrets, secret_scan.SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    index = build_jaccard_index(
        load_table(spark, folder, "documents"), JaccardConfig(width=3, threshold=0.9)
    )
    return index.components().select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and the results of rules calibrated per language."""
    signals_df = materialize_table(
        quality.compute_quality_signals(load_table(spark, folder, "documents"))
    )
    calibration_df = quality.calibrate_thresholds(
        signals_df, load_table(spark, folder, "labels")
    )
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results_df = quality.apply_rules(signals_df, calibration_df)
    return results_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "failed_rules"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(load_table(spark, folder, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed 1,024-token training sequences."""
    return build_packing_manifest(load_table(spark, folder, "documents"))


def fit_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, folder: str
) -> SubwordModel:
    """Train a toxicity model on ``docs_df`` and the folder's labels, excluding the 20% holdout."""
    return toxicity.train_toxicity(
        docs_df, load_table(spark, folder, "labels").filter(~_is_holdout())
    )


def plan_source_mix(docs_df: DataFrame) -> DataFrame:
    """Plan a data mix that assigns ``SOURCE_WEIGHTS`` to the sorted sources round-robin."""
    return mixing.plan_mix(
        docs_df, mixing.assign_round_robin_weights(docs_df, SOURCE_WEIGHTS)
    )


def build_packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Pack document chunks, replacing their token ids with a checksum to avoid shuffling them."""
    chunks_df = packing.chunk_documents(
        docs_df, tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(checksums_df, SEQUENCE_LENGTH)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
