"""Predefined report jobs that run each operator on a full stored corpus with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from tidetable.llm.bpe import BytePairCodec, encode_documents
from tidetable.llm.corpus import in_fold, text_or_empty, select_unique_documents
from tidetable.llm.exact_dedup import ascii_lower, find_exact_duplicates
from tidetable.llm.jaccard_join import find_similar_groups
from tidetable.llm.language_model import LanguageModel
from tidetable.llm.packing import pack_documents
from tidetable.llm.quality_classifier import QualityClassifier
from tidetable.llm.quality_rules import apply_quality_rules
from tidetable.llm.sharding import assign_shards
from tidetable.llm.toxicity import ToxicityModel
from tidetable.llm.vocabulary import read_ranks, resolve_tokenizer_file

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    codec = BytePairCodec(read_ranks(resolve_tokenizer_file(RANKS_FILE, tokenizer_dir)))
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), codec, round_trip=True
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def cotrained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with classifiers that are co-trained on the corpus and its labels."""
    docs = read_table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(docs, read_table(spark, data_dir, "labels"))
    return classifier.classify(docs, QUALITY_THRESHOLD)


def recurrent_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def stratified_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 16
) -> DataFrame:
    """Assign every document a shard and slot, stratified so that all shards have the same source distribution.

    Shards are balanced by row count, so adding a shard would redistribute rows across all of them.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    resized_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, n_shards)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        resized_shard,
        "source",
    )


def detect_toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity and list its toxic passages, using a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def apply_line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to every document's statistics and to its text after per-source boilerplate removal."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact duplicate is retained for every document, with a digest of the normalized text."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(ascii_lower(col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        select_unique_documents(docs).select("doc_id", digest), "doc_id"
    )


def build_packed_segments(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the segments produced by packing the documents into sequences of 1,024 tokens."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed document segments, with a checksum in place of their token ids."""
    segments = pack_documents(
        docs, resolve_tokenizer_file(TOKENIZER_FILE, tokenizer_dir), parse_special=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
