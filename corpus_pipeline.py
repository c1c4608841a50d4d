"""Pipeline that turns raw documents into packed training sequences.

Filters out low-quality and toxic documents, removes exact and near duplicates, then packs the rest.
Each stage takes the previous stage's output and the corpus directory, whose ``documents`` and
``labels`` tables are used to train the two filters. Every stage except the last preserves its input
columns, including any extra ones.

Null text is treated as empty in all stages, and long text is never truncated. The filters score each
row independently. From deduplication onward, rows with the same ID count as one document, and rows
with a null ID are dropped. Empty input produces empty output.

Unless the session configures the Arrow batch size, the stages reduce it to fit on small executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tidetable.llm.corpus import deduplicate_by_id, text_or_empty
from tidetable.llm.exact_dedup import find_exact_duplicates
from tidetable.llm.jaccard_join import find_similar_groups
from tidetable.llm.jobs import (
    QUALITY_THRESHOLD,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    read_table,
)
from tidetable.llm.packing import pack_documents
from tidetable.llm.plans import TempTables, join_by_id, get_small_batch_settings
from tidetable.llm.quality_classifier import QualityClassifier
from tidetable.llm.toxicity import ToxicityModel
from tidetable.llm.vocabulary import resolve_tokenizer_file
from tidetable.plans.materialize import materialize
from tidetable.session import overridden


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier scores below the threshold."""
    _use_small_batches(spark)
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        QualityClassifier.fit(corpus, labels).scores()["score"] >= QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose passage-based toxicity score is at or above the threshold."""
    _use_small_batches(spark)
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(
        ToxicityModel.fit(corpus, labels).assess(text_or_empty())["score"]
        < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the largest ID in each group."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each group."""
    _use_small_batches(spark)
    return _exclude_documents(
        docs, find_similar_groups(docs).filter("doc_id != component_id")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each chunk with its token IDs and their checksum."""
    _use_small_batches(spark)
    chunks = pack_documents(docs, resolve_tokenizer_file(TOKENIZER_FILE))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with overridden(spark, get_small_batch_settings(spark)), TempTables(
        spark
    ) as temp_tables:
        for _, stage in filter_stages:
            docs = temp_tables.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _use_small_batches(spark: SparkSession) -> None:
    for key, value in get_small_batch_settings(spark).items():
        spark.conf.set(key, value)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return join_by_id(deduplicate_by_id(docs), excluded_ids, "left_anti").to(
        docs.schema.toNullable()
    )
