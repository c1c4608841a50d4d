"""Tests for the built-in report jobs and the pipeline on the sample corpus."""

import re
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_edge_case_ids
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.concurrent import parametrize_concurrently
from tests.support.settings import sample_dir
from tidetable.jobs.catalog import get_reference_sql
from tidetable.llm import jobs
from tidetable.plans.materialize import materialize

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        collect_rows(
            run_sql(
                data_dir, "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
            )
        )
    )


@pytest.mark.parametrize("job", [jobs.exact_copies, jobs.jaccard_groups])
def test_deduplication_jobs_match_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, get_reference_sql(job))


def test_bpe_round_trip_is_lossless(spark, data_dir, texts):
    decoded_df = jobs.bpe_round_trip(spark, data_dir).select("doc_id", "decoded_sha256")
    assert_rows(
        decoded_df,
        [(doc_id, sha256(text).hexdigest()) for doc_id, text in texts.items()],
    )


def test_sharding_includes_all_documents_without_python_udfs(
    spark, data_dir, texts, capsys
):
    shards_df = jobs.stratified_shards(spark, data_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(shards_df.select("doc_id", "size", "text_crc32"), expected)
    shards_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = jobs.recurrent_model_scores(spark, data_dir).filter("held_out")
    gain, n_tokens = held_out_df.agg(
        F.sum(col("score") - col("base_score")), F.sum("n_tokens")
    ).first()
    assert gain / n_tokens > 0.2


@pytest.mark.parametrize(
    ("size", "max_false_alarms"), [("sf0.01", 0.03), ("sf0.1", 0.005)]
)
def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, size, max_false_alarms
):
    data_dir = sample_dir(size)
    scored_df = jobs.detect_toxic_passages(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rates = dict(
        collect_rows(
            scored_df.filter("held_out").groupBy("toxic").agg(avg("predicted"))
        )
    )
    assert rates[1] > 0.9 and rates[0] < max_false_alarms


def test_line_rules_keep_high_quality_documents(spark, data_dir):
    result = jobs.apply_line_frequency_rules(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    [(retention_rate,)] = collect_rows(
        result.filter("quality = 1 AND NOT base_failed").selectExpr("avg(int(kept))")
    )
    assert retention_rate > 0.98


def test_readme_example_runs(spark, tmp_path):
    [example] = re.findall(
        r"```python\n(.*?)```",
        Path(jobs.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(example, {"spark": spark, "data": sample_dir(), "results": str(tmp_path)})
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_pipeline_stages_filter_and_pack_documents(spark, data_dir):
    docs, retained_ids = jobs.read_table(spark, data_dir, "documents"), []
    for name in list(STAGES)[:-1]:
        input_docs, docs = docs, materialize(STAGES[name](spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes and docs.exceptAll(input_docs).isEmpty()
        retained_ids.append(
            {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}
        )
    assert retained_ids[0] > retained_ids[1] > retained_ids[2] > retained_ids[3]

    def retention_rate(stage, condition):
        ids = {
            doc_id
            for (doc_id,) in collect_rows(
                run_sql(data_dir, f"SELECT doc_id FROM labels WHERE {condition}")
            )
        }
        return len(ids & retained_ids[stage]) / len(ids)

    assert (
        retention_rate(0, "quality = 0") < 0.05
        and retention_rate(1, "toxic = 1") < 0.25
    )
    assert retention_rate(1, "quality = 1 AND toxic = 0") > 0.97
    packed_df = (
        corpus_pipeline.run(spark, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("n"))
    )
    assert_rows(
        packed_df.selectExpr("doc_id", "n = doc_tokens"),
        [(doc_id, True) for doc_id in retained_ids[3]],
    )


@parametrize_concurrently(STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, name):
    docs = documents(spark, with_edge_case_ids(EDGE_CASE_TEXTS))
    result = materialize(STAGES[name](spark, docs, sample_dir()))
    if name == "packing":
        assert_rows(
            result.select("doc_id").distinct(),
            [(n,) for n in range(len(EDGE_CASE_TEXTS))],
        )
    else:
        assert (
            result.dtypes == docs.dtypes
            and result.exceptAll(docs).isEmpty()
            and not result.isEmpty()
        )
    assert STAGES[name](spark, documents(spark, []), sample_dir()).isEmpty()
