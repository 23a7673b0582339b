"""Test that operators return the same rows when Spark has to recompute lost shuffle output."""

import corpus_pipeline
from pointrail.llm import queries
from pointrail.sources.inputs import table_path
from tests.losses import losing_shuffles
from tests.support import assert_rows, rows, settings


def chat_audit(spark, data_dir):
    return queries.chat_audit(spark.read.parquet(table_path(data_dir, "conversations")))


def test_results_are_unchanged_after_shuffle_loss(spark, small_data_dir):
    jobs = (
        corpus_pipeline.run,
        queries.exact_copies,
        queries.suffix_tree_scores,
        queries.token_store_contents,
        chat_audit,
    )
    baseline_results = [rows(job(spark, small_data_dir)) for job in jobs]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), losing_shuffles(
        spark
    ):
        for job, expected in zip(jobs, baseline_results):
            assert_rows(job(spark, small_data_dir), expected)
