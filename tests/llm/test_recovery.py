"""Tests that operators return the same results after losing shuffle outputs, as happens on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from spokeslice.llm import queries
from tests.support import assert_rows, get_test_data_dir, collect_rows


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[None]:
    """Unregister all completed map outputs once in every other job, forcing that job and the next to recompute them."""
    output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    status = spark.sparkContext.statusTracker()
    stop_event = Event()

    def drop_map_outputs() -> set[int]:
        disrupted_jobs: set[int] = set()
        while not stop_event.wait(0.01):
            if (
                jobs := {job for job in status.getActiveJobsIds() if job % 2}
                - disrupted_jobs
            ):
                output_tracker.removeOutputsOnExecutor(executor_id)
                disrupted_jobs |= jobs
        return disrupted_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no job was disturbed"


def packed_tokens_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Return packed token counts per document, which unlike sequence assignments do not depend on file order."""
    return (
        corpus_pipeline.run(spark, folder).groupBy("doc_id", "doc_tokens").sum("length")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_top_matches,
        queries.approximate_neighbours,
        queries.repeated_passages,
        packed_tokens_per_document,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    folder = get_test_data_dir("sf0.001")
    expected = collect_rows(query(spark, folder))
    with losing_shuffle_outputs(spark):
        actual = query(spark, folder).toArrow()
    assert expected
    assert_rows(actual, expected)
