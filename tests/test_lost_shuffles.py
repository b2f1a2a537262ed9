"""Approximate executor loss in local mode by repeatedly unregistering all shuffle output."""

import threading
from contextlib import contextmanager

import pytest

from censario.plans import ages, maps, schools
from tests.support import assert_rows, collect_sorted_rows

QUERIES = [
    ages.similar_pyramids,
    schools.geocode_requests,
    maps.conurbations,
    maps.road_distance_to_trunk,
]


@contextmanager
def losing_shuffles(spark, times=3, every_seconds=0.25):
    """Periodically drop shuffle output. Spark allows four stage attempts, so any three losses must be recoverable."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_recovers_from_lost_shuffle_output(spark, data_dir, query):
    expected = collect_sorted_rows(query(spark, data_dir))
    with losing_shuffles(spark):
        assert_rows(query(spark, data_dir), expected)
