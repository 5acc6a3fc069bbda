"""Tests that results can be recomputed after an executor loses its local shuffle files."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

from tallybridge.plans.hot_keys import MIN_SLICE_ROWS_SETTING
from tallybridge.queries import accounts, breaks, fees
from tallybridge.session import build_session
from tests.support import assert_same_rows, to_sorted_tuples

QUERIES = (
    fees.audit_commissions_tolerant,
    accounts.fifo_payout_funding,
    breaks.ambiguous_match_groups,
    breaks.client_name_clusters,
)


def rows_before_and_after_loss(data_dir, executor_dir):
    os.environ["SPARK_LOCAL_DIRS"] = str(executor_dir)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_SLICE_ROWS_SETTING: "2",
    }
    with build_session("local[*]", settings) as spark:
        results = [query(spark, data_dir) for query in QUERIES]
        before = [to_sorted_tuples(result.collect()) for result in results]
        shuffle_files = list(executor_dir.rglob("shuffle_*"))
        assert shuffle_files
        for path in shuffle_files:
            path.unlink(missing_ok=True)
        return before, [to_sorted_tuples(result.collect()) for result in results]


def test_recomputes_results_after_shuffle_file_loss(tangled_dir, tmp_path):
    # Spark marks its only executor as lost after the failure, so this needs an isolated session.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        before, after = pool.submit(
            rows_before_and_after_loss, tangled_dir, tmp_path
        ).result()
    for expected, recomputed in zip(before, after, strict=True):
        assert expected
        assert_same_rows(recomputed, expected)
