"""A duplicate row that makes up half of a table is counted correctly and causes no task skew."""

from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from corpus_pipeline import drop_near_duplicates
from fibrescout.llm import frames
from fibrescout.llm.exact_dedup import _split_into_blocks, mark_exact_duplicates
from fibrescout.llm.simhash import mark_near_duplicates
from fibrescout.llm.token_files import read_token_files, write_token_files
from fibrescout.session import default_settings
from fibrescout.storage import materialize, create_scratch_folder
from tests.llm.corpus import get_tokenizer_path
from tests.support import collect_multiset, largest_task_share

ROWS, REPEATED_ID = 20_000, 5000


@pytest.fixture
def docs(shuffling_spark) -> DataFrame:
    """Skewed documents: every other row has the same id and text, while ``fetch`` is unique per row."""
    return shuffling_spark.range(ROWS, numPartitions=16).selectExpr(
        f"if(id % 2 = 0, {REPEATED_ID}, id) AS doc_id",
        "if(id % 2 = 0, 'page not found', md5(string(id))) AS text",
        "sha2(string(id), 256) AS fetch",
    )


@pytest.mark.parametrize("mark", [mark_exact_duplicates, mark_near_duplicates])
def test_dedup_keeps_one_duplicate_without_skew(docs, mark):
    marked_df = mark(docs)
    assert collect_multiset(marked_df.filter(f"doc_id = {REPEATED_ID}"), "kept") == {
        (True,): 1,
        (False,): ROWS // 2 - 1,
    }
    assert collect_multiset(marked_df, "fetch") == collect_multiset(docs, "fetch")
    assert largest_task_share(marked_df) < 0.3


def test_kept_row_is_independent_of_partitioning(docs):
    original_df, repartitioned_df = (
        mark_exact_duplicates(df).filter("kept") for df in (docs, docs.repartition(3))
    )
    assert collect_multiset(original_df, "fetch") == collect_multiset(
        repartitioned_df, "fetch"
    )


@pytest.mark.parametrize("condition", ["true", f"doc_id <> {REPEATED_ID}"])
def test_drop_near_duplicates_shuffles_text_once(spark, docs, condition):
    deduplicated_df = drop_near_duplicates(
        spark, materialize(docs.filter(condition), "test"), ""
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            deduplicated_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("FileScan parquet [doc_id")
            == 1
        )


def test_join_results_spreads_duplicates_across_tasks(docs):
    joined_df = frames.join_results(
        docs, frames.select_with_key(docs).groupBy(*frames.KEY).count()
    )
    assert collect_multiset(joined_df, "count") == {
        (1,): ROWS // 2,
        (ROWS // 2,): ROWS // 2,
    }
    assert largest_task_share(joined_df) < 0.3


def test_duplicates_within_a_slice_are_aggregated():
    ids = pa.array([7, 8, 7, 7])
    output_ids, _, _, counts, *_ = _split_into_blocks(
        4, ids, ids, pa.array([1, 1, 1, 5]), pa.array([b"a", b"b", b"a", b"a"])
    )
    assert sorted(zip(output_ids.to_pylist(), counts.to_pylist())) == [(7, 7), (8, 1)]


def test_token_writer_spreads_duplicates_across_tasks_and_preserves_order(spark, docs):
    output_dir = create_scratch_folder(spark, "test")
    write_token_files(docs, output_dir, get_tokenizer_path(), end_id=2)
    assert (
        max(
            row.n_documents
            for row in spark.read.parquet(f"{output_dir}/manifest").collect()
        )
        < 0.3 * ROWS
    )

    rows = (
        read_token_files(spark, output_dir, with_ids=False).orderBy("start").collect()
    )
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in docs.collect())
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
