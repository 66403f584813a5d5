"""Test the named queries and the pipeline on the shared tables against SQL, plain Python and held-out labels."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fibrescout.llm import queries
from fibrescout.sql_definitions import get_query_sql
from tests.llm.corpus import get_tokenizer_path, split_words
from tests.llm.test_simhash import reference_components, reference_simhash
from tests.support import assert_matches_sql, collect_multiset, data_dir


@pytest.fixture(scope="module")
def tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return read_column_by_key(tables, "documents", "text")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def token_ids(texts, tokenizer) -> dict[int, list[int]]:
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def fingerprints(texts) -> dict[int, int]:
    return {doc_id: reference_simhash(text) for doc_id, text in texts.items()}


def read_column_by_key(directory: str, table_name: str, column: str) -> dict:
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{directory}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    "name", ["exact_dedup", "substring_dedup", "hamming_neighbours"]
)
def test_query_matches_sql(spark, tables, name):
    assert assert_matches_sql(
        getattr(queries, name)(spark, tables), get_query_sql(name), tables
    )


def test_packed_token_files_match_library_ids(spark, tables, token_ids):
    expected, offset = Counter(), 0
    for doc_id, ids in sorted(token_ids.items()):
        expected[
            doc_id, offset, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 2]))
        ] += 1
        offset += len(ids) + 1
    assert collect_multiset(queries.packed_token_files(spark, tables)) == expected


def test_bpe_round_trip_matches_library(spark, tables, tokenizer, token_ids):
    def compute_digests(ids: list[int]) -> list[str]:
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        return [
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), decoded)
        ]

    expected = Counter(
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in token_ids.items()
    )
    assert collect_multiset(queries.bpe_round_trip(spark, tables)) == expected


def test_near_duplicates_match_all_pairs_reference(spark, tables, fingerprints):
    component_ids = reference_components(fingerprints, 2)
    expected = Counter(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_multiset(
            queries.simhash_near_dedup(spark, tables), "doc_id fingerprint component_id"
        )
        == expected
    )


def test_page_texts_extracts_article_blocks(spark):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_column_by_key(data_dir("sf0.1"), "pages", "html")
    results = queries.page_texts(spark, data_dir("sf0.1")).collect()
    assert {row.page_id: row.text for row in results} == {
        page_id: extract_article(page) for page_id, page in pages.items()
    }
    # Menus and ads have dozens of variants, so only larger hosts repeat them enough for boilerplate detection.
    largest_host, _ = Counter(row.url.split("/")[2] for row in results).most_common(1)[
        0
    ]
    menus = {
        row: re.search("<nav>.*</nav>", pages[row.page_id])[0]
        for row in results
        if f"/{largest_host}/" in row.url
    }
    text_counts = Counter(row.text for row in menus)
    menu_counts = Counter(
        menu for row, menu in menus.items() if text_counts[row.text] == 1
    )
    assert all(
        row.n_template_blocks >= menu.count("<li>")
        for row, menu in menus.items()
        if menu_counts[menu] > 1
    )


def test_toxicity_predictions_generalize_to_held_out_labels(spark):
    labels = read_column_by_key(data_dir("sf0.1"), "labels", "toxic")
    scored = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    held_out_ids = {row.doc_id for row in scored if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in scored if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert not any(
        vote.doc_id in held_out_ids for row in scored for vote in row.evidence
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 6 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_high_quality_held_out_documents_score_lower(spark):
    labels = read_column_by_key(data_dir("sf0.1"), "labels", "quality")
    scored = (
        queries.cross_entropy_scores(spark, data_dir("sf0.1"))
        .filter(queries.is_held_out())
        .collect()
    )
    low_quality, high_quality = (
        np.array([row.loss_difference for row in scored if labels.get(row.doc_id) == q])
        for q in (0, 1)
    )
    assert (high_quality[:, None] < low_quality).mean() > 0.6


def test_pipeline_applies_every_stage(spark, tables, texts, token_ids, fingerprints):
    non_toxic_ids = [
        row.doc_id
        for row in queries.toxicity_scores(spark, tables)
        .filter("predicted = 0")
        .collect()
    ]
    deduped_ids = set(
        reference_components(
            {doc_id: fingerprints[doc_id] for doc_id in non_toxic_ids}, 2
        ).values()
    )
    assert len(deduped_ids) < len(non_toxic_ids) < len(texts)

    rows = corpus_pipeline.run(spark, tables).collect()
    sample_counts = Counter(row.doc_id for row in rows)
    assert sample_counts.keys() < deduped_ids and max(sample_counts.values()) == 2
    assert all(row.token_ids == token_ids[row.doc_id] for row in rows)
    n_sampled_words, budget = (
        sum(len(split_words(texts[doc_id])) for doc_id in ids)
        for ids in (sample_counts.elements(), deduped_ids)
    )
    assert 0.9 * budget < n_sampled_words <= budget
