"""Round-trip tests for PFOR-encoded blocks and token files."""

import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fibrescout.llm import pfor
from fibrescout.llm.token_files import (
    TokenFile,
    TokenFileBuilder,
    read_token_files,
    write_token_files,
)
from fibrescout.session import default_settings
from tests.llm.corpus import create_documents_df, generate_text, get_tokenizer_path


def create_file_buffer(values: np.ndarray, percentile: float = 90) -> pa.Buffer:
    builder = TokenFileBuilder(percentile)
    sink = pa.BufferOutputStream()
    for doc_id, chunk in enumerate(np.array_split(values, 3)):
        builder.add(np.array([doc_id]), np.array([len(chunk)]), chunk)
    assert builder.write(sink) == sink.tell()
    return sink.getvalue()


@settings(deadline=None)
@given(
    st.integers(0, 1500),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.data(),
)
def test_arbitrary_values_and_ranges_round_trip(
    size, base_bits, outlier_bits, percentile, data
):
    rng = np.random.default_rng(size)
    bit_widths = np.where(rng.random(size) < 0.05, outlier_bits, base_bits)
    values = (
        rng.integers(2**bit_widths) + 2**32 - 2 ** max(base_bits, outlier_bits)
    ).astype(np.uint32)
    token_file = TokenFile(pa.BufferReader(create_file_buffer(values, percentile)))
    start, end = sorted(data.draw(st.integers(0, size)) for _ in range(2))
    assert token_file.read(0, size).tolist() == values.tolist()
    assert token_file.read(start, end).tolist() == values[start:end].tolist()


def test_outliers_are_stored_in_exception_list():
    values = np.array([1000 + i % 8 for i in range(256)], np.uint32)
    values[[5, 200]] = [1000 + 8 * 77, 1003 + 8 * 5000]
    packed = pfor.pack(values)
    assert (packed.minimums.tolist(), packed.widths.tolist(), packed.planes.nbytes) == (
        [1000],
        [3],
        96,
    )
    assert (packed.exception_positions.tolist(), packed.exception_bits.tolist()) == (
        [5, 200],
        [77, 5000],
    )
    assert pfor.pack(values, percentile=100).widths.tolist() == [16]


def test_rejects_corrupt_files():
    # Simulate corruption by truncating the file or overwriting its first byte.
    content = create_file_buffer(np.arange(999, dtype=np.uint32)).to_pybytes()
    for corrupted in (content[:-1], b"X" + content[1:]):
        with pytest.raises(ValueError, match="token file"):
            TokenFile(pa.BufferReader(corrupted))


def test_corpus_round_trips_in_doc_id_order(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(300)))
        for doc_id in rng.sample(range(-99, 900), 200)
    ]
    rows += [
        (None, "last"),
        (901, None),
        (902, ""),
        (903, "a<|endoftext|>É"),
        (904, "twice"),
        (904, "twice"),
    ]
    rows += [(905, generate_text(rng, 50_000))]
    output_dir = tmp_path / "token files"
    multi_file_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with default_settings(spark, multi_file_settings):
        write_token_files(
            create_documents_df(spark, rows),
            str(output_dir),
            get_tokenizer_path(),
            end_id=2,
            tokens_per_file=2000,
        )
    assert len(list(output_dir.glob("*.pfor"))) > 8
    (output_dir / "tokens-of-a-lost-task.pfor").write_bytes(
        b"half a file, made up for the test"
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
                token_ids,
            )
        )
        offset += len(token_ids)
    assert [
        tuple(row)
        for row in read_token_files(spark, str(output_dir)).orderBy("start").collect()
    ] == expected

    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, rows),
            str(output_dir),
            get_tokenizer_path(),
            end_id=2,
        )
