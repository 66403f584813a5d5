"""Store a corpus as a single stream of token ids in bit-packed files that support random access.

The output directory contains ``*.pfor`` files and a Parquet ``manifest`` listing each file's offset in the stream.
Each task writes files with unique names that sort in stream order, and Spark commits the manifest rows of only one
attempt per task. Orphan files from a lost executor are therefore never listed or read.

Files are little-endian throughout. The header is followed by these sections, in order:

- document index: each document's id and end token offset within the file;
- block index: each block's minimum, first plane index and first exception index, plus a final sentinel entry;
- the bit planes of all blocks;
- all exception positions (one byte each), followed by their high bits (``exception_bytes`` each).
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibrescout import storage
from fibrescout.llm import arrays, frames, pfor
from fibrescout.llm.frames import KEY
from fibrescout.llm.tokenizing import library_encoder, read_definition

_MAGIC = b"PFORTOK1"
_HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("documents", "<u8"),
        ("blocks", "<u4"),
        ("exception_bytes", "<u4"),
    ]
)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("end", "<i8")])
_BLOCK_START_DTYPE = np.dtype(
    [("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")]
)

_FILE_STATS_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
_TOKEN_BATCH_SIZE = 2**20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = 2**24,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to an empty directory in ``doc_id`` order.

    Null or empty text yields only ``end_id``, and documents are never split across files. All rows are written,
    including duplicates, and null ids sort last. Other columns are ignored. Empty input yields an empty manifest.
    Files roll over soon after reaching ``tokens_per_file``, and ``percentile`` determines each block's bit width.
    Executors access the directory through PyArrow, which supports shared mounts, HDFS and cloud object stores.
    """
    if not (
        0 < percentile <= 100 and 0 < tokens_per_file <= 2**30 and 0 <= end_id < 2**31
    ):
        raise ValueError("percentile, tokens_per_file or end_id is out of range")
    spark = docs.sparkSession
    if storage.list_entries(spark, path):
        raise FileExistsError(f"{path} is not empty")
    storage.make_folder(spark, path)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    write_fn = partial(
        _write_partition,
        storage.qualify_path(spark, path),
        definition,
        end_id,
        percentile,
        tokens_per_file,
    )
    # Rows with the same key are identical, so the source partition id can safely split them across range partitions.
    texts_df = frames.select_keyed_texts(docs).withColumn(
        "task", F.spark_partition_id()
    )
    sorted_df = (
        texts_df.repartitionByRange(*KEY, "task")
        .drop("task")
        .sortWithinPartitions(*KEY)
    )
    file_stats_df = frames.materialize(
        frames.map_partitions(sorted_df, write_fn, _FILE_STATS_SCHEMA), "token-files"
    )

    # An unpartitioned window is fine here: it has one row per file, not per document.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_stats_df.select(
        "file", start_offset.alias("start"), "n_documents", "n_tokens", "n_bytes"
    ).write.parquet(f"{path}/manifest")
    storage.drop_scratch_tables(file_stats_df)


def read_token_files(
    spark: SparkSession, path: str, *, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens``, ``ids_crc32`` and ``token_ids``.

    The checksum is computed over the unpacked ids as little-endian 32-bit integers. If ``with_ids`` is false, the
    ids are still unpacked but ``token_ids`` is omitted.
    """
    manifest_df = spark.read.parquet(f"{path}/manifest").select("file", "start")
    read_fn = partial(_read_partition, storage.qualify_path(spark, path), with_ids)
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", token_ids array<int>" * with_ids
    )
    n_partitions = max(
        1, min(manifest_df.count(), frames.get_shuffle_partitions(spark))
    )
    return frames.map_partitions(
        manifest_df.repartition(n_partitions), read_fn, schema
    ).withColumn("doc_id", frames.key_to_doc_id("doc_id"))


class TokenFile:
    """Token file reader. Keeps only the document and block indexes in memory; ``read`` loads blocks on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        ((magic, n_documents, n_blocks, exception_bytes),) = self._section(
            0, _HEADER_DTYPE, 0, 1
        ).tolist()
        if magic != _MAGIC:
            raise ValueError("Not a token file")
        doc_index = self._section(
            _HEADER_DTYPE.itemsize, _DOCUMENT_DTYPE, 0, n_documents
        )
        self.doc_ids = doc_index["id"]
        self.bounds = np.append(0, doc_index["end"])
        self._starts = self._section(
            _HEADER_DTYPE.itemsize + doc_index.nbytes,
            _BLOCK_START_DTYPE,
            0,
            n_blocks + 1,
        )
        _, n_planes, n_exceptions = self._starts[-1].tolist()
        self._planes_at = (
            _HEADER_DTYPE.itemsize + doc_index.nbytes + self._starts.nbytes
        )
        self._positions_at = self._planes_at + n_planes * pfor.PLANE_BYTES
        self._bits_at = self._positions_at + n_exceptions
        self._bits_type = np.dtype(f"<u{exception_bytes}")
        if source.size() != self._bits_at + n_exceptions * exception_bytes:
            raise ValueError("The token file is not of the size that its index states")

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)`` of this file."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"The file has {self.bounds[-1]} tokens")
        block_starts = self._starts[start // pfor.BLOCK : -(-end // pfor.BLOCK) + 1]
        plane_range, exception_range = (
            block_starts[name][[0, -1]].tolist() for name in ("plane", "exception")
        )
        blocks = pfor.PackedBlocks(
            block_starts["minimum"][:-1],
            np.diff(block_starts["plane"]),
            np.diff(block_starts["exception"]),
            self._section(
                self._planes_at, np.dtype((np.uint8, pfor.PLANE_BYTES)), *plane_range
            ),
            self._section(self._positions_at, np.dtype(np.uint8), *exception_range),
            self._section(self._bits_at, self._bits_type, *exception_range),
        )
        return pfor.unpack(blocks)[start % pfor.BLOCK :][: end - start]

    def _section(
        self, offset: int, dtype: np.dtype, start: int, end: int
    ) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(
                (end - start) * dtype.itemsize, offset + start * dtype.itemsize
            ),
            dtype,
        )


class TokenFileBuilder:
    """Buffers the documents of one token file, packing each block once it is full."""

    def __init__(self, percentile: float):
        self._percentile = percentile
        self._documents = []
        self._blocks = []
        self._loose = np.empty(0, np.uint32)
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: np.ndarray, doc_lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Append documents, given their ids, token counts and concatenated tokens."""
        self._documents.append(
            np.rec.fromarrays(
                [doc_ids, self.n_tokens + np.cumsum(doc_lengths)], dtype=_DOCUMENT_DTYPE
            )
        )
        self.n_documents += len(doc_ids)
        self.n_tokens += len(tokens)
        pending = np.concatenate([self._loose, tokens])
        full_blocks, self._loose = np.split(
            pending, [len(pending) - len(pending) % pfor.BLOCK]
        )
        self._blocks.append(pfor.pack(full_blocks, self._percentile))

    def write(self, sink: pa.NativeFile) -> int:
        """Write the file and return its size in bytes."""
        packed = pfor.PackedBlocks.joined(
            [*self._blocks, pfor.pack(self._loose, self._percentile)]
        )
        exception_dtype = np.min_scalar_type(
            packed.exception_bits.max(initial=0)
        ).newbyteorder("<")
        block_starts = [
            np.append(packed.minimums, 0),
            arrays.offsets(packed.widths),
            arrays.offsets(packed.exception_counts),
        ]
        sections = [
            np.array(
                [
                    (
                        _MAGIC,
                        self.n_documents,
                        len(packed.widths),
                        exception_dtype.itemsize,
                    )
                ],
                _HEADER_DTYPE,
            ),
            *self._documents,
            np.rec.fromarrays(block_starts, dtype=_BLOCK_START_DTYPE),
            packed.planes.ravel(),
            packed.exception_positions,
            packed.exception_bits.astype(exception_dtype),
        ]
        return sum(
            sink.write(np.asarray(section).view(np.uint8)) for section in sections
        )


def _resolve_path(folder: str, file_name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a file under a Hadoop path to a PyArrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", f"{folder}/{file_name}"), safe="/:@")
    )


def _write_partition(
    folder: str,
    definition: Broadcast,
    end_id: int,
    percentile: float,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Tokenize and write a partition's sorted documents, yielding one row of statistics per file."""
    encoder = library_encoder(definition.value)
    chunks = (
        chunk for batch in batches for chunk in frames.slice_columns(batch.columns)
    )
    for file_index, chunk in enumerate(chunks):
        builder = TokenFileBuilder(percentile)
        while chunk:
            doc_ids, _, texts = chunk
            encoded = encoder.encode(texts)
            doc_lengths = arrays.lengths(encoded)
            builder.add(
                doc_ids.to_numpy(),
                doc_lengths + 1,
                np.insert(encoded.flatten().to_numpy(), doc_lengths.cumsum(), end_id),
            )
            chunk = next(chunks, None) if builder.n_tokens < tokens_per_file else None
        file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:08}-{uuid.uuid4().hex}.pfor"
        file_system, file_path = _resolve_path(folder, file_name)
        with file_system.open_output_stream(file_path) as sink:
            n_bytes = builder.write(sink)
        yield [[file_name], [builder.n_documents], [builder.n_tokens], [n_bytes]]


def _read_partition(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_system, file_path = _resolve_path(folder, entry["file"])
        with file_system.open_input_file(file_path) as source:
            token_file = TokenFile(source)
            for doc_slice in arrays.iter_slices(
                np.diff(token_file.bounds), _TOKEN_BATCH_SIZE
            ):
                offsets = token_file.bounds[doc_slice.start : doc_slice.stop + 1]
                tokens, doc_lengths = token_file.read(offsets[0], offsets[-1]), np.diff(
                    offsets
                )
                checksums = [
                    zlib.crc32(ids)
                    for ids in np.split(tokens, offsets[1:-1] - offsets[0])
                ]
                columns = [
                    token_file.doc_ids[doc_slice],
                    entry["start"] + offsets[:-1],
                    doc_lengths,
                    checksums,
                ]
                yield (
                    [*columns, arrays.as_lists(tokens.view(np.int32), doc_lengths)]
                    if with_ids
                    else columns
                )
