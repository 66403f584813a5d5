"""File and directory utilities for the cluster's shared storage, built on the Hadoop FileSystem API."""

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps each scratch table created by this process to its directory.
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or ``None`` if the path does not resolve to a ``file`` URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def paths_overlap(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two directories are the same or one contains the other."""
    outer, inner = sorted(
        qualify_path(spark, path).rstrip("/") + "/"
        for path in (first_path, second_path)
    )
    return inner.startswith(outer)


def list_entries(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map each name in ``path`` to whether it is a directory, skipping hidden names (``_`` or ``.`` prefix)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    entries = {status.getPath().getName(): status.isDirectory() for status in statuses}
    return {
        name: is_dir
        for name, is_dir in entries.items()
        if not name.startswith(("_", "."))
    }


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the non-hidden subdirectories of ``path``."""
    return sorted(name for name, is_dir in list_entries(spark, path).items() if is_dir)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under ``base_dir`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", base_dir) + f"/{pattern}"
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, creating parent directories as needed. Fails if ``new_path`` exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, new_hadoop_path = _get_filesystem_and_path(spark, new_path)
    if fs.exists(new_hadoop_path):
        raise FileExistsError(new_path)
    fs.mkdirs(new_hadoop_path.getParent())
    if not fs.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"Could not rename {path} to {new_path}")


def new_hidden_sibling_path(spark: SparkSession, path: str, purpose: str) -> str:
    """Return a unique path in the ``_<purpose>`` sibling of ``path``, which readers of the parent directory skip."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/_{purpose}/{name}-{uuid.uuid4().hex}"


def archive_path(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, into the sibling ``_retired`` directory."""
    if exists(spark, path):
        rename(spark, path, new_hidden_sibling_path(spark, path, "retired"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. Fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if it already exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def concatenate_files(
    spark: SparkSession, part_paths: Sequence[str], path: str
) -> None:
    """Concatenate part files into a new file. All paths must be on storage mounted on every executor.

    Each task copies one part to its own byte range, so task retries are idempotent. The ranges are verified
    afterwards, because a mount that does not support concurrent writers may keep only the last writer's data.
    """
    target_path, *source_paths = (
        get_mounted_path(spark, file_path) for file_path in (path, *part_paths)
    )
    *offsets, total_size = accumulate(map(os.path.getsize, source_paths), initial=0)
    with open(target_path, "xb") as empty_file:
        empty_file.truncate(total_size)

    def copy_part(part: tuple[str, int]) -> None:
        source_path, offset = part
        with open(source_path, "rb") as source_file, open(
            target_path, "r+b"
        ) as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(source_file, target_file)

    def verify_part(part: tuple[str, int]) -> bool:
        source_path, offset = part
        with open(source_path, "rb") as source_file, open(
            target_path, "rb"
        ) as target_file:
            target_file.seek(offset)
            return all(
                target_file.read(len(chunk)) == chunk
                for chunk in iter(lambda: source_file.read(2**20), b"")
            )

    parts_rdd = spark.sparkContext.parallelize(
        list(zip(source_paths, offsets)), len(source_paths)
    )
    parts_rdd.foreach(copy_part)
    if not all(parts_rdd.map(verify_part).collect()):
        raise OSError(
            f"The storage of {path} lost writes that several tasks made to one file"
        )


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary directory in ``parent`` and delete it when the block exits."""
    path = f"{parent}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fibrescout-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark)}/fibrescout/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    path = new_work_path(spark, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    The table survives executor loss and truncates the lineage. Unlike a checkpoint, it is compressed, supports
    column pruning and gives the optimizer accurate size statistics, which avoids bad plans in iterative jobs.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, prefix)
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _SCRATCH_TABLES[materialized_df] = path
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by ``materialize`` are ignored."""
    for df in dfs:
        if path := _SCRATCH_TABLES.pop(df, None):
            fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def write_with_success_marker(df: DataFrame, path: str, *partition_by: str) -> None:
    """Archive any existing output, then write ``df`` as Parquet. ``_SUCCESS`` appears once all files are committed."""
    archive_path(df.sparkSession, path)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, partitionBy=list(partition_by))


def write_success_marker(spark: SparkSession, path: str) -> None:
    """Write a ``_SUCCESS`` file to mark a directory as complete."""
    write_bytes(spark, f"{path}/_SUCCESS", b"")


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_with_success_marker`` or ``write_success_marker`` marked a directory as complete."""
    return exists(spark, f"{path}/_SUCCESS")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame through Arrow, so the executors need no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(1)
