"""Spark helpers for the corpus operators: document keys, Arrow batch processing, and joining results to input rows."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fibrescout import storage
from fibrescout.llm.arrays import lengths, iter_slices
from fibrescout.operators.joins import skew_join
from fibrescout.session import default_settings

# The composite key that identifies and orders documents inside the operators.
KEY = ("id", "variant")

# Sentinel for a null id in a key. It is the maximum long value, so null ids sort last.
NULL_ID = 2**63 - 1

_APPS_WITH_LIBRARY: set[str] = set()


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def _key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)),
        F.xxhash64("text"),
    ]


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's ``KEY`` along with the given columns."""
    return docs.select(
        *(column.alias(name) for name, column in zip(KEY, _key_columns())), *columns
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``KEY`` and sanitized ``text``."""
    return select_with_key(docs, sanitize_text().alias("text"))


def key_to_doc_id(key_id: Column | str) -> Column:
    """Convert a key's ``id`` back to a document id, mapping ``NULL_ID`` to null."""
    return F.nullif(key_id, F.lit(NULL_ID))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str, fields: Iterable[str]) -> DataFrame:
    """Promote struct fields to top-level columns, overwriting any with the same name, and drop the struct."""
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs`` on ``KEY``. Unmatched rows get nulls."""
    joined, key_cols, result_col = _join_results_struct(docs, results, "left")
    return flatten_struct(
        joined.drop(*key_cols), result_col, results.drop(*KEY).columns
    )


def join_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Like ``join_results``, for a materialized table with a ``copies`` count and a ``kept`` flag for every ``KEY``.

    Copies are rows with the same id and text. Only one of them stays marked as kept, chosen by a hash of the
    other columns. Only these rows go through the extra shuffle needed to break the tie.
    """
    joined, key_cols, result_col = _join_results_struct(docs, decisions, "inner")
    if not decisions.where("kept AND copies > 1").isEmpty():
        joined = _deduplicate_copies(joined, key_cols, result_col)
    return flatten_struct(
        joined.drop(*key_cols), result_col, decisions.drop(*KEY, "copies").columns
    )


def _deduplicate_copies(
    df: DataFrame, key_cols: list[str], result_col: str
) -> DataFrame:
    needs_tiebreak = F.col(result_col)["kept"] & (F.col(result_col)["copies"] > 1)
    partition_col, tiebreak_col = (
        unique_column_name(df, base_name) for base_name in ("task", "tie")
    )
    tiebreak_hash = F.xxhash64(
        F.struct("*").dropFields("text", result_col, *key_cols).cast("string")
    )
    copies = df.where(needs_tiebreak).withColumns(
        {tiebreak_col: tiebreak_hash, partition_col: F.spark_partition_id()}
    )

    # Copies are unbounded, so to avoid skew only the first from each partition is ranked globally, under a null partition id.
    is_first = (
        F.row_number().over(
            Window.partitionBy(*key_cols, partition_col).orderBy(tiebreak_col)
        )
        == 1
    )
    candidates = copies.withColumn(
        partition_col, F.when(~is_first, F.col(partition_col))
    )
    resolved = candidates.withColumn(
        result_col,
        F.col(result_col).withField("kept", F.isnull(partition_col) & is_first),
    )
    # A union pins the aliases of its first input. Re-aliasing keeps both subplans identical, so they reuse one shuffle.
    return (
        df.where(~needs_tiebreak)
        .toDF(*df.columns)
        .union(resolved.drop(partition_col, tiebreak_col))
    )


def _join_results_struct(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, list[str], str]:
    """Join the results as a struct. Return the joined DataFrame and the temporary key and struct column names."""
    result_col, *key_cols = (
        unique_column_name(docs, base_name) for base_name in ("found", *KEY)
    )
    nested_results = results.select(*KEY, F.struct(*results.drop(*KEY).columns)).toDF(
        *key_cols, result_col
    )
    return (
        skew_join(
            docs.withColumns(dict(zip(key_cols, _key_columns()))),
            nested_results,
            key_cols,
            how,
        ),
        key_cols,
        result_col,
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a scratch table to shared storage and clean up the shuffle files used to compute it."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return storage.materialize(df, purpose)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write a uniquely named file to storage that executors can read, and return its path."""
    path = f"{storage.create_scratch_folder(spark, 'files')}/fibrescout-{uuid.uuid4().hex}{suffix}"
    storage.write_bytes(spark, path, content)
    return storage.qualify_path(spark, path)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors. If it was loaded from an archive, Spark has already shipped it."""
    package_dir = Path(storage.__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _APPS_WITH_LIBRARY or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(distribute_file(spark, buffer.getvalue(), ".zip"))
    _APPS_WITH_LIBRARY.add(app_id)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Sequence], pa.RecordBatch]:
    """Return an executor-side function that converts array-like columns to a record batch with the given schema."""
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def make_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return make_batch


def slice_columns(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield the columns in slices of bounded size, as measured on the last column."""
    for part in iter_slices(lengths(columns[-1])):
        yield [column[part] for column in columns]


def map_partitions(
    df: DataFrame, func: Callable[[Iterator], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Each sequence of columns it yields becomes an output batch."""
    make_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(make_batch, func(batches)), schema)


def map_slices(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Apply ``func`` to the columns of each slice of rows. Put the largest column last, as it determines slice size."""
    return map_partitions(
        df,
        lambda batches: (
            func(*part) for batch in batches for part in slice_columns(batch.columns)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[Iterator], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but grouped by ``key``. Batches are streamed, so a group need not fit in memory."""
    make_batch = _make_batch_builder(df.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(make_batch, func(batches))

    return df.groupBy(key).applyInArrow(apply, schema)


def add_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add columns by applying ``func`` to slices of ``inputs``, producing one output row per input row.

    Put the largest input last, as it determines slice size. Only the inputs leave the JVM, and nothing is shuffled.
    """
    make_batch = _make_batch_builder(df.sparkSession, schema)
    result_type = StructType.fromDDL(schema)

    @F.arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_batches(
            [make_batch(func(*part)) for part in slice_columns(columns)]
        ).to_struct_array()

    result_col = unique_column_name(df, "made")
    return flatten_struct(
        df.withColumn(result_col, apply(*inputs)), result_col, result_type.names
    )
