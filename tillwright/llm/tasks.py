"""Helpers for running NumPy code over Arrow batches on the executors and materializing intermediate results."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from itertools import count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright import filesystem, scratch
from tillwright.llm.arrays import find_runs
from tillwright.operators.columns import quoted

# Texts are processed in slices of about this size, which bounds task memory and suits the CPU cache.
SLICE_BYTES = 1 << 19
# Spark keeps several off-heap copies of each Arrow batch, and by default a batch holds up to 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Columns = Sequence[np.ndarray | pa.Array | list]
TextSlices = Iterator[tuple[pa.RecordBatch, list[bytes]]]

_shipping = threading.Lock()
_shipped_to = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    with _shipping:
        if spark.sparkContext in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("tillwright"), "tillwright"
            ):
                archive.writestr(name, source)
        location = f"{scratch.create_temp_dir(spark, 'library')}/tillwright-tasks.zip"
        filesystem.touch(spark, location, buffer.getvalue())
        spark.sparkContext.addPyFile(location)
        _shipped_to.add(spark.sparkContext)


def prepare_session(spark: SparkSession) -> None:
    """Ship the library and set a small Arrow batch size, unless the session already configures one."""
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or index. The caller is responsible for bounding its size."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns."""
    prepare_session(df.sparkSession)
    spark_schema = _to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_arrow_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns plain columns. Group sizes must be bounded."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def map_text_partitions(
    df: DataFrame,
    func: Callable[[TextSlices], Iterable[Columns]],
    schema: str | StructType,
    passthrough_cols: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as slices of ``passthrough_cols`` and whole texts as valid UTF-8."""

    def iter_slices(batches: Iterator[pa.RecordBatch]) -> TextSlices:
        for batch in batches:
            texts = batch.column(0)
            passthrough = batch.remove_column(0)
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 256
            for row_slice in find_runs(np.cumsum(sizes) // slice_bytes):
                yield passthrough[row_slice], texts[row_slice].to_pylist()

    text_col = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    text_alias = "_" * (1 + max(map(len, passthrough_cols), default=0))
    return map_arrow_batches(
        df.select(text_col.alias(text_alias), *map(quoted, passthrough_cols)),
        lambda batches: func(iter_slices(batches)),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``passthrough_cols``, followed by the columns that ``func`` derives from its text."""
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *_to_struct_type(schema)]
    ).toNullable()

    def append_columns(slices: TextSlices) -> Iterator[Columns]:
        return ([*passthrough.columns, *func(texts)] for passthrough, texts in slices)

    return map_text_partitions(
        df, append_columns, output_schema, passthrough_cols, slice_bytes
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of exactly ``batch_size`` rows. The last batch may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) >= batch_size:
            combined = pa.concat_batches(pending) if len(pending) > 1 else pending[0]
            yield combined[:batch_size]
            pending = [combined[batch_size:]]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group is split. Intended for bounded, mostly tiny groups."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group = find_runs(combined[key].to_numpy())[-1]
        if last_group.start:
            yield combined[: last_group.start]
        pending = [combined[last_group]]
    yield from pending


def to_numpy_columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must be numeric and contain no nulls."""
    return [table[name].to_numpy() for name in names]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _as_signed(values))


def open_input(location: str) -> pa.NativeFile:
    """Open a file in shared storage for random access, inside or outside a task."""
    arrow_fs, path = fs.FileSystem.from_uri(_to_arrow_uri(location))
    return arrow_fs.open_input_file(path)


def open_output(location: str) -> pa.NativeFile:
    """Create a file in shared storage. Each task attempt must use a unique file name."""
    arrow_fs, path = fs.FileSystem.from_uri(_to_arrow_uri(location))
    arrow_fs.create_dir(path.rpartition("/")[0])
    return arrow_fs.open_output_stream(path, compression=None)


class Workspace:
    """Stores a job's intermediate tables in shared storage, where they survive executor loss."""

    def __init__(self, folder: str):
        self.folder = folder
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. Unlike a checkpoint, this supports column pruning."""
        location = f"{self.folder}/table-{next(self._numbers)}"
        df.write.option("parquet.block.size", 16 << 20).parquet(location)
        return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted on exit. Checkpoint the job's result before leaving the block."""
    with filesystem.transient_folder(
        spark, scratch.shared_root(spark), purpose
    ) as folder:
        yield Workspace(folder)


def _iter_source_files(package, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _to_arrow_uri(location: str) -> str:
    scheme, _, rest = location.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _as_signed(values):
    return (
        values.view(np.int64)
        if isinstance(values, np.ndarray) and values.dtype == np.uint64
        else values
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(_as_signed(values), field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
