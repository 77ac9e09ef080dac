"""Helpers for running this package's NumPy code in the executors' Python workers."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatledger.runtime.folders import Folder
from chatledger.runtime.scratch import get_scratch_root
from chatledger.runtime.session import is_local

# Text bytes or list elements per slice, sized so that intermediate arrays fit in the CPU cache.
SLICE_SIZE = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the workers without installing it there."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive was already submitted with the application.
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    if is_local(spark):
        paths = [str(package_dir.parent), context.environment.get("PYTHONPATH")]
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    else:
        folder = Folder(spark, get_scratch_root(spark))
        name = f"code-{uuid4().hex}.zip"
        folder.write_bytes(name, _zip_package(package_dir))
        context.addPyFile(f"{folder.uri}/{name}")
    _shipped_contexts.add(context)


def with_arrow_columns(
    df: DataFrame,
    input_column: Column | str,
    compute: Callable[[pa.Array], list],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of a text or list column.

    Only ``input_column`` is sent to Python. Each slice holds about ``slice_size`` bytes or elements
    and never splits a value, so worker memory scales with the largest value, not the batch size.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch, slice_size):
                yield pa.record_batch(
                    compute(values), schema=arrow_schema
                ).to_struct_array()

    result = F.arrow_udf(compute_slices, result_type)(input_column)
    return df.withColumns({name: result[name] for name in result_type.names})


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or elements, never splitting a text or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64) // size
    )
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
