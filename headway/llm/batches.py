"""Arrow helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from headway.sources.tables import scan_projected, table_path

# Text handed to Python at once. A longer single text is still handed over whole.
SLICE_BYTES = 3 << 20


def read_columns(spark: SparkSession, base: str, table: str, *columns: str) -> DataFrame:
    """Only the named columns of a corpus table; anything else it holds is never read."""
    return scan_projected(spark, table_path(base, table), list(columns))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``most`` bytes at most."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(size, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def map_text(
    df: DataFrame, column: str, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run a function over slices of ``df``; ``make`` builds it once in each task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for part in slices(batch, column):
                yield step(part)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's strings, with null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def schema_of(df: DataFrame, *more: str) -> str:
    """The columns of ``df`` as a schema string, followed by ``more`` ones."""
    own = (f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)
    return ", ".join([*own, *more])
