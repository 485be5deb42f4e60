"""Intermediate tables and Arrow batches shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from adtrail.plans.logs import table_path
from adtrail.streaming.runner import new_run_dir

#: Characters of text that one step of a task handles at a time (more only for one longer text).
STEP_CHARS = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder under spark.checkpoint.dir and read it back.

    The table is computed once, survives lost executors, and tells the optimizer its size, so a
    later join broadcasts it only if it is below spark.sql.autoBroadcastJoinThreshold.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def steps(batches: Iterator[pa.RecordBatch], text: str = "text", chars: int = STEP_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a step holds about `chars` bytes of text at most; null texts become empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        column = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, text, column)
        step = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False)) // chars
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)
            pa.default_memory_pool().release_unused()  # workers live on, and share their executor's memory


ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def batches_of(rows: Iterator[tuple], names: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows with columns `names` ("a long, b binary") as Arrow batches of about `size` bytes of binary values, and 10,000 rows at most."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in names.split(", "))])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    held, filled = [], 0
    for row in rows:
        held.append(row)
        filled += sum(len(x) for x in row if isinstance(x, bytes))
        if filled >= size or len(held) == 10_000:
            yield batch(held)
            held, filled = [], 0
    if held:
        yield batch(held)


def offsets(lists: pa.LargeListArray | pa.ListArray) -> np.ndarray:
    """Where each list begins in `lists.flatten()`, and the end of the last."""
    own = lists.offsets.to_numpy()
    return own - own[0]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every run of the given length, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def filter_texts(docs: DataFrame, keeps: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of `docs`, all columns, that `keeps` marks in each step; there null texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", batch["text"].cast(pa.string())).filter(pa.array(keeps(batch)))

    return docs.mapInArrow(run, docs.schema)
