"""What operators that read texts in Python share: small batches, bounded caches, filters of whole rows."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of texts that Spark sends to a Python worker at a time.
BATCH = "8m"


def with_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after its session is told to send at most ``BATCH`` to Python at a time. Workers and
    executors hold several copies of a batch, and whole texts fill the usual ones."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)
    return docs


_kept: dict[str, object] = {}


def _give_back() -> None:
    """Return freed memory to the system. Allocators keep it for the process, where the executor's JVM
    cannot use it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)(0)  # only glibc has it


def worker_cache(name: str, make: Callable[[], object]):
    """What ``make`` gives, kept for the next tasks of this Python worker. Workers outlive a stage, so
    the first call under another ``name`` frees what the operator before has kept."""
    if name not in _kept:
        _kept.clear()
        _give_back()
        _kept[name] = make()
    return _kept[name]


def keep_where(docs: DataFrame, accepts: Callable[[str | None], bool], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``accepts`` accepts, with all their columns as they are."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield batch.filter(pa.array([accepts(text.as_py()) for text in batch.column(place)], pa.bool_()))

    return with_small_batches(docs).mapInArrow(run, docs.schema)
