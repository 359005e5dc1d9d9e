"""Ask an outside service about each key once, and keep what it replied.

Rows that share a key share its reply. Replies lie in a log whose batches are numbered by the time
of asking, so a later run takes those that are still fresh from there, and asks only for the rest.
"""

import sys
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quillstream.operators.windows import latest_per_key
from quillstream.streaming.sinks import read_log, write_batch

# Ship this module's functions to Python workers by value, so executors run them
# without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ServiceError(Exception):
    """A call that failed. Its text is the reason that the rows get."""


def attach_replies(rows: DataFrame, key: str, open_service: Callable[[], Callable[[object, int], dict | None]],
                   reply: T.StructType, root: str, attempts: int = 3, wait_seconds: float = 0.0, parallel: int = 8,
                   keep_seconds: float = 3600.0) -> DataFrame:
    """``rows`` with ``calls`` (how many the key took), the fields of ``reply``, and ``error``, which is
    null after a success and otherwise tells why the last call failed. Columns of these names are
    replaced; no row is dropped.

    ``open_service()`` runs in each task and gives a function of the key and the number of the call,
    from 1. It returns the reply, or None if there is no answer. Whatever it raises counts as a failed
    call, and so does a reply that does not fit the fields; a failed call is repeated up to
    ``attempts`` in all, after ``wait_seconds``, then twice that, and so on. At most ``parallel`` calls
    run at the same time. A task that is lost asks again for its keys.

    ``root`` holds the log of replies. Successful ones serve later runs for ``keep_seconds``; failed
    keys are asked again. Rows without a key are not asked for and have the error ``no_key``.
    """
    names = reply.names
    logged = T.StructType([T.StructField("asked", rows.schema[key].dataType), T.StructField("calls", T.IntegerType()),
                           T.StructField("error", T.StringType()), T.StructField("reply", reply)])
    reply_type = pa.struct([(f.name, to_arrow_type(f.dataType)) for f in reply])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        service = None
        for batch in batches:
            calls, errors, replies = [], [], []
            for asked in batch.column(0).to_pylist():
                for call in range(1, attempts + 1):
                    found, error = None, None
                    try:
                        service = service or open_service()
                        answer = service(asked, call)
                        if answer is None:
                            raise ServiceError("no_answer")
                        found = pa.scalar({name: answer.get(name) for name in names}, reply_type).as_py()
                        break
                    except Exception as failure:
                        error = str(failure) if isinstance(failure, ServiceError) else f"{type(failure).__name__}: {failure}"
                        if call < attempts:
                            time.sleep(wait_seconds * 2 ** (call - 1))
                calls.append(call)
                errors.append(error)
                replies.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(calls, pa.int32()), pa.array(errors, pa.string()),
                                              pa.array(replies, reply_type)], logged.names)

    now = time.time_ns()
    fresh = (F.col("batch_id") >= now - int(keep_seconds * 1e9)) & F.col("error").isNull()
    kept = latest_per_key(read_log(rows.sparkSession, root, logged).filter(fresh), ["asked"], [F.col("batch_id")])
    wanted = rows.select(F.col(key).alias("asked")).filter("asked is not null").distinct()
    write_batch(wanted.join(kept, "asked", "left_anti").repartition(parallel, "asked").mapInArrow(ask, logged), root, now)
    new = read_log(rows.sparkSession, root, logged).filter(F.col("batch_id") == now)
    known = new.unionByName(kept.select(*new.columns)).select(F.struct("asked", "calls", "error", "reply").alias("_known"))

    own = [F.col(c) for c in rows.columns if c not in {"calls", "error", *names}]
    return rows.join(known, F.col(key) == F.col("_known.asked"), "left").select(
        *own, F.coalesce("_known.calls", F.lit(0)).alias("calls"), *[F.col("_known.reply")[name].alias(name) for name in names],
        F.when(F.col("_known").isNull(), "no_key").otherwise(F.col("_known.error")).alias("error"))
