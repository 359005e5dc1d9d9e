"""User code hooks: a pluggable external service and typed one-to-one record translation.

Both run Python inside tasks over Arrow batches (``mapInArrow``): the service is opened
once per task, and the translator is applied to each record of a batch.
"""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Ship this module's functions to Python workers by value, so executors run them
# without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def service_lookup(df: DataFrame, open_service: Callable[[], object], reply: T.StructType) -> DataFrame:
    """Attach a service's reply to each row. ``open_service()`` runs once per task and
    returns an object whose ``get()`` gives a dict with the ``reply`` fields."""
    out_schema = T.StructType(df.schema.fields + reply.fields)
    names = [f.name for f in reply.fields]

    def run(batches):
        service = open_service()
        answer = service.get() or {}
        for batch in batches:
            replies = [pa.array([answer.get(f.name)] * batch.num_rows, to_arrow_type(f.dataType)) for f in reply.fields]
            yield pa.RecordBatch.from_arrays([*batch.columns, *replies], [*batch.schema.names, *names])

    return df.mapInArrow(run, out_schema)


def translate_records(df: DataFrame, fn: Callable[[dict], dict | None], schema: T.StructType) -> DataFrame:
    """Apply ``fn`` (record dict → record dict of ``schema``) to every record; a ``None``
    result gives a row of nulls, so the mapping stays one-to-one."""
    def run(batches):
        for batch in batches:
            out = [fn(r) or {} for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o.get(f.name) for o in out], to_arrow_type(f.dataType)) for f in schema.fields],
                [f.name for f in schema.fields])

    return df.mapInArrow(run, schema)


class StaticReply:
    """A service that answers every call with one fixed record."""

    def __init__(self, record: dict):
        self.record = record

    def get(self) -> dict:
        return dict(self.record)
