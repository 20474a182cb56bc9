"""Send results that were found by content back to the documents they belong to."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "bucket int, ids binary, items binary"


def pack(ids: np.ndarray, items: np.ndarray, buckets: int) -> pa.Table:
    """Items of eight bytes and the documents they are for, packed into a row for each bucket of documents."""
    own = ids % buckets
    order = np.argsort(own, kind="stable")
    present, starts = np.unique(own[order], return_index=True)
    packed = {
        name: pa.array([part.tobytes() for part in np.split(column[order], starts[1:])][: len(present)], pa.binary())
        for name, column in (("ids", ids.astype(np.int64)), ("items", items))
    }
    return pa.table({"bucket": pa.array(present, pa.int32())} | packed)


def by_document(packed: DataFrame) -> DataFrame:
    """One row for each document that has items: doc_id and ``own``, all its items in one binary."""

    def collect(group: pa.Table) -> pa.Table:
        ids, items = (np.frombuffer(b"".join(group.column(name).to_pylist()), np.int64) for name in ("ids", "items"))
        order = np.argsort(ids, kind="stable")
        present, starts = np.unique(ids[order], return_index=True)
        parts = [part.tobytes() for part in np.split(items[order], starts[1:])][: len(present)]
        return pa.table({"doc_id": pa.array(present, pa.int64()), "own": pa.array(parts, pa.binary())})

    return packed.groupBy("bucket").applyInArrow(collect, "doc_id long, own binary")
