"""Memory of the Python workers that Spark keeps between tasks."""

from collections.abc import Callable, Iterator

import pyarrow as pa

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(step: Step) -> Step:
    """The same step over Arrow batches, which gives back unused memory when a task ends.

    Spark keeps idle workers and uses them in turn, so an executor can hold
    more of them than it runs tasks, each with what its last task left behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return run
