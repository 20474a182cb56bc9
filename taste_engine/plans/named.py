"""All jobs by name, and the job that sorts the result of any of them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from taste_engine.operators import results
from taste_engine.plans import analyses, jobs, streams


def available() -> dict[str, Callable[..., DataFrame]]:
    """The ``*_job`` functions, named without the suffix; each takes a session and a folder of tables."""
    found = {}
    for module in (jobs, analyses, streams):
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[: -len("_job")]] = getattr(module, name)
    return found | {"sort_result": sort_result_job}


def sort_result_job(
    spark: SparkSession, base_dir: str, result: str = "favorite_genres", column: str = "watches", descending: bool = True,
    start: int = 1, size=None, parameters: dict | None = None,
) -> DataFrame:
    """Any job's result sorted by any of its columns, from a line on, numbered by position in the whole ordering.

    ``result`` names the job and ``parameters`` go to it.  Nulls come first in
    ascending order and last in descending order; ties go by the other columns
    from left to right.  Without ``size`` all lines from ``start`` on are returned.
    """
    job = available().get(result)
    if job is None:
        raise ValueError(f"no result is named {result!r}")
    return results.sorted_lines(job(spark, base_dir, **(parameters or {})), column, descending, start, size)
