"""Periods of steady mean in each movie's rating history."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.functions.columns import is_valid_rating, utc_date

SCHEMA = "movie_id bigint, period int, from_day date, to_day date, n_ratings bigint, avg_rating double, change double"


def best_cuts(counts: np.ndarray, sums: np.ndarray, squares: float, penalty: float) -> list[int]:
    """Where the periods of a history start: at 0 and at each cut of the cheapest division.

    ``counts`` and ``sums`` hold the number and sum of each day's ratings and
    ``squares`` the sum of all squared ratings.  A division costs its squared
    deviations from the periods' means, plus ``penalty`` x variance x ln(n) for
    each cut.  Of equally cheap ones the one with the fewest periods wins, then
    that with the earliest cuts.

    Days are added from the last to the first.  A later cut that is already
    dearer than a cut here, by more than the cut itself, never pays again and is
    dropped, so steady stretches of history cost little.
    """
    n, days = counts.sum(), len(counts)
    mean = sums.sum() / n
    spread = max(squares - mean * sums.sum(), 0.0)
    per_cut = penalty * spread / n * np.log(n)
    # Costs that differ by less than this differ by rounding alone.
    same = 1e-11 * spread
    number = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    above = np.concatenate([[0], np.cumsum(sums)]) - mean * number
    # periods[i]: of the cheapest division of days i to the end; cut[i]: where its first period ends.
    periods, cut = [0] * (days + 1), [0] * (days + 1)
    # What is known of each end that may still pay, a column each: the cost of all that follows (less the squares,
    # which all divisions share), above, number, and the end itself.  The first m columns are in use.
    known, m = np.empty((4, days + 1)), 1
    known[:, 0] = 0.0, above[days], number[days], days
    after_all, above_all, number_all, ends_all = known
    for first, (above_first, number_first) in enumerate(zip(above[-2::-1].tolist(), number[-2::-1].tolist(), strict=True), 1):
        first = days - first
        whole = above_all[:m] - above_first
        whole *= whole
        whole /= number_all[:m] - number_first
        np.subtract(after_all[:m], whole, whole)
        at = whole.argmin()
        least = float(whole[at])
        near = whole <= least + same
        if np.count_nonzero(near) == 1:
            end = int(ends_all[at])
        else:
            _, end = min((periods[int(end)], int(end)) for end in ends_all[:m][near])
        cut[first], periods[first] = end, periods[end] + 1
        # Dropping ends now and then is enough, since those that don't pay are never the cheapest.
        if first % 16 == 0:
            pays = np.flatnonzero(whole <= least + per_cut + same)
            m = len(pays)
            known[:, :m] = known[:, pays]
        after_all[m], above_all[m], number_all[m], ends_all[m] = least + per_cut, above_first, number_first, first
        m += 1
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = cut[at]
    return starts


def rating_shifts(ratings: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Cut each movie's rating history into periods of steady mean, cheapest division first (see ``best_cuts``).

    Returns a row per movie and period with its first and last day, ratings,
    mean, and ``change`` against the period before.  Only ratings on the scale
    with a movie and a time count; repeats count too.

    Ratings are added up by movie and day before any movie is looked at as a
    whole, so even the most popular movie is no more than its days.
    """
    if penalty < 0:
        raise ValueError("penalty must not be negative")
    # Half steps are whole numbers, so sums are exact.
    steps = (F.col("rating") * 2).cast("long")
    daily = (
        ratings.where(is_valid_rating(F.col("rating")) & F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
        .groupBy("movie_id", utc_date(F.col("rated_at")).alias("day"))
        .agg(F.count("*").alias("n"), F.sum(steps).alias("steps"), F.sum(steps * steps).alias("squares"))
    )

    histories = daily.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("day", "n", "steps"))).alias("history"), F.sum("squares").alias("squares"))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history = batch.column("history")
            day, n, steps = (column.to_numpy(zero_copy_only=False) for column in history.flatten().flatten())
            bounds = np.concatenate([[0], np.cumsum(history.value_lengths().to_numpy())])
            cuts = [best_cuts(n[a:b], steps[a:b], float(s), penalty) for a, b, s in zip(bounds[:-1], bounds[1:], batch.column("squares").to_pylist(), strict=True)]
            periods = np.array([len(starts) for starts in cuts], int)
            if not len(periods):
                continue
            starts = np.concatenate(cuts).astype(int) + np.repeat(bounds[:-1], periods)
            period = np.arange(len(starts)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
            n_ratings = np.add.reduceat(n, starts)
            means = np.add.reduceat(steps, starts) / (2 * n_ratings)
            columns = [
                np.repeat(batch.column("movie_id").to_numpy(), periods), period.astype(np.int32), day[starts], day[np.append(starts[1:], len(day)) - 1],
                n_ratings, means, pa.array(np.diff(means, prepend=0.0), mask=period == 1),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], SCHEMA.replace(",", "").split()[::2])

    return histories.mapInArrow(divide, SCHEMA)
