"""Movies near a user's taste: random walks with restart over who rated what."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taste_engine.sources.tables import write_table

# Users whose walks are computed together, one column each.
TOGETHER = 16
# What a score may lack, as a share of its value.
TOLERANCE = 0.0005
# Ratings whose links a task holds at once, about.
LINKS_PER_PART = 6_000_000


def movies_near_taste(catalog: DataFrame, ratings: DataFrame, users: Iterable[int], out: str, restart: float = 0.5, unseen: bool = True) -> DataFrame:
    """How often a random walk from each listed user comes by each movie.

    Users and the catalogue movies that they have a rating row for are linked
    once, whatever the rating.  Each step of a walk returns to its user with
    probability ``restart`` and otherwise follows any link of where it is.
    Returns user_id, movie_id and score, the long-run share of steps at the
    movie, for all movies that the walk can reach; ``unseen`` leaves out those
    that the user has rated.  Users without links get no rows.

    Users are shared out in parts, and each part keeps its links packed.  Only
    a number for each movie of a part travels between rounds, not each link.

    ``out`` is a new folder for the links and the state after each round.
    """
    if not 0 < restart < 1:
        raise ValueError("restart must lie between 0 and 1")
    users = sorted(set(users))
    rated = ratings.where("user_id is not null").select("user_id", "movie_id").join(catalog.select("movie_id"), "movie_id", "left_semi")
    own = write_table(rated.where(F.col("user_id").isin(users)).distinct(), f"{out}/own")
    parts = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // LINKS_PER_PART))
    links = rated.select(F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int").alias("part"), "user_id", "movie_id").groupBy("part").applyInArrow(_pack, PACKED)
    links = write_table(links, f"{out}/links")
    by_movie = links.mapInArrow(_movies_of_parts, "movie_id long, part int, links long").groupBy("movie_id")
    by_movie = write_table(by_movie.agg(F.sum("links").alias("movie_links"), F.collect_list("part").alias("parts")), f"{out}/movies")
    groups = [users[start : start + TOGETHER] for start in range(0, len(users), TOGETHER)]
    walks = [_walk(links, own, by_movie, group, restart, f"{out}/walks-{at}") for at, group in enumerate(groups)]
    scores = reduce(DataFrame.union, walks, own.select("user_id", "movie_id", F.lit(0.0).alias("score")).limit(0))
    return scores.join(own, ["user_id", "movie_id"], "left_anti") if unseen else scores


# The links of a part: its movies, how many links each user has, and for each link, user by user, the place of its movie.
PACKED = "part int, movies binary, user_links binary, places binary"


def _pack(rated: pa.Table) -> pa.Table:
    """Links of one part, each once."""
    movies, places = np.unique(rated.column("movie_id").to_numpy(), return_inverse=True)
    users, owners = np.unique(rated.column("user_id").to_numpy(), return_inverse=True)
    links = np.unique(owners * len(movies) + places)
    packed = {"movies": movies, "user_links": np.bincount(links // len(movies), minlength=len(users)), "places": (links % len(movies)).astype(np.int32)}
    return pa.table({"part": rated.column("part")[:1]} | {name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()})


def _unpack(part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(part["movies"], np.int64), np.frombuffer(part["user_links"], np.int64), np.frombuffer(part["places"], np.int32)


def _movies_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The movies of each part and their links there."""
    for batch in batches:
        for at in range(batch.num_rows):
            part = batch.slice(at, 1).to_pylist()[0]
            movies, _, places = _unpack(part)
            yield pa.RecordBatch.from_pydict({"movie_id": movies, "part": np.full(len(movies), part["part"], np.int32), "links": np.bincount(places, minlength=len(movies))})


def _walk(links: DataFrame, own: DataFrame, by_movie: DataFrame, users: list[int], restart: float, out: str) -> DataFrame:
    """Scores of the movies for a few users: the sum over all numbers of steps since the last restart.

    Each round adds the visits two steps later.  Visits divided by a movie's
    links are averages of those of the round before, so from their maximum a
    bound follows for all rounds to come.  The walk ends when this bound is
    within the tolerance for every movie and no movie was reached for the first time.
    """
    names = [str(at) for at in range(len(users))]
    go_on = 1 - restart

    def sums(value) -> list[Column]:
        return [F.sum(value(name)).alias(name) for name in names]

    def two_steps(links: pa.Table, leaving: pa.Table) -> pa.Table:
        """From the movies to the users of one part and on to their movies."""
        movies, user_links, places = _unpack(links.to_pylist()[0])
        ends = np.cumsum(user_links)
        at = np.searchsorted(movies, leaving.column("movie_id").to_numpy())
        arriving = {}
        for name in names:
            visits = np.zeros(len(movies))
            visits[at] = leaving.column(name).to_numpy()
            at_users = np.add.reduceat(visits[places], ends - user_links) * go_on / user_links
            arriving[name] = np.bincount(places, np.repeat(at_users, user_links), len(movies))
        reached = np.any([visits > 0 for visits in arriving.values()], axis=0)
        return pa.table({"movie_id": movies[reached]} | {name: visits[reached] for name, visits in arriving.items()})

    user_links = own.groupBy("user_id").agg(F.count("*").alias("user_links"))
    first = {name: F.when(F.col("user_id") == user, restart * go_on / F.col("user_links")).otherwise(0.0) for name, user in zip(names, users, strict=True)}
    now = own.where(F.col("user_id").isin(users)).join(user_links, "user_id").groupBy("movie_id").agg(*sums(first.get))
    state = now.join(by_movie, "movie_id").select("movie_id", "movie_links", "parts", *names, *(F.col(name).alias(f"sum_{name}") for name in names))
    reached, rounds = None, 0
    while True:
        state = write_table(state, f"{out}/{rounds}")
        links_of = F.col("movie_links")
        # For each user: movies reached, most visits per link in this round, and most links per score.
        figures = state.agg(
            *(F.count_if(F.col(f"sum_{name}") > 0) for name in names),
            *(F.max(F.col(name) / links_of) for name in names),
            *(F.max(F.when(F.col(f"sum_{name}") > 0, links_of / F.col(f"sum_{name}"))) for name in names),
        ).first()
        n = len(names)
        counts, visits, weakest = figures[:n], figures[n : 2 * n], figures[2 * n :]
        to_come = go_on**2 / (1 - go_on**2)
        if counts == reached and all((most or 0) * (weak or 0) * to_come <= TOLERANCE for most, weak in zip(visits, weakest, strict=True)):
            break
        reached, rounds = counts, rounds + 1
        leaving = state.select(F.explode("parts").alias("part"), "movie_id", *((go_on * F.col(name) / links_of).alias(name) for name in names))
        arriving = links.groupBy("part").cogroup(leaving.groupBy("part")).applyInArrow(two_steps, ", ".join(["movie_id long", *(f"`{name}` double" for name in names)]))
        now = arriving.groupBy("movie_id").agg(*sums(F.col)).join(by_movie, "movie_id")
        before = state.select("movie_id", *(F.col(f"sum_{name}").alias(f"old_{name}") for name in names))
        total = [(F.col(name) + F.coalesce(f"old_{name}", F.lit(0.0))).alias(f"sum_{name}") for name in names]
        # A movie that was reached stays reached: the walk can step back over the link it came by.
        state = now.join(before, "movie_id", "left").select("movie_id", "movie_links", "parts", *names, *total)
    scores = F.explode(F.array(*(F.struct(F.lit(user).cast("bigint").alias("user_id"), F.col(f"sum_{name}").alias("score")) for name, user in zip(names, users, strict=True))))
    return state.select("movie_id", scores.alias("walk")).select("walk.user_id", "movie_id", "walk.score").where("score > 0")
