"""Taste features and k-means audience segments.

A user's taste is the competition rank (1..5) of each genre label in the user's
favourites, 6 for a label outside them.  The vocabulary is every label some
user ranks at most 5; it stays in the plan, as one value that all users share.
Vectors are built per user from a label -> rank map, so no pivot job discovers
column values and no user x label cross join is planned.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.operators.profiles import favorite_genres
from taste_engine.sources.tables import ensure_checkpoint_dir, is_complete, list_dirs

# Value of a label that is not among a user's five favourite ranks.
OUTSIDE_TOP = 6

# Different points in one partition of the k-means input.
POINTS_PER_PARTITION = 20_000


def taste_arrays(counts: DataFrame) -> DataFrame:
    """Per user with a favourite label: ``labels``, the whole vocabulary, and ``taste``, a value for each of them.

    Each user's label -> rank map is checkpointed once, so the vocabulary and
    the arrays are both read from it instead of recomputing the genre counts.
    So is the vocabulary, which every later step refers to.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    ranks = (
        favorite_genres(counts, k=5)
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("genre", "rank"))).alias("ranks"))
        .checkpoint()
    )
    labels = ranks.select(F.explode(F.map_keys("ranks")).alias("genre")).agg(F.sort_array(F.collect_set("genre"))).checkpoint().scalar()
    taste = F.transform("labels", lambda g: F.coalesce(F.element_at(F.col("ranks"), g), F.lit(OUTSIDE_TOP)))
    return ranks.withColumn("labels", labels).select("user_id", "labels", taste.alias("taste"))


def _long_form(arrays: DataFrame) -> DataFrame:
    pairs = F.explode(F.arrays_zip(F.col("labels").alias("genre"), F.col("taste").alias("value")))
    return arrays.select("user_id", pairs.alias("f")).select("user_id", F.col("f.genre").alias("genre"), F.col("f.value").cast("int").alias("value"))


def taste_features(counts: DataFrame) -> DataFrame:
    """Long form: one row per user and vocabulary label, value = rank if at most 5 else 6."""
    return _long_form(taste_arrays(counts))


def label_deviations(features: DataFrame) -> DataFrame:
    """Sample standard deviation of each label's values over users (one row per label)."""
    return features.groupBy("genre").agg(F.stddev_samp(F.col("value").cast("double")).alias("sd"))


def standardized_features(features: DataFrame) -> DataFrame:
    """Taste values divided by the label's sample standard deviation; 0.0 where it is 0 or undefined."""
    return features.join(label_deviations(features), "genre").select(
        "user_id", "genre", F.when(F.col("sd") != 0, F.col("value") / F.col("sd")).otherwise(F.lit(0.0)).alias("value")
    )


def _shared_deviations(arrays: DataFrame) -> DataFrame:
    """As ``label_deviations``, from the number of users of each taste; whole numbers keep the sums exact."""
    tastes = arrays.groupBy("labels", "taste").agg(F.count(F.lit(1)).alias("users"))
    values = tastes.select("users", F.explode(F.arrays_zip(F.col("labels").alias("genre"), F.col("taste").alias("value"))).alias("f"))
    value = F.col("f.value").cast("long")
    sums = values.groupBy(F.col("f.genre").alias("genre")).agg(
        *(F.sum(F.col("users") * part).cast("decimal(19,0)").alias(name) for name, part in (("n", F.lit(1)), ("s", value), ("ss", value * value)))
    )
    variance = (F.col("n") * F.col("ss") - F.col("s") * F.col("s")).cast("double") / (F.col("n") * (F.col("n") - 1)).cast("double")
    return sums.select("genre", F.when(F.col("n") > 1, F.sqrt(variance)).alias("sd"))


def feature_vectors(counts: DataFrame, standardize: bool = False) -> DataFrame:
    """Per user: ``features`` as an ML vector, optionally divided per label by its deviation."""
    arrays = taste_arrays(counts)
    taste = F.transform("taste", lambda v: v.cast("double"))
    if standardize:
        by_label = _shared_deviations(arrays).agg(F.map_from_entries(F.collect_list(F.struct("genre", F.coalesce("sd", F.lit(0.0))))))
        arrays = arrays.withColumn("sds", by_label.checkpoint().scalar())
        sds = F.transform("labels", lambda g: F.element_at(F.col("sds"), g))
        taste = F.zip_with(taste, sds, lambda v, sd: F.when(sd != 0, v / sd).otherwise(F.lit(0.0)))
    return arrays.select("user_id", array_to_vector(taste).alias("features"))


def fit_segments(vectors: DataFrame, k: int = 16, seed: int = 69, partitions: int = 0):
    """Fit Euclidean k-means (k-means|| seeding, 20 iterations, tolerance 1e-4).

    Users with the same features are one point, weighted by their number, so a
    round costs as much as there are different tastes.  Points are
    hash-partitioned and sorted, in a number of partitions that follows from
    their number, so a seed gives the same model whatever the input layout.
    They are cached for the iterations and released afterwards.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    points = vectors.groupBy(vector_to_array("features").alias("at")).agg(F.count(F.lit(1)).cast("double").alias("users")).checkpoint()
    n = partitions or points.count() // POINTS_PER_PARTITION + 1
    points = points.repartition(n, "at").sortWithinPartitions("at").select(array_to_vector("at").alias("features"), "users").persist()
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=20, tol=1e-4, initMode="k-means||", featuresCol="features", weightCol="users"
        ).fit(points)
    finally:
        points.unpersist()
    return model


def assign_segments(model, vectors: DataFrame) -> DataFrame:
    """Each user's nearest centre: (user_id, segment)."""
    return model.transform(vectors).select("user_id", F.col("prediction").cast("int").alias("segment"))


def write_segments(segments: DataFrame, path: str) -> DataFrame:
    """Store an assignment as a header CSV folder of user_id and segment.

    Spark's job commit writes ``_SUCCESS`` last, which marks the store complete.
    """
    segments.select("user_id", "segment").write.mode("errorifexists").option("header", True).csv(path)
    return read_segments(segments.sparkSession, path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored assignment with its explicit schema."""
    return spark.read.schema("user_id BIGINT, segment INT").option("header", True).csv(path)


def latest_complete(spark: SparkSession, store: str):
    """Newest complete version folder of a store, or None."""
    for name in reversed(list_dirs(spark, store)):
        path = f"{store.rstrip('/')}/{name}"
        if name.startswith("v=") and is_complete(spark, path):
            return path
    return None


def load_or_build_segments(spark: SparkSession, store: str, build, refresh: bool = False) -> DataFrame:
    """Reuse the newest complete stored assignment, else build one and store it.

    ``build`` is a no-argument callable returning the assignment DataFrame.
    A refresh (or a missing or incomplete store) writes a new version folder,
    named by time so that the newest sorts last; older versions are left in place.
    """
    import time
    import uuid

    if not refresh:
        found = latest_complete(spark, store)
        if found:
            return read_segments(spark, found)
    version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return write_segments(build(), f"{store.rstrip('/')}/{version}")


def without_segment(arrays: DataFrame, segments: DataFrame) -> DataFrame:
    """The users of ``taste_arrays`` that an assignment lacks."""
    return arrays.join(segments.hint("merge"), "user_id", "left_anti")


def segment_profiles(segments: DataFrame, arrays: DataFrame) -> DataFrame:
    """Per segment: its size and the mean taste value of its members per label (long form).

    ``arrays`` comes from ``taste_arrays``.  Both tables have a row for each
    user, so neither is ever sent whole to all executors, however small its files are.
    """
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n_users"))
    tastes = segments.hint("merge").join(arrays, "user_id").groupBy("segment", "labels", "taste").agg(F.count(F.lit(1)).alias("users"))
    means = (
        tastes.select("segment", "users", F.inline(F.arrays_zip(F.col("labels").alias("genre"), F.col("taste").alias("value"))))
        .groupBy("segment", "genre")
        .agg((F.sum(F.col("value") * F.col("users")) / F.sum("users")).alias("mean_value"))
    )
    return sizes.join(means, "segment").select("segment", "n_users", "genre", "mean_value")


def compare_segment_counts(counts: DataFrame, ks, tries: int = 2) -> DataFrame:
    """Segment all users by taste for each k of ``ks`` and judge how well the segments part them.

    Returns k, cost (sum of squared distances to the segments' means),
    silhouette (mean over users, by squared distance) and is_best (the greatest
    silhouette, the smallest k of equal ones).  Each k-means runs ``tries``
    times from different starts, and the least cost counts.

    Users of the same taste are one point with a weight, and sums over each
    segment give the distances to all its members, so no two users are compared.
    """
    taste = F.transform("taste", lambda v: v.cast("double"))
    tastes = taste_arrays(counts).groupBy(taste.alias("taste")).agg(F.count(F.lit(1)).cast("double").alias("users"))
    tastes = tastes.checkpoint()
    tastes = tastes.repartition(tastes.count() // POINTS_PER_PARTITION + 1, "taste").sortWithinPartitions("taste")
    points = tastes.select("taste", "users", array_to_vector("taste").alias("features")).persist()
    judged = []
    try:
        for k in sorted(set(ks)) if not points.isEmpty() else ():
            if k < 2:
                assigned = points.withColumn("prediction", F.lit(0))
            else:
                models = [KMeans(k=k, seed=seed, maxIter=20, weightCol="users").fit(points) for seed in range(tries)]
                assigned = min(models, key=lambda model: model.summary.trainingCost).transform(points)
            judged.append((k, *_cost_and_silhouette(assigned)))
    finally:
        points.unpersist()
    best = max(judged, key=lambda row: (row[2], -row[0]), default=None)
    return counts.sparkSession.createDataFrame([(*row, row == best) for row in judged], "k int, cost double, silhouette double, is_best boolean")


def _cost_and_silhouette(assigned: DataFrame) -> tuple[float, float]:
    """Of weighted points (taste, users, prediction)."""

    def product(one, other):
        return F.aggregate(F.zip_with(one, other, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)

    values = assigned.select("prediction", "users", F.posexplode("taste").alias("at", "value"))
    sums = values.groupBy("prediction", "at").agg(F.sum(F.col("users") * F.col("value")).alias("sum"), F.sum(F.col("users") * F.col("value") * F.col("value")).alias("squares"))
    sums = sums.groupBy("prediction").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "sum"))), lambda s: s["sum"]).alias("sums"), F.sum("squares").alias("squares"))
    segments = sums.join(assigned.groupBy("prediction").agg(F.sum("users").alias("n")), "prediction")
    cost = segments.agg(F.sum(F.col("squares") - product("sums", "sums") / F.col("n"))).first()[0]

    # A row for each segment: as few as the k asked for.
    every = segments.agg(F.collect_list(F.struct("prediction", "n", "sums", "squares"))).scalar()
    # Sum of squared distances from a point to all members of a segment.
    away = F.transform(
        "segments", lambda s: F.struct(s["prediction"].alias("segment"), s["n"].alias("n"), (s["n"] * F.col("own") - 2 * product("taste", s["sums"]) + s["squares"]).alias("total"))
    )
    points = assigned.withColumn("segments", every).withColumn("own", product("taste", "taste")).withColumn("away", away)
    inside = F.filter("away", lambda s: s["segment"] == F.col("prediction"))[0]
    outside = F.array_min(F.transform(F.filter("away", lambda s: s["segment"] != F.col("prediction")), lambda s: s["total"] / s["n"]))
    points = points.select("users", F.when(inside["n"] > 1, inside["total"] / (inside["n"] - 1)).alias("a"), outside.alias("b"))
    apart = F.when(F.greatest("a", "b") > 0, (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    silhouette = F.coalesce(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), apart), F.lit(0.0))
    return cost, points.agg(F.sum(silhouette * F.col("users")) / F.sum("users")).first()[0]
