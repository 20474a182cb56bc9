"""Readers and writers.

Every read uses an explicit schema (never inference).  Typed views rename the
delivered columns to snake_case and derive the genre list and release year.
Stored results are Parquet folders written once; a rerun writes a new folder
instead of replacing an old one, so nothing a job did not write itself is ever
removed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.functions.columns import genre_list, release_year
from taste_engine.sources.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a delivered table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables whose text fields may hold line breaks.
TEXT_TABLES = ("movies", "tags")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one delivered table (movies, ratings, links or tags) with its explicit schema.

    A folder may hold the tables as Parquet (``movies.parquet``) or as CSV exports (``movies.csv``).
    """
    export = f"{base_dir.rstrip('/')}/{name}.csv"
    if path_exists(spark, export) and not path_exists(spark, table_path(base_dir, name)):
        return read_csv(spark, export, name, multi_line=name in TEXT_TABLES)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read a header CSV export of a delivered table with its explicit schema.

    Quotes are escaped by doubling them (RFC 4180), so a title such as
    ``"Say ""Hi"", Sam (2001)"`` stays one field.  No text stands for NULL:
    an empty unquoted field is NULL and a quoted empty field ``""`` is the
    empty string, so empty tags and missing tags stay apart.  ``multi_line`` allows
    quoted fields with line breaks, at the cost of reading each file in one task.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


# Rows in one file of an export: files with line breaks in their fields are read in one task each.
ROWS_PER_EXPORT_FILE = 1_000_000


def write_csv(table: DataFrame, path: str) -> None:
    """Export a table as a folder of header CSV files that ``read_csv`` reads back unchanged."""
    exact = {"escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.write.mode("errorifexists").options(header=True, maxRecordsPerFile=ROWS_PER_EXPORT_FILE, **exact).csv(path)


def catalog_from_raw(movies: DataFrame) -> DataFrame:
    """Typed catalogue: movie_id, title (unchanged), genres (list), year (0 when unknown)."""
    return movies.select(
        F.col("movieId").alias("movie_id"),
        F.col("title"),
        genre_list(F.col("genres")).alias("genres"),
        release_year(F.col("title")).alias("year"),
    )


def ratings_from_raw(ratings: DataFrame) -> DataFrame:
    """Typed rating events: user_id, movie_id, rating, rated_at (epoch seconds)."""
    return ratings.select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("rating"),
        F.col("timestamp").alias("rated_at"),
    )


def links_from_raw(links: DataFrame) -> DataFrame:
    """Typed external ids; imdb_id stays text so leading zeros survive."""
    return links.select(
        F.col("movieId").alias("movie_id"),
        F.col("imdbId").alias("imdb_id"),
        F.col("tmdbId").alias("tmdb_id"),
    )


def tags_from_raw(tags: DataFrame) -> DataFrame:
    """Typed tag events: user_id, movie_id, tag, tagged_at (epoch seconds)."""
    return tags.select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("tag"),
        F.col("timestamp").alias("tagged_at"),
    )


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_from_raw(read_raw(spark, base_dir, "movies"))


def load_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings_from_raw(read_raw(spark, base_dir, "ratings"))


def load_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return links_from_raw(read_raw(spark, base_dir, "links"))


def load_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return tags_from_raw(read_raw(spark, base_dir, "tags"))


# ---------------------------------------------------------------------------
# Storage for results
# ---------------------------------------------------------------------------


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored results, taken from ``spark.checkpoint.dir``.

    A session without this setting keeps them in a folder of its own in the
    warehouse, which executors share as well; stored state then ends with the session.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{spark.sparkContext.applicationId}"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder if none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{storage_root(spark)}/checkpoints")


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the storage root for one run's output."""
    return "/".join([storage_root(spark), "taste_engine", *parts, uuid.uuid4().hex])


# Version of the layout of resumable state (stream checkpoints, stored segments,
# batch-merged tables).  A release that changes what such state holds bumps it,
# so a new release never resumes from state written by an incompatible one.
STATE_LAYOUT = "state-3"


def stable_location(spark: SparkSession, *parts: str) -> str:
    """A folder under the storage root that stays the same across runs (for resumable state)."""
    return "/".join([storage_root(spark), "taste_engine", STATE_LAYOUT, *parts])


def input_key(path: str) -> str:
    """Short stable key for an input folder, used to keep resumable state apart per input."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def write_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> DataFrame:
    """Write a result once to a new folder and return it read back (cutting lineage)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def hadoop_path(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for a location, so storage checks work on any file system Spark reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system API, so any storage Spark reads works."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list:
    """Names of the files of a folder, without hidden ones (empty when it does not exist)."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())
    return sorted(name for name in names if not name.startswith("."))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that shows up under its name only when it is whole."""
    folder, name = path.rsplit("/", 1)
    fs, unfinished = hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(unfinished)
    out.write(text.encode("utf-8"))
    out.close()
    if path_exists(spark, path) or not fs.rename(unfinished, hadoop_path(spark, path)[1]):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Text of a small file."""
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """A stored folder is complete when Spark's job commit left its ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
