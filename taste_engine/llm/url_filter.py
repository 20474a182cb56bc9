"""URL filter: explicit host and path rules, and a logistic regression for all other URLs.

The regression works on hashed character n-grams of host and path.  It learns
from a small labelled URL table, and everything runs as DataFrame operations
inside the JVM.
"""

from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taste_engine.llm import urls

# Labelled URLs the regression is fitted on at most.
TRAINING_URLS = 20_000
NGRAM = 3
BUCKETS = 1 << 14


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null.

    A rule is a pair such as ``("block", "example.com/en/")``.  It fits its
    host and all subdomains when the URL's path starts with the rule's path.
    Of rules of equal length the one with the longer host wins, and block wins
    over allow for the same rule.
    """

    def rank(item):
        verdict, rule = item
        return -len(rule), -len(rule.partition("/")[0]), verdict != "block"

    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=rank, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _characters(part: Column) -> Column:
    return F.split(F.concat(F.lit("^"), part, F.lit("$")), "")


def _with_characters(frame: DataFrame) -> DataFrame:
    return frame.withColumns({"_host_chars": _characters(F.col("host")), "_path_chars": _characters(F.col("path"))})


def fit(labelled: DataFrame, training_urls: int = TRAINING_URLS):
    """Fit the regression on ``labelled`` (host, path, verdict ``allow`` or ``block``).

    At most ``training_urls`` distinct URLs are used, chosen by hash so that
    the choice doesn't depend on row order.  Rows with a null column are left
    out.  Returns a Pipeline model, or the only verdict seen (``allow`` for an
    empty table) when there is nothing to tell apart.
    """
    sample = (
        labelled.select("host", "path", "verdict")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict")
        .limit(training_urls)
        .cache()
    )
    seen = [row.verdict for row in sample.select("verdict").distinct().collect()]
    if len(seen) < 2:
        sample.unpersist()
        return seen[0] if seen else "allow"
    stages = []
    for part in ("host", "path"):
        stages += [
            NGram(n=NGRAM, inputCol=f"_{part}_chars", outputCol=f"_{part}_grams"),
            HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"_{part}_grams", outputCol=f"_{part}_hashed"),
        ]
    stages += [
        VectorAssembler(inputCols=["_host_hashed", "_path_hashed"], outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", probabilityCol="_probability",
            predictionCol="_prediction", rawPredictionCol="_raw", regParam=1e-3, maxIter=50,
        ),
    ]
    label = (F.col("verdict") == "block").cast("double")
    model = Pipeline(stages=stages).fit(_with_characters(sample).withColumn("_label", label))
    sample.unpersist()
    return model


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]], model=None) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by rule, else by the regression.

    Returns page_id, host, path, rule (null where none fits), verdict
    (``allow`` or ``block``) and p_block, the regression's probability (null
    where a rule decides or only one verdict was ever seen).  Without a
    ``model`` one is fitted on the table's own URLs that a rule decides.  A
    null URL has an empty host and path and is judged by the regression;
    repeated rows are judged alike; other columns are ignored; an empty table
    gives an empty result.
    """
    rules = list(rules)
    parts = pages.select("page_id", urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"))
    ruled = parts.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        model = fit(ruled.select("host", "path", F.col("_found.verdict").alias("verdict")))
    if isinstance(model, str):
        scored = ruled.withColumns({"_p": F.lit(None).cast("double"), "_learned": F.lit(model)})
    else:
        scored = model.transform(_with_characters(ruled)).withColumn("_p", vector_to_array("_probability")[1])
        scored = scored.withColumn("_learned", F.when(F.col("_p") >= 0.5, "block").otherwise("allow"))
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", "_learned").alias("verdict"),
        F.when(F.col("_found").isNull(), F.col("_p")).alias("p_block"),
    )
