"""Session settings for running the jobs on a large cluster.

The jobs declare plans and leave physical choices to Spark; these settings
give Spark room to make them well at tens of terabytes.  Apply them when
building the session; values are starting points to tune per cluster.
"""

# Settings for a cluster reading tens of terabytes of rating events.
SCALE_SETTINGS = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones
    # (one movie can hold a tenth of all ratings), switch joins to broadcast
    # only when a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Start with many shuffle partitions and let adaptive execution merge them.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Drop checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply(builder, settings=None):
    """Add the settings to a ``SparkSession.builder``; explicit ``settings`` override the defaults."""
    merged = dict(SCALE_SETTINGS)
    merged.update(settings or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder
