"""Size estimates that do not require scanning the data."""

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_SETTING = "spark.payloom.smallInputBytes"
SMALL_INPUT_BYTES = 8 << 20

# Target compressed input size per task when per-row processing is expensive.
_BYTES_PER_TASK = 256 << 10


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs of ``df``, ignoring filters and projections.

    An input of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the small-input threshold."""
    threshold = df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    return estimate_input_bytes(df) <= int(threshold)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input so expensive per-row work is not limited to one or two tasks."""
    if not is_small(df):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(estimate_input_bytes(df) // _BYTES_PER_TASK, num_cores)
    return df.repartition(num_partitions) if num_partitions > 2 else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
