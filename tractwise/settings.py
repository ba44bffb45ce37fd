"""Tuning parameters, read from the Spark session config so they can be set with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join. Larger tables use a shuffle join.
BROADCAST_BYTES = IntSetting("spark.tractwise.broadcastBytes", 128 * 1024 * 1024)

# Row count above which a join key is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = IntSetting("spark.tractwise.hotKeyRows", 500_000)

# Box count above which a grid cell's point-in-box tests are split across multiple tasks.
CROWDED_CELL_BOXES = IntSetting("spark.tractwise.crowdedCellBoxes", 1_000)

# Maximum rows per task in each training iteration.
TRAINING_ROWS_PER_TASK = IntSetting("spark.tractwise.trainingRowsPerTask", 1_000_000)

# Maximum bytes collected per training iteration. Partial sums are tree-aggregated until they fit.
COLLECT_BYTES = IntSetting("spark.tractwise.collectBytes", 16 * 1024 * 1024)

# Maximum input size of a streaming micro-batch.
STREAM_BATCH_BYTES = IntSetting("spark.tractwise.streamBatchBytes", 256 * 1024**3)
