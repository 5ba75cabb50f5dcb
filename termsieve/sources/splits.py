"""Evening out the tasks of a file scan before its texts are tokenized."""

from pyspark.sql import DataFrame


def repartition_if_needed(scan: DataFrame) -> DataFrame:
    """Deal out a scan that would leave half of the cores idle, as small or gzipped files do.

    Tokenizing costs several times as much as a shuffle. The files' sizes decide; no job is run.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan
