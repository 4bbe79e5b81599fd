"""Reader and writer for counts stored as Hadoop SequenceFiles with `Text` keys and `IntWritable` values.

Spark has no DataFrame source for this format, so this module uses the RDD API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.operators.counts import MAX_INT32
from hantally.sources.storage import check_path_not_exists
from hantally.sources.versions import resolve_current

_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_KEY_CLASS = "org.apache.hadoop.io.Text"
_VALUE_CLASS = "org.apache.hadoop.io.IntWritable"


def write_sequence_counts(counts: DataFrame, path: str) -> None:
    """Write `word` and `cnt` to a new directory. The job fails if a count overflows a 32-bit integer."""
    check_path_not_exists(counts.sparkSession, path)
    overflow_error = F.raise_error(
        F.format_string("the count %s of '%s' does not fit 32 bits", "cnt", "word")
    )
    value = F.when(
        F.col("cnt").between(-MAX_INT32 - 1, MAX_INT32), F.col("cnt").cast("int")
    ).otherwise(overflow_error)
    records = counts.select("word", value.alias("cnt")).rdd.map(tuple)
    records.saveAsNewAPIHadoopFile(path, _OUTPUT_FORMAT, _KEY_CLASS, _VALUE_CLASS)


def read_sequence_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read `word` and the 32-bit `cnt`, using the latest version if the directory is versioned."""
    records = spark.sparkContext.sequenceFile(
        resolve_current(spark, path), _KEY_CLASS, _VALUE_CLASS
    )
    return spark.createDataFrame(records, "word string, cnt int", verifySchema=False)
