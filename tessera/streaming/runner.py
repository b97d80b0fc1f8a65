"""Starting and finishing Structured Streaming jobs over tables and topics.

Batch-style runs use ``trigger(availableNow=True)``: the query processes everything
present when it starts, in as many micro-batches as its rate limits allow, records its
progress in the checkpoint and stops.  The next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``, a file or a folder of files, read as a stream of new files."""
    folder = tables_dir.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{folder}/{name}.parquet").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream accepts the path of a single file only as a pattern.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def folder_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """A folder of files read as a stream of new files."""
    reader = spark.readStream.schema(schema).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, pattern: str, **options) -> DataFrame:
    """Kafka topics matching ``pattern`` from their earliest offsets, as the record envelope.

    Needs the Kafka connector on the classpath; the envelope columns match the topic
    logs the rest of the library reads.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", pattern)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_until_caught_up(
    writer: DataStreamWriter, checkpoint: str, path: str | None = None, no_data_batches: bool = True
) -> None:
    """Runs a streaming write over all available input, then stops; failures are raised.

    ``no_data_batches=False`` skips the extra micro-batch that only advances the watermark
    (state is then cleaned up with the next data); it suits sinks in update mode, which
    have already received every changed row.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get(_NO_DATA_BATCHES, None) if spark is not None else None
    if spark is not None and not no_data_batches:
        spark.conf.set(_NO_DATA_BATCHES, "false")
    try:
        handle = query.start(path) if path else query.start()
    finally:
        if spark is not None and not no_data_batches:
            if previous is None:
                spark.conf.unset(_NO_DATA_BATCHES)
            else:
                spark.conf.set(_NO_DATA_BATCHES, previous)
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()


def for_each_batch(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    no_data_batches: bool = True,
) -> None:
    """Runs ``fn(batch, batch_id)`` on each micro-batch until caught up."""
    run_until_caught_up(
        df.writeStream.outputMode(output_mode).foreachBatch(fn), checkpoint, no_data_batches=no_data_batches
    )
