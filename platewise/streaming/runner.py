"""Run streaming queries that write to an output folder with exactly-once semantics across restarts."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from platewise.corpus import Corpus
from platewise.placement import short_lived_results
from platewise.sources.folders import Folder
from platewise.sources.outputs import Output, Update
from platewise.sources.tables import stream_table


class TriggerConfig(NamedTuple):
    """Micro-batch trigger settings. Without an `interval` such as "1 minute", the query stops once it has caught up."""

    files_per_batch: int | None = None
    interval: str | None = None


def read_input_stream(corpus: Corpus, table: str, pace: TriggerConfig) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_table(corpus.spark, corpus.folder, table, pace.files_per_batch)


def run(
    name: str,
    stream: DataFrame,
    write: Callable[[Update, DataFrame], object],
    output: Output,
    pace: TriggerConfig,
    mode: str = "append",
) -> Output:
    """Pass each micro-batch to `write`, and commit its writes atomically with the batch ID.

    On restart, Spark replays the in-flight batch. If it was already committed, it goes to a no-op sink, because Spark
    must still evaluate it to update the state store. Intermediate results are released after each batch.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= output.last_batch(name):
            batch_df.write.format("noop").mode("append").save()
            output.show_current()
            return
        with short_lived_results(output.spark), output.update(
            batches={name: batch_id}
        ) as update:
            write(update, batch_df)

    writer = stream.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return _run_until_stopped(
        name, writer, output, pace, has_begun=output.last_batch(name) >= 0
    )


def append(
    table: str, stream: DataFrame, output: Output, pace: TriggerConfig
) -> Output:
    """Append a stream to a table using Spark's file sink, whose metadata log guarantees exactly-once output."""
    if table not in output:
        with output.update() as update:
            update.reserve(table, stream.schema)
    (path,) = output.locations(table)
    has_begun = bool(Folder(output.spark, path).names("_spark_metadata/[0-9]*"))
    return _run_until_stopped(
        table,
        stream.writeStream.format("parquet").option("path", path),
        output,
        pace,
        has_begun,
    )


def _run_until_stopped(
    name: str,
    writer: DataStreamWriter,
    output: Output,
    pace: TriggerConfig,
    has_begun: bool,
) -> Output:
    checkpoint_dir = f"_streams/{name}"
    if has_begun and not output.folder.exists(checkpoint_dir):
        raise RuntimeError(
            f"{output.folder / checkpoint_dir} is missing, so the stream cannot tell what it has read"
        )
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", output.folder / checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return output
