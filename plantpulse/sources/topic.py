"""Topics as DataFrames, over Kafka or over an archive of topic records.

Kafka is the production transport. An archive holds the same records as Parquet files with the
Kafka source's columns; it is how a topic is backfilled, replayed or read without a broker. Both
give the same DataFrame, so every transform runs on either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plantpulse.schemas import MESSAGE_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """A topic to read. ``brokers`` selects Kafka; otherwise ``archive`` is a folder (or a
    single file) of archived records.

    ``fail_on_data_loss`` is off by default: offsets removed by retention are skipped instead of
    stopping the job. ``max_records_per_trigger`` caps a Kafka micro-batch; for an archive,
    ``max_files_per_trigger`` does the same per file.
    """

    topic: str
    brokers: str | None = None
    archive: str | None = None
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    max_records_per_trigger: int | None = None
    max_files_per_trigger: int | None = None

    def kafka_options(self, streaming: bool = True) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.brokers or "",
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets if streaming else "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if streaming and self.max_records_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_records_per_trigger)
        if not streaming:
            opts["endingOffsets"] = "latest"
        return opts


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts. The source lists folders; a single archived file is
    turned into a glob that matches only that file."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, name = path.rstrip("/").rsplit("/", 1)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def read_topic_stream(spark: SparkSession, src: TopicSource) -> DataFrame:
    """The topic as a streaming DataFrame of records. ``starting_offsets`` apply to Kafka; of an archive,
    all records are read."""
    if src.brokers:
        return spark.readStream.format("kafka").options(**src.kafka_options(streaming=True)).load()
    if not src.archive:
        raise ValueError("a topic source needs brokers or an archive")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if src.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(src.max_files_per_trigger))
    return reader.parquet(streamable_path(spark, src.archive))


@dataclass(frozen=True)
class TopicSink:
    """A topic to publish to: Kafka when ``brokers`` is set, else files of ``key``/``value``
    under ``archive``. Producer settings default to small batches that go out quickly."""

    topic: str
    brokers: str | None = None
    archive: str | None = None
    acks: str = "1"
    linger_ms: int = 50
    batch_size: int = 64_000
    retries: int = 5

    def kafka_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers or "",
            "topic": self.topic,
            "kafka.acks": self.acks,
            "kafka.linger.ms": str(self.linger_ms),
            "kafka.batch.size": str(self.batch_size),
            "kafka.retries": str(self.retries),
        }


def publish_stream(messages: DataFrame, sink: TopicSink, checkpoint: str) -> DataStreamWriter:
    """A stream of ``key``/``value`` records to a topic, append mode, checkpointed. Kafka delivery
    is at least once: records of a batch in flight at a failure are sent again on restart."""
    writer = messages.select("key", "value").writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if sink.brokers:
        return writer.format("kafka").options(**sink.kafka_options())
    return writer.format("parquet").option("path", sink.archive)


def publish_batch(messages: DataFrame, sink: TopicSink) -> None:
    """Write ``key``/``value`` records to a topic in one batch job."""
    if sink.brokers:
        messages.select("key", "value").write.format("kafka").options(**sink.kafka_options()).save()
    else:
        messages.select("key", "value").write.mode("append").parquet(sink.archive)
