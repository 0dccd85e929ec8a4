"""Job settings, connector options and durations, without a Spark session."""

import pytest

from plantpulse.config import PipelineConfig, duration_seconds, object_store_conf, spark_interval
from plantpulse.sources.topic import TopicSink, TopicSource
from plantpulse.streaming.jobs import alert_sink_of, source_of


def test_settings_from_environment():
    env = {"KAFKA_BOOTSTRAP_SERVERS": "b1:9092,b2:9092", "SOURCE_TOPIC": "src", "S3_BUCKET_ROOT": "s3a://bucket",
           "MAX_OFFSETS_PER_TRIGGER": "1000", "WINDOW": "1 minute", "WATERMARK": "2 minutes", "TRIGGER": "30 seconds"}
    cfg = PipelineConfig.from_env(env)
    assert cfg.curated == "s3a://bucket/curated" and cfg.checkpoints == "s3a://bucket/_chk"
    assert (cfg.window_seconds, cfg.watermark_seconds, cfg.trigger_seconds) == (60, 120, 30)
    assert not cfg.debug_sinks and PipelineConfig.from_env(env | {"DEBUG_SINKS": "1"}).debug_sinks
    with pytest.raises(ValueError):
        PipelineConfig.from_env({})
    opts = source_of(cfg).kafka_options()
    assert opts["subscribe"] == "src" and opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["failOnDataLoss"] == "false" and opts["startingOffsets"] == "latest"
    assert alert_sink_of(cfg).kafka_options()["topic"] == "sensor_alerts"


def test_batch_reads_start_at_earliest():
    opts = TopicSource("t", brokers="b:9092", starting_offsets="latest").kafka_options(streaming=False)
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"


def test_producer_settings():
    opts = TopicSink("t", brokers="b:9092").kafka_options()
    assert (opts["kafka.acks"], opts["kafka.linger.ms"], opts["kafka.batch.size"], opts["kafka.retries"]) == (
        "1", "50", "64000", "5")


def test_object_store_and_durations():
    conf = object_store_conf("http://store:9000", tls=False)
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert duration_seconds("2 hours 5 minutes") == 7500 and spark_interval(0.5) == "500000 microseconds"
