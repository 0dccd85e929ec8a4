"""Pipeline settings and the shared working folder.

The streaming job is configured by environment variables; every setting is also a field of
:class:`PipelineConfig`, and so are the thresholds of the quality and alert rules.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Thresholds:
    """Valid ranges and alert thresholds of a reading."""

    temp_low: float = -50.0       # clean temperatures lie strictly above this
    temp_high: float = 150.0      # ... and strictly below this
    vibration_low: float = 0.0    # clean vibrations are at least this
    hot: float = 85.0             # temperatures above this alert
    vibrating: float = 0.5        # vibrations above this alert


_UNIT_SECONDS = {
    "microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "minute": 60, "hour": 3600,
    "day": 86400, "week": 604800,
}


def duration_seconds(text: str | int | float) -> float:
    """Seconds in a duration such as ``"30 seconds"``, ``"1 minute"`` or ``"2 hours 5 minutes"``."""
    if isinstance(text, (int, float)):
        return float(text)
    parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-z]+)", text.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {text!r}")
    total = 0.0
    for amount, unit in parts:
        unit = unit.rstrip("s")
        if unit not in _UNIT_SECONDS:
            raise ValueError(f"unknown unit in duration {text!r}")
        total += float(amount) * _UNIT_SECONDS[unit]
    return total


def spark_interval(seconds: float) -> str:
    """A duration in whole microseconds as text that ``window`` and ``withWatermark`` accept."""
    micros = round(seconds * 1_000_000)
    if micros % 1_000_000 == 0:
        return f"{micros // 1_000_000} seconds"
    return f"{micros} microseconds"


@dataclass(frozen=True)
class PipelineConfig:
    """Everything the streaming job needs to start.

    ``brokers`` set means Kafka transport. Without it the source topic is read from an archive of
    its records (Parquet files with the Kafka columns under ``source_archive``) and alerts are
    written as files under ``<root>/topics/<alert_topic>``; this is how the job runs offline.
    """

    brokers: str | None = "kafka:9092"
    source_topic: str = "sensor_events"
    alert_topic: str = "sensor_alerts"
    root: str = field(kw_only=True)  # the bucket or folder that holds all outputs
    curated_path: str | None = None
    checkpoint_root: str | None = None
    max_offsets_per_trigger: int | None = None
    starting_offsets: str = "latest"
    window: str = "30 seconds"
    watermark: str = "30 seconds"
    trigger: str = "10 seconds"
    debug_sinks: bool = False
    thresholds: Thresholds = field(default_factory=Thresholds)
    source_archive: str | None = None
    started_at: str | None = None  # the moment from which "latest" counts on an archive; default: now
    max_files_per_trigger: int | None = None

    @property
    def curated(self) -> str:
        return self.curated_path or f"{self.root}/curated"

    @property
    def checkpoints(self) -> str:
        return self.checkpoint_root or f"{self.root}/_chk"

    @property
    def dq_root(self) -> str:
        return f"{self.root}/dq"

    @property
    def window_seconds(self) -> float:
        return duration_seconds(self.window)

    @property
    def watermark_seconds(self) -> float:
        return duration_seconds(self.watermark)

    @property
    def trigger_seconds(self) -> float:
        return duration_seconds(self.trigger)

    def with_(self, **changes) -> "PipelineConfig":
        return replace(self, **changes)

    @classmethod
    def from_env(cls, env: dict | None = None) -> "PipelineConfig":
        """Read the job's environment variables; unset ones keep their defaults.

        ``S3_BUCKET_ROOT`` is required. ``SOURCE_ARCHIVE`` reads archived records, not Kafka. Debug sinks are on only when ``DEBUG_SINKS`` is ``1``,
        because the complete-mode debug query keeps every window forever.
        """
        env = os.environ if env is None else env
        root = env.get("S3_BUCKET_ROOT")
        if not root:
            raise ValueError("S3_BUCKET_ROOT must name where the job writes")
        cap = env.get("MAX_OFFSETS_PER_TRIGGER")
        archive = env.get("SOURCE_ARCHIVE")
        return cls(
            brokers=None if archive else env.get("KAFKA_BOOTSTRAP_SERVERS", "kafka:9092"),
            source_archive=archive,
            source_topic=env.get("SOURCE_TOPIC", cls.source_topic),
            alert_topic=env.get("ALERT_TOPIC", cls.alert_topic),
            root=root,
            curated_path=env.get("CURATED_PATH", f"{root}/curated"),
            checkpoint_root=env.get("CHECKPOINT_ROOT", f"{root}/_chk"),
            max_offsets_per_trigger=int(cap) if cap else None,
            starting_offsets=env.get("STARTING_OFFSETS", cls.starting_offsets),
            window=env.get("WINDOW", cls.window),
            watermark=env.get("WATERMARK", cls.watermark),
            trigger=env.get("TRIGGER", cls.trigger),
            debug_sinks=env.get("DEBUG_SINKS", "0") == "1",
        )


def object_store_conf(endpoint: str, tls: bool = True, path_style: bool = True) -> dict[str, str]:
    """Hadoop settings for an S3-compatible object store holding tables and checkpoints.

    Credentials come from the standard AWS environment variables, never from code.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(tls).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "com.amazonaws.auth.EnvironmentVariableCredentialsProvider",
    }


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints that jobs write for their own use.

    This is the session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
    names shared storage; there it must be set. Only a local session without one gets a fresh local
    folder, which is registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and not re.match(r"local(\[|$)", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="plantpulse-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
