"""Kafka source and sink. Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_records`` schema."""
    return kafka_df.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("sent_at"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic and its brokers. ``client_settings`` are Kafka client properties, such as ``group.id``."""

    servers: str
    name: str
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, uri: str) -> KafkaTopic:
        """Parse a ``kafka://<servers>/<name>`` URI into a ``KafkaTopic``."""
        scheme, servers, path, *_ = urlsplit(uri)
        if scheme != "kafka" or not servers or not path.strip("/"):
            raise ValueError(f"{uri!r} is not of the form kafka://<servers>/<name>")
        return cls(servers, path.strip("/"))

    def options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{setting}": value for setting, value in settings.items()}

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "latest",
        max_offsets_per_trigger: int = 50_000_000,
    ) -> DataFrame:
        """Read the topic as a stream. ``starting_offsets`` is ignored when resuming from a checkpoint."""
        reader = spark.readStream.format("kafka").options(**self.options())
        options = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": max_offsets_per_trigger,
        }
        return to_topic_records(reader.load(**options))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return to_topic_records(
            spark.read.format("kafka")
            .options(**self.options())
            .load(subscribe=self.name)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``message`` column as UTF-8 values with at-least-once delivery."""
        values = messages.select(F.col("message").alias("value"))
        values.write.format("kafka").options(**self.options()).save(topic=self.name)
