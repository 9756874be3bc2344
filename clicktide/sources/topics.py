"""Resolve a topic location to a Kafka topic or a file-backed substitute."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.kafka import KafkaTopic
from clicktide.sources.tables import SCHEMAS, create_file_stream_reader


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by ``topic_records`` Parquet files. Newer files hold later offsets and possibly redeliveries."""

    path: str

    def stream(
        self, spark: SparkSession, starting_offsets: str = "earliest"
    ) -> DataFrame:
        if starting_offsets != "earliest":
            raise ValueError("a folder can only be read from its beginning")
        return create_file_stream_reader(spark, SCHEMAS["topic_records"]).parquet(
            self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCHEMAS["topic_records"]).parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(location: str | Topic) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://<servers>/<name>``, or a ``FolderTopic`` for any other string."""
    if not isinstance(location, str):
        return location
    return (
        KafkaTopic.at(location)
        if location.startswith("kafka://")
        else FolderTopic(location)
    )
