"""JDBC access to relational database tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from clicktide.storage import get_shared_root

JDBC_SETTING_PREFIX = "spark.clicktide.jdbc."


@dataclass(frozen=True)
class JdbcTable:
    """A database table and its connection settings. ``options`` are Spark's JDBC options, such as ``user``."""

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 64

    def append(self, df: DataFrame) -> None:
        """Append ``df`` using batched inserts, creating the table if it does not exist.

        Each task runs in one transaction, so a failed task is rolled back. Duplicates occur only if an
        executor is lost after committing but before reporting success.
        """
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.max_connections),
            **self.options,
        }
        df.write.jdbc(self.url, self.table, mode="append", properties=options)

    def read(self, spark: SparkSession, predicates: Sequence[str]) -> DataFrame:
        """Read the table with one partition and connection per predicate.

        ``predicates`` use the database's SQL dialect, ideally on an indexed column. Each row must match exactly one.
        """
        options = {"fetchsize": "10000", **self.options}
        return spark.read.jdbc(
            self.url, self.table, predicates=list(predicates), properties=options
        )

    def remainders(self, spark: SparkSession, partition_expr: str) -> list[str]:
        """Build modulo partition predicates for an unindexed table.

        Each predicate costs a full table scan. ``partition_expr`` must be non-negative.
        """
        num_partitions = min(
            self.max_connections, spark.sparkContext.defaultParallelism
        )
        return [
            f"MOD({partition_expr}, {num_partitions}) = {remainder}"
            for remainder in range(num_partitions)
        ]

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return (
            f"`{column}`"
            if self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
            else f'"{column}"'
        )


def resolve_jdbc_table(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> JdbcTable:
    """Return a table whose URL and options default to the session's ``spark.clicktide.jdbc.*`` settings.

    If no URL is set, a local-mode session uses a new embedded Derby database. Executors in other
    processes cannot access it, so all other sessions must provide a URL.
    """
    settings = {
        name.removeprefix(JDBC_SETTING_PREFIX): spark.conf.get(name)
        for name in spark.conf.getAll
        if name.startswith(JDBC_SETTING_PREFIX)
    }
    configured_url = settings.pop("url", None)
    return JdbcTable(
        url or configured_url or _embedded_database_url(spark),
        table,
        {**settings, **(options or {})},
    )


def _embedded_database_url(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {JDBC_SETTING_PREFIX}url to a database that every executor can reach"
        )
    # Derby would otherwise write a log file into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    location = urlparse(get_shared_root(spark).new_child("database").uri())
    storage_type = "directory" if location.scheme == "file" else "memory"
    return f"jdbc:derby:{storage_type}:{unquote(location.path)};create=true"
