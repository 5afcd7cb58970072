"""Relational database access through Spark's JDBC data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC URL with Spark's JDBC options, such as ``user``, ``password`` and ``numPartitions``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table. Filters and projections are pushed down to the database."""
        return spark.read.jdbc(self.url, table, properties=dict(self.options))

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows with one transaction per partition, creating the table if it does not exist."""
        df.write.jdbc(self.url, table, mode="append", properties=dict(self.options))
