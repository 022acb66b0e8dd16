"""Bucketed Parquet folders. Tables with the same bucketing can be joined without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a folder is registered as an external table when it is read.
The session catalog is sufficient, and dropping the table does not delete the files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BucketedFolder:
    """A table hash-partitioned by ``key`` into a fixed number of ``buckets``, with one sorted file per bucket."""

    path: str
    key: Sequence[str]
    buckets: int

    @property
    def _name(self) -> str:
        return f"titlebridge_{sha256(self.path.encode()).hexdigest()[:32]}"

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key into one partition per bucket."""
        return df.repartition(self.buckets, *self.key)

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to the folder, which must not already exist."""
        writer = (
            self.dealt(df).write.bucketBy(self.buckets, *self.key).sortBy(*self.key)
        )
        writer.saveAsTable(self._name, "parquet", path=self.path)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the folder as a bucketed table, even if another application wrote it."""
        bucket_cols = ", ".join(self.key)
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({schema}) USING parquet "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(self._name)
