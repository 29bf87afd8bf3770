"""A monthly result that a stream keeps current, one small version per micro-batch.

Each batch writes the version before it plus its own changes as
``monthly/batch_id=N``. A batch that is retried writes the same version again,
so nothing counts twice; readers take the newest version. Of the versions that a
run wrote, it keeps the last few and removes the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
KEPT_VERSIONS = 5


@dataclass
class MonthlyTable:
    """``month`` and whole-number ``figures`` that add up, below ``root``."""

    spark: SparkSession
    root: str
    figures: tuple[str, ...]
    _written: list[int] = field(default_factory=list, repr=False)

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/monthly"

    def _schema(self, *more: T.StructField) -> T.StructType:
        return T.StructType([T.StructField("month", T.DateType()),
                             *[T.StructField(f, T.LongType()) for f in self.figures], *more])

    def initialise(self) -> None:
        self.spark.createDataFrame([], self._schema()).write.mode("ignore").parquet(f"{self.path}/batch_id=-1")

    def add_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``: the version before it plus ``changes`` (``month`` and figures to add).

        Batches are numbered without gaps, so only one earlier version is read, however many there were.
        """
        before = self.spark.read.schema(self._schema()).parquet(f"{self.path}/batch_id={batch_id - 1}")
        merged = before.unionByName(changes.select(*before.columns)).groupBy("month").agg(
            *[F.sum(f).cast("long").alias(f) for f in self.figures])
        merged.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > KEPT_VERSIONS:
            self._remove(f"{self.path}/batch_id={self._written.pop(0)}")

    def _remove(self, version: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(version)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def newest(self) -> DataFrame:
        """``month`` and the figures as of the newest version."""
        versions = self.spark.read.schema(self._schema(T.StructField("batch_id", T.LongType()))).parquet(self.path)
        return versions.where(F.col("batch_id") == versions.agg(F.max("batch_id")).first()[0]).drop("batch_id")


@contextmanager
def state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; other streams keep the session's own setting."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def finished(query: StreamingQuery) -> None:
    """Wait for a stream that reads what is there and stops; raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
