"""A stored table of sessions that new rows are merged into.

The table holds the merge state of each session, not its finished figures, so
it can keep any aggregate. It is one Parquet folder, partitioned by a hash of
the key and by version. An update reads only the key ranges that new rows fall
in, merges them and adds those ranges as a new version; files are never changed
or removed. The newest version of each range is the table.

Rows must come in arrival order. Each session knows the last arrival merged
into its range, so an update that is run again, even after it stopped half
way, adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions import aggregates as A
from eventide.operators.sessions import chain_segments, session_segments


@dataclass(frozen=True)
class SessionLedger:
    """Sessions of ``keys`` at ``path``, split into ``ranges`` parts by a hash of the key.

    A later update must name the same keys, gap, aggregates and ranges.
    """

    path: str
    keys: tuple[str, ...]
    gap_ms: int
    value_col: str | None
    specs: tuple[A.AggregateSpec, ...]
    ranges: int = 64

    def _newest(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """The stored sessions with their state."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        stored = reader.parquet(self.path)
        versions = stored.groupBy("key_range").agg(F.max("version").alias("version"))
        return stored.join(F.broadcast(versions), ["key_range", "version"])  # a row for each range

    def _exists(self, spark: SparkSession) -> bool:
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)

    def _joined(self, segments: DataFrame) -> DataFrame:
        """Segments of sessions merged where they are less than a gap apart."""
        keys = ["key_range", *self.keys]
        return chain_segments(segments, keys, self.gap_ms).groupBy(*keys, "session_start_ms").agg(
            (F.max("__last") + self.gap_ms).alias("session_end_ms"), *A.merge_exprs(self.specs),
            F.max("merged_up_to").alias("merged_up_to"))

    def _segments(self, rows: DataFrame, seq_col: str, time_col: str) -> DataFrame:
        last = A.Max("merged", of=seq_col)
        found = session_segments(rows, ["key_range", *self.keys], self.gap_ms, self.value_col, [*self.specs, last],
                                 time_col=time_col)
        return found.withColumnRenamed(*last.state_columns(), "merged_up_to")

    def update(self, rows: DataFrame, *, seq_col: str = "seq", time_col: str = "event_ms") -> DataFrame:
        """Merge newly arrived rows and return the table: they extend sessions, bridge them or start new ones."""
        spark, version = rows.sparkSession, 0
        rows = rows.withColumn("key_range", F.pmod(F.xxhash64(*self.keys), F.lit(self.ranges)).cast("int"))
        new = self._segments(rows, seq_col, time_col)
        schema = self._joined(new).withColumn("version", F.lit(version)).schema
        if self._exists(spark):
            stored = self._newest(spark, schema)
            before = {r.key_range: r for r in stored.groupBy("key_range").agg(  # a row for each range
                F.max("version").alias("version"), F.max("merged_up_to").alias("seq")).collect()}
            version = max((r.version for r in before.values()), default=-1) + 1
            if before:
                last = F.create_map(*[F.lit(x) for r in before.values() for x in (r.key_range, r.seq)])
                rows = rows.filter(F.col(seq_col) > F.coalesce(last[F.col("key_range")], F.col(seq_col) - 1))
                new = self._segments(rows, seq_col, time_col)
                touched = [r.key_range for r in rows.select("key_range").distinct().collect()]
                old = stored.filter(F.col("key_range").isin(touched)).withColumns({
                    "__first": F.col("session_start_ms"), "__last": F.col("session_end_ms") - self.gap_ms})
                new = new.unionByName(old.select(*new.columns))
        (self._joined(new).withColumn("version", F.lit(version)).write.mode("append")
         .partitionBy("key_range", "version").parquet(self.path))
        return self._finished(self._newest(spark, schema))

    def _finished(self, stored: DataFrame) -> DataFrame:
        return stored.select(*self.keys, "session_start_ms", "session_end_ms", *A.finish_exprs(self.specs))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per session: keys, bounds and the finished aggregates."""
        return self._finished(self._newest(spark))
