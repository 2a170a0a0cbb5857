"""Driver sessions under a watermark: emitted once, late trips to a side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import session_fold as SF
from eventide.operators import watermark as WM
from eventide.plans import params as K
from eventide.plans.workspace import kept
from eventide.sources.trips import load_events

DRIVER = ["driver_id"]
SESSION_LATE_COLUMNS = ["arrival_seq", "trip_id", "driver_id", "fare", "event_ms", "wm_before"]


def fold_trips(events: DataFrame, specs: list[A.AggregateSpec], value_col: str = "fare",
               keys: list[str] = DRIVER, late_columns: tuple[str, ...] = ()) -> DataFrame:
    """Fold output over ingested trips (30-minute gap, 10 minutes of lateness), flushed.

    Late trips keep ``late_columns`` beside their key, value and time.
    """
    needed = dict.fromkeys(["seq", *keys, value_col, "event_ms", *late_columns])
    marked = WM.with_watermark_columns(events.select(*needed), K.LATENESS)
    return SF.fold_sessions(marked, keys, K.SESSION_GAP, value_col=value_col, specs=specs,
                            count_name="n", flush=True)


def sessions_of(folded: DataFrame, specs: list[A.AggregateSpec],
                value_col: str | None = "fare", keys: list[str] = DRIVER) -> DataFrame:
    """Emitted sessions with finished aggregates and ``n`` rows."""
    s = SF.sessions_from_fold(folded, keys, value_col, specs, count_name="n")
    return s.select(*keys, "session_start_ms", "session_end_ms", "n", *A.finish_exprs(specs))


def late_trips_of(folded: DataFrame) -> DataFrame:
    return SF.late_rows(folded).select(F.col("seq").alias("arrival_seq"), "trip_id", "driver_id",
                                       "fare", "event_ms", "wm_before")


def sessions_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    specs = [A.Sum("fare_sum", scale=K.FARE_SCALE)]
    s = sessions_of(fold_trips(load_events(spark, base_dir), specs), specs)
    return s.select(*DRIVER, "session_start_ms", "session_end_ms", "n", "fare_sum")


def service_sessions_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver sessions kept apart by service: a driver's rides and deliveries never share one."""
    keys, specs = [*DRIVER, "service"], [A.Sum("fare_sum", scale=K.FARE_SCALE)]
    return sessions_of(fold_trips(load_events(spark, base_dir), specs, keys=keys), specs, keys=keys)


def session_late_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_trips_of(fold_trips(load_events(spark, base_dir), [], late_columns=("trip_id",)))


def session_avg_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    specs = [A.Avg("value", scale=K.FARE_SCALE)]
    s = sessions_of(fold_trips(load_events(spark, base_dir), specs), specs)
    return s.select(*DRIVER, "session_start_ms", "session_end_ms", "value", "n")


def session_p90_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """90th percentile fare of every driver session under the watermark, by nearest rank."""
    trips = load_events(spark, base_dir).select("seq", *DRIVER, "fare", "event_ms")
    marked = WM.with_watermark_columns(trips, K.LATENESS)
    folded = SF.fold_sessions(marked, DRIVER, K.SESSION_GAP)
    folded = kept(folded.select(*DRIVER, "fare", "__cell", *[name for name, _ in SF.FOLD_COLUMNS]), "session_p90_fares")
    return SF.session_percentile(marked, folded, DRIVER, K.SESSION_GAP, "fare", 90, "p90")


def session_conservation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and fares in, in emitted sessions, and late (null and NaN fares left out).

    The input side is read straight from the events; the session and late
    sides come from one pass over the fold output.
    """
    v = F.col("fare")
    ev = load_events(spark, base_dir).withColumn(
        "__f", F.when(v.isNotNull() & ~F.isnan(v), v))
    fare = A.Sum("fare", scale=K.FARE_SCALE, of="__f")
    late_fare = A.Sum("late", scale=K.FARE_SCALE)
    folded = fold_trips(ev, [fare], value_col="__f")
    out = F.col("__out")
    in_sessions = folded.withColumns({
        name: F.when(out == SF.OUT_ROW, of_row).when(out == SF.OUT_SEGMENT, F.col(name))
        for name, of_row in zip(fare.state_columns(), fare.row_state(F.col("__f")))})
    side = in_sessions.agg(
        (F.count(F.when(out == SF.OUT_ROW, 1))
         + F.coalesce(F.sum(F.when(out == SF.OUT_SEGMENT, F.col("n"))), F.lit(0)))
        .alias("rows_in_sessions"),
        F.count(F.when(out == SF.OUT_LATE, 1)).alias("rows_late"),
        *fare.merge(), *late_fare.partial(F.when(out == SF.OUT_LATE, F.col("__f"))))
    side = side.select("rows_in_sessions", "rows_late",
                       fare.finish().alias("fare_in_sessions"),
                       late_fare.finish().alias("fare_late"))
    given = ev.agg(F.count(F.lit(1)).alias("rows_in"), *fare.partial(F.col("__f"))) \
        .select("rows_in", fare.finish().alias("fare_in"))
    # Two one-row tables, each filling its own columns, collapsed by one aggregate.
    both = given.unionByName(side, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
                      for c in ("rows_in", "rows_in_sessions", "rows_late")],
                    *[F.max(c).alias(c) for c in ("fare_in", "fare_in_sessions", "fare_late")])
