"""Watermark-aware trip jobs: acceptance, late side output, closing, audits.

Trips are processed in arrival order (``arrival_seq``). The stream watermark
trails the largest event time seen by the lateness, across all zones; each
trip is judged against the watermark before it. A (trip, window) pair is late
when its window had already closed. Windows still open at the end of the
input are flushed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import lateness as LT
from eventide.operators import watermark as WM
from eventide.operators.windows import END, START, Sliding, Tumbling, WindowAssigner, sampling
from eventide.plans import params as K
from eventide.plans.trip_windows import EVENTS_SQL, _avg_sql, _floor_sql, _sum_sql
from eventide.sources.trips import load_announcements, load_events

ZONE = ["zone"]
LATE_COLUMNS = ["arrival_seq", "trip_id", "zone", "fare", "event_ms"]


def marked_events(spark: SparkSession, base_dir: str, lateness_ms: int = K.LATENESS) -> DataFrame:
    """Ingested trips with ``wm_before`` and ``wm_after``."""
    return WM.with_watermark_columns(load_events(spark, base_dir), lateness_ms)


def tagged_pairs(spark: SparkSession, base_dir: str, assigner: WindowAssigner,
                 lateness_ms: int = K.LATENESS) -> DataFrame:
    """(trip, window) pairs with ``is_late``."""
    return LT.tag_late(marked_events(spark, base_dir, lateness_ms), assigner)


def threshold_pairs(spark: SparkSession, base_dir: str, assigner: WindowAssigner,
                    lateness_ms: int = K.LATENESS) -> DataFrame:
    """(trip, window) pairs with ``is_late`` from first arrivals per window-end cell.

    Same pairs and flags as ``tagged_pairs``, without a per-row watermark
    column and without moving rows by arrival order; used by every job that
    needs only which pairs count.
    """
    return LT.tag_late_by_threshold(load_events(spark, base_dir), assigner, lateness_ms)


def _late_output(tagged: DataFrame) -> DataFrame:
    return (tagged.withColumnRenamed("seq", "arrival_seq")
            .transform(lambda d: LT.late_rows(d, LATE_COLUMNS)))


def _sum_fare(name="value") -> A.AggregateSpec:
    return A.Sum(name, scale=K.FARE_SCALE)


def watermark_per_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    m = marked_events(spark, base_dir)
    return m.select(F.col("seq").alias("arrival_seq"), "event_ms", "wm_before", "wm_after")


def watermark_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return WM.watermark_advances(marked_events(spark, base_dir)).withColumnRenamed(
        "seq", "arrival_seq")


def combined_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and producer announcements merged by arrival, with the combined watermark."""
    ev = load_events(spark, base_dir).select("seq", "event_ms")
    return WM.combine_watermarks(ev, load_announcements(spark, base_dir), K.LATENESS,
                                 extra_cols=("producer",))


def combined_watermark_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    c = combined_watermarks(spark, base_dir)
    return c.select(F.col("seq").alias("arrival_seq"), "kind", "wm_before", "wm_after")


def ignored_announcements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announcements at or below the watermark already in force: they moved nothing."""
    c = combined_watermarks(spark, base_dir)
    return (c.filter((F.col("kind") == "watermark") & F.col("wm_before").isNotNull()
                     & (F.col("watermark_ms") <= F.col("wm_before")))
            .select(F.col("seq").alias("arrival_seq"), "producer", "watermark_ms", "wm_before"))


def _combined_tagged(spark, base_dir) -> DataFrame:
    ev = load_events(spark, base_dir)
    c = WM.combine_watermarks(ev, load_announcements(spark, base_dir), K.LATENESS)
    trips = c.filter(F.col("kind") == "event")
    return LT.tag_late(trips, Tumbling(K.WINDOW_SIZE))


def combined_watermark_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    tagged = LT.tag_late_by_threshold(load_events(spark, base_dir), Tumbling(K.WINDOW_SIZE),
                                      K.LATENESS,
                                      announcements=load_announcements(spark, base_dir))
    return LT.accepted_aggregate(tagged, ZONE, "fare", [_sum_fare(), A.Count("n")])


def combined_watermark_late(spark: SparkSession, base_dir: str) -> DataFrame:
    return _late_output(_combined_tagged(spark, base_dir))


def hourly_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted fare sums, with how many accepted trips were behind the watermark."""
    t = tagged_pairs(spark, base_dir, Tumbling(K.WINDOW_SIZE)).withColumn(
        "__behind", F.when(F.col("event_ms") < F.col("wm_before"), F.lit(1)))
    return LT.accepted_aggregate(t, ZONE, "fare", [
        _sum_fare(), A.Count("n"), A.Count("n_behind", non_null=True, of="__behind")])


def sliding_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = threshold_pairs(spark, base_dir, Sliding(K.WINDOW_SIZE, K.SLIDE))
    return LT.accepted_aggregate(t, ZONE, "fare", [_sum_fare(), A.Count("n")])


def sampling_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = threshold_pairs(spark, base_dir, sampling(K.SAMPLE_SIZE, K.SAMPLE_EVERY))
    return LT.accepted_aggregate(t, ZONE, "fare", [_sum_fare(), A.Count("n")])


def dashboard_minute_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    t = threshold_pairs(spark, base_dir, Tumbling(K.DASHBOARD_SIZE), K.DASHBOARD_LATENESS)
    return LT.accepted_aggregate(t, ZONE, "fare", [A.Avg("avg", scale=K.FARE_SCALE),
                                                   A.Count("n")])


def hourly_late_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return _late_output(tagged_pairs(spark, base_dir, Tumbling(K.WINDOW_SIZE)))


def sliding_late_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _late_output(tagged_pairs(spark, base_dir, Sliding(K.WINDOW_SIZE, K.SLIDE)))


def hourly_fare_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final results of the hourly zone job, flushed windows included."""
    t = threshold_pairs(spark, base_dir, Tumbling(K.WINDOW_SIZE))
    return LT.accepted_aggregate(t, ZONE, "fare", [_sum_fare()])


def _closed_split(spark, base_dir):
    results = hourly_fare_results(spark, base_dir)
    final = LT.final_watermark(load_events(spark, base_dir), K.LATENESS)
    return LT.split_closed(results, final)


def hourly_closed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _closed_split(spark, base_dir)[0]


def hourly_flushed_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _closed_split(spark, base_dir)[1]


def ordered_hourly_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results by key (bytewise, null first), then window start and end."""
    return hourly_fare_results(spark, base_dir).orderBy(
        F.col("zone").asc_nulls_first(), F.col(START).asc(), F.col(END).asc())


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows emitted, rows sent to the side output and rows counted, in one pass."""
    t = threshold_pairs(spark, base_dir, Tumbling(K.WINDOW_SIZE))
    per_window = t.groupBy("zone", START, END).agg(
        F.max(F.when(~F.col("is_late"), 1).otherwise(0)).alias("has_accepted"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
        F.count(F.when(~F.col("is_late"), 1)).alias("accepted"))
    return per_window.agg(F.coalesce(F.sum("has_accepted"), F.lit(0)).cast("long").alias("windows"),
                          F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late_rows"),
                          F.coalesce(F.sum("accepted"), F.lit(0)).cast("long")
                          .alias("accepted_rows"))


def _finite(c: str) -> Column:
    v = F.col(c)
    return F.when(v.isNotNull() & ~F.isnan(v), v)


def _exact_sum(name: str, of: str) -> A.Sum:
    return A.Sum(name, scale=K.FARE_SCALE, of=of)


def hourly_conservation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and fares in, counted and late for the hourly zone job (null and NaN fares left out)."""
    t = threshold_pairs(spark, base_dir, Tumbling(K.WINDOW_SIZE)).withColumn("__f", _finite("fare"))
    t = (t.withColumn("__fc", F.when(~F.col("is_late"), F.col("__f")))
         .withColumn("__fl", F.when(F.col("is_late"), F.col("__f"))))
    specs = [_exact_sum("fare_in", "__f"), _exact_sum("fare_counted", "__fc"),
             _exact_sum("fare_late", "__fl")]
    agg = t.agg(F.count(F.lit(1)).alias("rows_in"),
                F.count(F.when(~F.col("is_late"), 1)).alias("rows_counted"),
                F.count(F.when(F.col("is_late"), 1)).alias("rows_late"),
                *A.partial_exprs(specs, None))
    return agg.select(F.col("rows_in").cast("long"), F.col("rows_counted").cast("long"),
                      F.col("rows_late").cast("long"), *A.finish_exprs(specs))


def sliding_conservation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (trip, window) pair: counted or late, never both or neither."""
    assigner = Sliding(K.WINDOW_SIZE, K.SLIDE)
    t = threshold_pairs(spark, base_dir, assigner).withColumn("__f", _finite("fare"))
    t = (t.withColumn("__fc", F.when(~F.col("is_late"), F.col("__f")))
         .withColumn("__fl", F.when(F.col("is_late"), F.col("__f"))))
    specs = [_exact_sum("fare_in", "__f"), _exact_sum("fare_counted", "__fc"),
             _exact_sum("fare_late", "__fl")]
    agg = t.agg(F.count(F.lit(1)).alias("pairs_in"),
                F.count(F.when(~F.col("is_late"), 1)).alias("pairs_counted"),
                F.count(F.when(F.col("is_late"), 1)).alias("pairs_late"),
                *A.partial_exprs(specs, None))
    return agg.select(F.col("pairs_in").cast("long"), F.col("pairs_counted").cast("long"),
                      F.col("pairs_late").cast("long"), *A.finish_exprs(specs))


def lateness_sweep(spark: SparkSession, base_dir: str,
                   lateness_values: tuple[int, ...] = K.SWEEP_LATENESS) -> DataFrame:
    """Windows, accepted and late rows of the hourly zone job for several hold-backs.

    The prefix maximum does not depend on the lateness, so it is computed once
    and every hold-back is judged in the same pass.
    """
    for v in lateness_values:
        WM._check_lateness(v)
    m = WM.with_watermark_columns(load_events(spark, base_dir), 0)
    t = Tumbling(K.WINDOW_SIZE).assign(m)
    mx = F.col("max_time_before")
    flags = {v: mx.isNotNull() & (F.col(END) <= mx - F.lit(v)) for v in lateness_values}
    per_window = t.groupBy("zone", START, END).agg(*[
        agg for i, v in enumerate(lateness_values) for agg in (
            F.count(F.when(~flags[v], 1)).alias(f"a{i}"),
            F.count(F.when(flags[v], 1)).alias(f"l{i}"))])
    totals = per_window.agg(*[
        e for i in range(len(lateness_values)) for e in (
            F.count(F.when(F.col(f"a{i}") > 0, 1)).alias(f"w{i}"),
            F.sum(f"a{i}").alias(f"a{i}"), F.sum(f"l{i}").alias(f"l{i}"))])
    rows = F.array(*[F.struct(F.lit(v).cast("long").alias("lateness_ms"),
                              F.col(f"w{i}").cast("long").alias("windows"),
                              F.coalesce(F.col(f"a{i}"), F.lit(0)).cast("long").alias("accepted_rows"),
                              F.coalesce(F.col(f"l{i}"), F.lit(0)).cast("long").alias("late_rows"))
                     for i, v in enumerate(lateness_values)])
    return totals.select(F.inline(rows))


def disorder_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows out of order, behind the watermark, late, and saved by an open window."""
    t = tagged_pairs(spark, base_dir, Tumbling(K.WINDOW_SIZE))
    mx, wm, ts = F.col("max_time_before"), F.col("wm_before"), F.col("event_ms")
    agg = t.agg(F.count(F.lit(1)).alias("rows"),
                F.count(F.when(mx.isNotNull() & (ts < mx), 1)).alias("out_of_order"),
                F.count(F.when(wm.isNotNull() & (ts < wm), 1)).alias("behind_watermark"),
                F.count(F.when(F.col("is_late"), 1)).alias("late"))
    return agg.select(*[F.col(c).cast("long") for c in
                        ("rows", "out_of_order", "behind_watermark", "late")],
                      (F.col("behind_watermark") - F.col("late")).cast("long").alias("saved"))


def late_share_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    t = threshold_pairs(spark, base_dir, Tumbling(K.WINDOW_SIZE))
    agg = t.groupBy("zone").agg(F.count(F.lit(1)).alias("rows"),
                                F.count(F.when(F.col("is_late"), 1)).alias("late_rows"))
    return agg.select("zone", F.col("rows").cast("long"), F.col("late_rows").cast("long"),
                      (F.col("late_rows").cast("double") / F.col("rows").cast("double"))
                      .alias("late_share"))


def late_by_missed_window(spark: SparkSession, base_dir: str) -> DataFrame:
    t = threshold_pairs(spark, base_dir, Tumbling(K.WINDOW_SIZE)).filter(F.col("is_late"))
    specs = [A.Count("late_rows"), A.Sum("late_fare", scale=K.FARE_SCALE)]
    cols = ["zone", START, END]
    return (t.groupBy(*cols).agg(*A.partial_exprs(specs, F.col("fare")))
            .select(*cols, *A.finish_exprs(specs)))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.



def _marked_sql(lateness: int) -> str:
    return (f"SELECT *, max(event_ms) OVER (ORDER BY arrival_seq RANGE BETWEEN UNBOUNDED "
            f"PRECEDING AND 1 PRECEDING) AS mx, max(event_ms) OVER (ORDER BY arrival_seq RANGE "
            f"BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - {lateness} AS wm_after, "
            f"max(event_ms) OVER (ORDER BY arrival_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 "
            f"PRECEDING) - {lateness} AS wm_before FROM {EVENTS_SQL}")


def _combined_sql(lateness: int) -> str:
    return ("WITH marks AS (SELECT arrival_seq, max(watermark_ms) AS watermark_ms, "
            "min(producer) AS producer FROM source_watermarks GROUP BY arrival_seq), el AS ("
            "SELECT arrival_seq, 'event' AS kind, event_ms, NULL::BIGINT AS watermark_ms, "
            f"NULL::VARCHAR AS producer FROM {EVENTS_SQL} UNION ALL SELECT arrival_seq, "
            "'watermark', NULL::BIGINT, watermark_ms, producer FROM marks), w AS (SELECT *, "
            "max(event_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 "
            "PRECEDING) AS tb, max(watermark_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN "
            "UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb, max(event_ms) OVER (ORDER BY "
            "arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ta, "
            "max(watermark_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND "
            "CURRENT ROW) AS ma FROM el), c AS (SELECT arrival_seq, kind, watermark_ms, producer, "
            f"greatest(tb - {lateness}, mb) AS wm_before, greatest(ta - {lateness}, ma) AS "
            "wm_after FROM w) ")


def _tagged_sql(size: int, slide: int | None, lateness: int, combined: bool = False) -> str:
    """CTEs ending in ``tagged``: (trip, window) pairs with ``late``."""
    slide = slide or size
    k = -(-size // slide)
    if combined:
        head = (_combined_sql(lateness) + ", m AS (SELECT e.*, c.wm_before, NULL::BIGINT AS mx "
                f"FROM {EVENTS_SQL} e JOIN c USING (arrival_seq) WHERE c.kind = 'event')")
    else:
        head = f"WITH m AS ({_marked_sql(lateness)})"
    return (head + f", a AS (SELECT * FROM (SELECT *, {_floor_sql('event_ms', slide)} - {slide} "
            f"* unnest(generate_series(0, {k - 1})) AS window_start_ms FROM m) WHERE "
            f"window_start_ms > event_ms - {size}), tagged AS (SELECT *, window_start_ms + {size}"
            f" AS window_end_ms, coalesce(wm_before IS NOT NULL AND window_start_ms + {size} <= "
            f"wm_before, false) AS late FROM a) ")


def _accepted_sql(size, slide, lateness, select, combined=False) -> str:
    return (_tagged_sql(size, slide, lateness, combined)
            + f"SELECT zone, window_start_ms, window_end_ms, {select} FROM tagged WHERE NOT late "
              "GROUP BY ALL")


def _late_sql(size, slide, lateness, combined=False) -> str:
    return (_tagged_sql(size, slide, lateness, combined)
            + "SELECT arrival_seq, trip_id, zone, fare, event_ms, window_start_ms, window_end_ms, "
              "wm_before FROM tagged WHERE late")


_H, _Q, _L = 3_600_000, 900_000, 600_000
_FINITE = "CASE WHEN NOT isnan(fare) THEN fare END"
_EXACT = "coalesce(CAST(sum(CAST({v} AS DECIMAL(18, 2))) AS DOUBLE), 0)"

WATERMARK_PER_TRIP_SQL = (f"SELECT arrival_seq, event_ms, wm_before, wm_after FROM "
                          f"({_marked_sql(_L)})")
WATERMARK_MOVES_SQL = (f"SELECT arrival_seq, wm_after AS watermark_ms FROM ({_marked_sql(_L)}) "
                       f"WHERE wm_before IS NULL OR wm_after > wm_before")
COMBINED_WATERMARK_ELEMENTS_SQL = (_combined_sql(_L)
                                   + "SELECT arrival_seq, kind, wm_before, wm_after FROM c")
IGNORED_ANNOUNCEMENTS_SQL = (_combined_sql(_L) + "SELECT arrival_seq, producer, watermark_ms, "
                             "wm_before FROM c WHERE kind = 'watermark' AND wm_before IS NOT NULL"
                             " AND watermark_ms <= wm_before")
COMBINED_WATERMARK_HOURLY_SQL = _accepted_sql(_H, None, _L, f"{_sum_sql('fare')} AS value, "
                                              "count(*) AS n", combined=True)
COMBINED_WATERMARK_LATE_SQL = _late_sql(_H, None, _L, combined=True)
HOURLY_WITH_LATENESS_SQL = _accepted_sql(
    _H, None, _L, f"{_sum_sql('fare')} AS value, count(*) AS n, "
    "count(*) FILTER (WHERE event_ms < wm_before) AS n_behind")
SLIDING_WITH_LATENESS_SQL = _accepted_sql(_H, _Q, _L, f"{_sum_sql('fare')} AS value, "
                                          "count(*) AS n")
SAMPLING_WITH_LATENESS_SQL = _accepted_sql(600_000, _H, _L, f"{_sum_sql('fare')} AS value, "
                                           "count(*) AS n")
DASHBOARD_MINUTE_AVG_SQL = _accepted_sql(60_000, None, 30_000, f"{_avg_sql('fare')} AS avg, "
                                         "count(*) AS n")
HOURLY_LATE_TRIPS_SQL = _late_sql(_H, None, _L)
SLIDING_LATE_PAIRS_SQL = _late_sql(_H, _Q, _L)
HOURLY_FARE_RESULTS_SQL = _accepted_sql(_H, None, _L, f"{_sum_sql('fare')} AS value")
_FINAL_WM = f"(SELECT max(event_ms) - {_L} FROM {EVENTS_SQL})"
HOURLY_CLOSED_WINDOWS_SQL = (f"SELECT * FROM ({HOURLY_FARE_RESULTS_SQL}) WHERE window_end_ms <= "
                             f"{_FINAL_WM}")
HOURLY_FLUSHED_WINDOWS_SQL = (f"SELECT * FROM ({HOURLY_FARE_RESULTS_SQL}) WHERE window_end_ms > "
                              f"{_FINAL_WM}")
ORDERED_HOURLY_RESULTS_SQL = (f"SELECT * FROM ({HOURLY_FARE_RESULTS_SQL}) ORDER BY zone ASC NULLS "
                              "FIRST, window_start_ms, window_end_ms")
ZONE_HOURLY_LATE_SHARE_SQL = (_tagged_sql(_H, None, _L) + "SELECT zone, window_start_ms, window_end_ms, count(*) AS "
                              "rows, count(*) FILTER (WHERE late) AS late_rows, count(*) FILTER (WHERE late) / "
                              "count(*) AS late_share FROM tagged GROUP BY zone, window_start_ms, window_end_ms")
RUN_SUMMARY_SQL = (_tagged_sql(_H, None, _L) + "SELECT (SELECT count(*) FROM (SELECT DISTINCT "
                   "zone, window_start_ms FROM tagged WHERE NOT late)) AS windows, count(*) "
                   "FILTER (WHERE late) AS late_rows, count(*) FILTER (WHERE NOT late) AS "
                   "accepted_rows FROM tagged")


def _conservation_sql(size, slide, names) -> str:
    f = _FINITE
    return (_tagged_sql(size, slide, _L)
            + f"SELECT count(*) AS {names[0]}, count(*) FILTER (WHERE NOT late) AS {names[1]}, "
              f"count(*) FILTER (WHERE late) AS {names[2]}, {_EXACT.format(v=f)} AS {names[3]}, "
              f"{_EXACT.format(v=f'CASE WHEN NOT late THEN {f} END')} AS {names[4]}, "
              f"{_EXACT.format(v=f'CASE WHEN late THEN {f} END')} AS {names[5]} FROM tagged")


HOURLY_CONSERVATION_SQL = _conservation_sql(_H, None, ["rows_in", "rows_counted", "rows_late",
                                                       "fare_in", "fare_counted", "fare_late"])
SLIDING_CONSERVATION_SQL = _conservation_sql(_H, _Q, ["pairs_in", "pairs_counted", "pairs_late",
                                                      "fare_in", "fare_counted", "fare_late"])
LATENESS_SWEEP_SQL = (
    f"WITH m AS ({_marked_sql(0)}), l AS (SELECT unnest([{', '.join(map(str, K.SWEEP_LATENESS))}]"
    f")::BIGINT AS lateness_ms), t AS (SELECT l.lateness_ms, m.zone, "
    f"{_floor_sql('m.event_ms', _H)} AS ws, coalesce(m.mx IS NOT NULL AND "
    f"{_floor_sql('m.event_ms', _H)} + {_H} <= m.mx - l.lateness_ms, false) AS late "
    "FROM m, l) SELECT lateness_ms, (SELECT count(*) FROM (SELECT DISTINCT zone, ws FROM t t2 "
    "WHERE t2.lateness_ms = t.lateness_ms AND NOT t2.late)) AS windows, count(*) FILTER (WHERE "
    "NOT late) AS accepted_rows, count(*) FILTER (WHERE late) AS late_rows FROM t GROUP BY "
    "lateness_ms")
DISORDER_PROFILE_SQL = (_tagged_sql(_H, None, _L) + "SELECT count(*) AS rows, count(*) FILTER "
                        "(WHERE mx IS NOT NULL AND event_ms < mx) AS out_of_order, count(*) FILTER"
                        " (WHERE wm_before IS NOT NULL AND event_ms < wm_before) AS "
                        "behind_watermark, count(*) FILTER (WHERE late) AS late, count(*) FILTER "
                        "(WHERE wm_before IS NOT NULL AND event_ms < wm_before) - count(*) FILTER "
                        "(WHERE late) AS saved FROM tagged")
LATE_SHARE_BY_ZONE_SQL = (_tagged_sql(_H, None, _L) + "SELECT zone, count(*) AS rows, count(*) "
                          "FILTER (WHERE late) AS late_rows, CAST(count(*) FILTER (WHERE late) AS "
                          "DOUBLE) / count(*) AS late_share FROM tagged GROUP BY zone")
LATE_BY_MISSED_WINDOW_SQL = (_tagged_sql(_H, None, _L) + "SELECT zone, window_start_ms, "
                             f"window_end_ms, count(*) AS late_rows, {_sum_sql('fare')} AS "
                             "late_fare FROM tagged WHERE late GROUP BY ALL")
