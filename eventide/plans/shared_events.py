"""Jobs on the generic ``events`` table (event_id, ts, user_id, event_type, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators import lateness as LT
from eventide.operators import sessions as S
from eventide.operators import watermark as WM
from eventide.operators.disorder import inject_disorder
from eventide.operators.windows import Tumbling
from eventide.plans import params as K
from eventide.sources.shared_events import load_all_events, load_shared_events

# Values carry two decimals and are summed exactly at that scale.
VALUE_SCALE = 2
# A user is inactive after four hours without an event.
USER_GAP = 14_400_000
# Disorder of the shared table: 10% late by up to four hours, the rest within 10 minutes.
DISORDER = dict(late_fraction=0.10, max_lateness_ms=14_400_000, jitter_ms=600_000, seed=1)
# The hourly job on event types holds the watermark back by 30 minutes.
EVENT_TYPE_LATENESS = 1_800_000


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = load_shared_events(spark, base_dir)
    return S.session_aggregate(ev, ["user_id"], USER_GAP, "value",
                               [A.Count("n"), A.Sum("value_sum", scale=VALUE_SCALE)],
                               time_col="base_ms")


def disordered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events table made reproducibly disordered (see ``inject_disorder``); rows without a time keep none."""
    ev = load_all_events(spark, base_dir)
    d = inject_disorder(ev, id_col="event_id", time_col="base_ms", **DISORDER)
    return d.select(F.col("event_id").alias("seq"), F.col("event_type").alias("key"), "value",
                    "base_ms", "made_late", "event_ms")


def hourly_by_key(disordered: DataFrame, lateness_ms: int = EVENT_TYPE_LATENESS) -> DataFrame:
    """Hourly count and exact value sum per key of a disordered stream; late rows excluded.

    Input columns: ``seq``, ``key``, ``value``, ``event_ms``.
    """
    tagged = LT.tag_late(WM.with_watermark_columns(disordered, lateness_ms),
                         Tumbling(K.HOUR))
    return LT.accepted_aggregate(tagged, ["key"], "value",
                                 [A.Count("n"), A.Sum("total", scale=VALUE_SCALE)])


def hourly_by_key_late(disordered: DataFrame, lateness_ms: int = EVENT_TYPE_LATENESS) -> DataFrame:
    """The side output of ``hourly_by_key``: rows whose window had closed."""
    tagged = LT.tag_late(WM.with_watermark_columns(disordered, lateness_ms),
                         Tumbling(K.HOUR))
    return LT.late_rows(tagged, ["seq", "key", "value", "event_ms"])


def hourly_by_event_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly job on event types after the library's own reproducible disorder."""
    return hourly_by_key(disordered_events(spark, base_dir).where("seq IS NOT NULL AND event_ms IS NOT NULL"))


# DuckDB statement of ``user_sessions`` over a view named ``events``.
USER_SESSIONS_SQL = (
    "WITH e AS (SELECT user_id, value, epoch_us(ts) // 1000 AS t FROM events WHERE event_id IS "
    "NOT NULL AND ts IS NOT NULL), s AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) "
    "AS prev FROM e), c AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev >= 14400000 THEN 1 "
    "ELSE 0 END) OVER (PARTITION BY user_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND "
    "CURRENT ROW) AS sid FROM s) SELECT user_id, min(t) AS session_start_ms, max(t) + 14400000 "
    "AS session_end_ms, count(*) AS n, CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE "
    "coalesce(CAST(sum(CAST(CASE WHEN NOT isnan(value) THEN value END AS DECIMAL(18, 2))) AS "
    "DOUBLE), 0) END AS value_sum FROM c GROUP BY user_id, sid")
