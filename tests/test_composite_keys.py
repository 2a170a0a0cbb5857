"""Sessions whose key has several columns."""

from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.plans import trip_sessions as TS
from eventide.sources.trips import load_events


def test_two_key_columns_equal_one_joined_column(spark, sf0001):
    both = F.to_json(F.struct("driver_id", "service"))
    specs = [A.Sum("fare_sum", scale=2)]
    events = load_events(spark, sf0001).withColumn("both", both)
    joined = TS.sessions_of(TS.fold_trips(events, specs, keys=["both"]), specs, keys=["both"])
    got = TS.service_sessions_with_lateness(spark, sf0001).withColumn("both", both).select(joined.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, joined.collect()))
