"""The stored table of driver sessions, kept current as trips arrive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import aggregates as A
from eventide.operators.session_ledger import SessionLedger
from eventide.plans import params as K


def refunds() -> A.CustomAggregate:
    """How many fares are below zero."""
    def below_zero(fare):
        return F.sum(F.when(fare < 0, 1).otherwise(0))

    return A.CustomAggregate("refunds", parts={"n": (below_zero, F.sum)}, result=lambda state: state["n"])


def driver_ledger(path: str) -> SessionLedger:
    fares = (A.Avg("avg", scale=K.FARE_SCALE), A.Min("min"), A.Max("max"), refunds(), A.Count("n"))
    return SessionLedger(path, ("driver_id",), K.SESSION_GAP, "fare", fares)


def keep_driver_ledger(increments: Iterable[DataFrame], path: str) -> DataFrame:
    """Merge increments of trips, in arrival order, into the ledger at ``path``; returns the table after the last."""
    ledger = driver_ledger(path)
    for trips in increments:
        table = ledger.update(trips)
    return table
