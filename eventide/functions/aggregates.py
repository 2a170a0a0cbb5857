"""Mergeable aggregate specifications.

An aggregate is described by three sets of column expressions:

* ``partial(value)`` -- aggregate expressions that fold raw values into named
  partial-state columns;
* ``merge()`` -- aggregate expressions that fold partial-state columns of
  several groups (shards, panes, sessions, micro-batches) into one;
* ``finish()`` -- a plain expression that turns merged state into the result.

Running ``partial`` then ``finish`` is a one-shot aggregation; inserting any
number of ``merge`` steps in between gives the same answer. Spark evaluates
all three inside its hash aggregate, with map-side partial aggregation, so a
hot group never has to sit in one task.

Conventions shared by every built-in spec: null values are skipped (``Count``
counts rows whatever their value), NaN is the largest value for ``Min`` and
``Max`` and poisons ``Sum`` and ``Avg``, and an aggregate with no non-null
input reads 0 once finished.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import col_of

# Whole numbers up to this size are exact as doubles.
_EXACT_BOUND = 2.0 ** 53
# A trillion numbers up to this size add up without overflow.
_SMALL = 2.0 ** 23


def _units(value: Column, scale: int) -> list[Column]:
    """A value as a small or large whole number of units of ``10**-scale``, or else as it is; the other parts are null.

    Values with more decimals, very large ones, infinities and NaN are not whole
    numbers of units; they keep all their digits.
    """
    factor = F.lit(float(10 ** int(scale)))
    value = value.cast("double")
    units = F.rint(value * factor)
    exact = (F.abs(units) < F.lit(_EXACT_BOUND)) & (units / factor == value)
    small = F.abs(units) < F.lit(_SMALL)
    return [F.when(exact & small, units.cast("long")), F.when(exact & ~small, units.cast("decimal(38,0)")),
            F.when(~exact, value)]


class AggregateSpec:
    """Base class: subclasses define partial, merge and finish expressions.

    ``name`` is the output column; ``of``, when set, names the input column
    this aggregate reads instead of the job's default value column.
    """

    name: str
    of: str | None

    def state_columns(self) -> list[str]:
        raise NotImplementedError

    def partial(self, value: Column | str) -> list[Column]:
        raise NotImplementedError

    def merge(self) -> list[Column]:
        raise NotImplementedError

    def finish(self) -> Column:
        raise NotImplementedError

    def row_state(self, value: Column | str) -> list[Column] | None:
        """The state of a single row as plain expressions, or None if only an aggregation gives it."""
        return None

    def _s(self, part: str) -> str:
        return f"__{self.name}_{part}"


def _check_name(name: str) -> None:
    if not name or not isinstance(name, str):
        raise ValueError("an aggregate needs a non-empty output name")


@dataclass(frozen=True)
class Sum(AggregateSpec):
    """Sum of non-null values; 0 if there are none.

    With ``scale`` set, values of at most that many decimals are summed exactly as
    integers scaled by ``10**scale`` (suited to currency with a fixed number of decimals), so the
    result does not depend on the order of the rows or on partitioning.
    """

    name: str = "sum"
    scale: int | None = None
    of: str | None = None

    def __post_init__(self):
        _check_name(self.name)

    def state_columns(self):
        if self.scale is None:
            return [self._s("sum")]
        return [self._s("units"), self._s("large"), self._s("rest")]

    def partial(self, value):
        v = col_of(value)
        if self.scale is None:
            return [F.sum(v).alias(self._s("sum"))]
        return [F.sum(c).alias(n) for c, n in zip(_units(v, self.scale), self.state_columns())]

    def merge(self):
        return [F.sum(c).alias(c) for c in self.state_columns()]

    def row_state(self, value):
        v = col_of(value)
        if self.scale is None:
            return [v.alias(self._s("sum"))]
        return [c.alias(n) for c, n in zip(_units(v, self.scale), self.state_columns())]

    def raw(self) -> Column:
        """The merged sum, or null when nothing was summed."""
        if self.scale is None:
            return F.col(self._s("sum"))
        units, large, rest = (F.col(c) for c in self.state_columns())
        whole = F.when(large.isNull(), units.cast("double")).otherwise(
            (large + F.coalesce(units, F.lit(0))).cast("double")) / F.lit(float(10 ** int(self.scale)))
        return F.when(whole.isNull(), rest).otherwise(whole + F.coalesce(rest, F.lit(0.0)))

    def finish(self):
        return F.coalesce(self.raw(), F.lit(0).cast("double") if self.scale is not None
                          else F.lit(0)).alias(self.name)

    def from_result(self, result: Column | str) -> list[Column]:
        """State columns rebuilt from a finished sum (exact when ``scale`` is set)."""
        x = col_of(result)
        if self.scale is None:
            return [x.alias(self._s("sum"))]
        return [c.alias(n) for c, n in zip(_units(x, self.scale), self.state_columns())]


@dataclass(frozen=True)
class Count(AggregateSpec):
    """Number of rows, whatever their value (``non_null=True``: non-null values only)."""

    name: str = "n"
    non_null: bool = False
    of: str | None = None

    def __post_init__(self):
        _check_name(self.name)

    def state_columns(self):
        return [self._s("n")]

    def partial(self, value):
        target = col_of(value) if self.non_null else F.lit(1)
        return [F.count(target).alias(self._s("n"))]

    def merge(self):
        return [F.sum(self._s("n")).cast("long").alias(self._s("n"))]

    def row_state(self, value):
        one = F.when(col_of(value).isNotNull(), 1).otherwise(0) if self.non_null else F.lit(1)
        return [one.cast("long").alias(self._s("n"))]

    def finish(self):
        return F.coalesce(F.col(self._s("n")), F.lit(0)).cast("long").alias(self.name)

    def from_result(self, result: Column | str) -> list[Column]:
        return [col_of(result).cast("long").alias(self._s("n"))]


@dataclass(frozen=True)
class Avg(AggregateSpec):
    """Mean of non-null values, carried as (sum, count); 0 if there are none."""

    name: str = "avg"
    scale: int | None = None
    of: str | None = None

    def __post_init__(self):
        _check_name(self.name)

    @property
    def _sum(self) -> Sum:
        return Sum(name=f"{self.name}__s", scale=self.scale)

    def state_columns(self):
        return self._sum.state_columns() + [self._s("n")]

    def partial(self, value):
        return self._sum.partial(value) + [F.count(col_of(value)).alias(self._s("n"))]

    def merge(self):
        return self._sum.merge() + [F.sum(self._s("n")).cast("long").alias(self._s("n"))]

    def row_state(self, value):
        v = col_of(value)
        return self._sum.row_state(v) + [
            F.when(v.isNotNull(), 1).otherwise(0).cast("long").alias(self._s("n"))]

    def finish(self):
        n = F.col(self._s("n"))
        return (F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(0.0))
                .otherwise(self._sum.raw() / n.cast("double"))).alias(self.name)


@dataclass(frozen=True)
class Min(AggregateSpec):
    """Smallest non-null value (NaN counts as the largest); 0 if there are none."""

    name: str = "min"
    of: str | None = None

    def __post_init__(self):
        _check_name(self.name)

    def state_columns(self):
        return [self._s("min")]

    def partial(self, value):
        return [F.min(col_of(value)).alias(self._s("min"))]

    def merge(self):
        return [F.min(self._s("min")).alias(self._s("min"))]

    def row_state(self, value):
        return [col_of(value).alias(self._s("min"))]

    def finish(self):
        return F.coalesce(F.col(self._s("min")), F.lit(0)).alias(self.name)


@dataclass(frozen=True)
class Max(AggregateSpec):
    """Largest non-null value (NaN counts as the largest); 0 if there are none."""

    name: str = "max"
    of: str | None = None

    def __post_init__(self):
        _check_name(self.name)

    def state_columns(self):
        return [self._s("max")]

    def partial(self, value):
        return [F.max(col_of(value)).alias(self._s("max"))]

    def merge(self):
        return [F.max(self._s("max")).alias(self._s("max"))]

    def row_state(self, value):
        return [col_of(value).alias(self._s("max"))]

    def finish(self):
        return F.coalesce(F.col(self._s("max")), F.lit(0)).alias(self.name)


@dataclass(frozen=True)
class CustomAggregate(AggregateSpec):
    """A user-defined mergeable aggregate.

    ``parts`` maps each state column to a pair ``(fold, combine)`` of functions
    from a column to an aggregate expression: ``fold`` is applied to the raw
    value, ``combine`` to the state column itself when merging. ``result``
    receives a mapping from part name to the merged state column and returns
    the final expression.

    Example, the spread of values::

        CustomAggregate(
            "spread",
            parts={"lo": (F.min, F.min), "hi": (F.max, F.max)},
            result=lambda s: F.coalesce(s["hi"] - s["lo"], F.lit(0.0)),
        )
    """

    name: str
    parts: Mapping[str, tuple[Callable[[Column], Column], Callable[[Column], Column]]] = field(
        default_factory=dict)
    result: Callable[[Mapping[str, Column]], Column] | None = None
    of: str | None = None

    def __post_init__(self):
        _check_name(self.name)
        if not self.parts or self.result is None:
            raise ValueError("a custom aggregate needs at least one part and a result")

    def state_columns(self):
        return [self._s(p) for p in self.parts]

    def partial(self, value):
        v = col_of(value)
        return [fold(v).alias(self._s(p)) for p, (fold, _) in self.parts.items()]

    def merge(self):
        return [combine(F.col(self._s(p))).alias(self._s(p))
                for p, (_, combine) in self.parts.items()]

    def finish(self):
        return self.result({p: F.col(self._s(p)) for p in self.parts}).alias(self.name)


def spread(name: str = "spread") -> CustomAggregate:
    """Largest minus smallest non-null value (NaN is the largest); 0 if none."""
    return CustomAggregate(
        name,
        parts={"lo": (F.min, F.min), "hi": (F.max, F.max)},
        result=lambda s: F.coalesce(s["hi"] - s["lo"], F.lit(0.0)),
    )


_BY_NAME = {"sum": Sum, "avg": Avg, "min": Min, "max": Max, "count": Count}


def by_name(kind: str, name: str | None = None, **kwargs) -> AggregateSpec:
    """Built-in aggregate by kind: sum, avg, min, max or count."""
    if kind not in _BY_NAME:
        raise ValueError(f"unknown aggregate {kind!r}; expected one of {sorted(_BY_NAME)}")
    cls = _BY_NAME[kind]
    if kind in ("min", "max") or kind == "count":
        kwargs.pop("scale", None)
    return cls(name=name or ("n" if kind == "count" else kind), **kwargs)


def partial_exprs(specs, value) -> list[Column]:
    return [e for s in specs for e in s.partial(F.col(s.of) if s.of else value)]


def merge_exprs(specs) -> list[Column]:
    return [e for s in specs for e in s.merge()]


def finish_exprs(specs) -> list[Column]:
    return [s.finish() for s in specs]


def state_columns(specs) -> list[str]:
    return [c for s in specs for c in s.state_columns()]
