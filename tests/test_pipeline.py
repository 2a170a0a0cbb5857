"""The composed pipeline: any window kind with any aggregate, results and late rows."""

import tempfile

import pytest

from eventide.plans.pipeline import WindowJob, run_pipeline


def events(spark):
    # Made-up stream in arrival order: (seq, key, value, event_ms).
    rows = [(0, "z", 10.0, 500), (1, "z", 7.0, 1500), (2, "z", 99.0, 200), (3, "y", 1.0, 2600),
            (4, "z", 5.0, 1700)]
    return spark.createDataFrame(rows, "seq long, key string, value double, event_ms long")


def run(spark, job):
    out = run_pipeline(events(spark), ["key"], job, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    res, late = out.read(spark)
    return res, late


def test_tumbling_sum(spark):
    res, late = run(spark, WindowJob("tumbling", 1000, aggregate="sum", lateness_ms=0))
    # z@1700 arrives after y@2600 moved the watermark to 2600: its window had closed.
    assert {(r.key, r.window_start_ms, r.value) for r in res.collect()} == {
        ("z", 0, 10.0), ("z", 1000, 7.0), ("y", 2000, 1.0)}
    assert sorted(r.arrival_seq for r in late.collect()) == [2, 4]


def test_sliding_max(spark):
    res, _ = run(spark, WindowJob("sliding", 1000, slide_ms=500, aggregate="max", lateness_ms=0))
    got = {(r.key, r.window_start_ms): r.value for r in res.collect()}
    assert got[("z", 1000)] == 7.0 and got[("z", 500)] == 10.0


def test_session_count(spark):
    res, late = run(spark, WindowJob("session", gap_ms=1000, aggregate="count", lateness_ms=0))
    got = {(r.key, r.session_start_ms, r.session_end_ms): r.value for r in res.collect()}
    # Touching is not overlapping, and [1500, 2500) has closed when z@1700 arrives.
    assert got == {("z", 500, 1500): 1, ("z", 1500, 2500): 1, ("z", 1700, 2700): 1,
                   ("y", 2600, 3600): 1}
    assert [r.arrival_seq for r in late.collect()] == [2]


@pytest.mark.parametrize("job", [dict(window="hopping"), dict(aggregate="median"),
                                 dict(size_ms=0), dict(lateness_ms=-1),
                                 dict(window="session", gap_ms=0),
                                 dict(window="sliding", slide_ms=-3)])
def test_bad_descriptions_fail_before_running(job):
    with pytest.raises(ValueError):
        WindowJob(**job)
