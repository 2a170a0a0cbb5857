"""A small event-at-a-time model of windows under a watermark, for differential tests.

It processes elements one by one in arrival order, exactly as the rules read:
the watermark after an element is max(largest event time - lateness, largest
announced mark); an event is judged against the watermark before it.
"""

from __future__ import annotations

import math


def floor_to(t, size):
    return t - (t % size)


def sliding_windows(t, size, slide):
    out = []
    s = floor_to(t, slide)
    while s > t - size:
        out.append((s, s + size))
        s -= slide
    return out


def watermarks(elements, lateness):
    """elements: (seq, kind, t_or_mark); yields (element, wm_before, wm_after) in seq order."""
    mt = mm = None
    for el in sorted(elements, key=lambda e: e[0]):
        before = _wm(mt, mm, lateness)
        if el[1] == "event":
            mt = el[2] if mt is None else max(mt, el[2])
        else:
            mm = el[2] if mm is None else max(mm, el[2])
        yield el, before, _wm(mt, mm, lateness)


def _wm(mt, mm, lateness):
    vals = [v for v in (None if mt is None else mt - lateness, mm) if v is not None]
    return max(vals) if vals else None


def fixed_windows(events, marks, lateness, windows_of):
    """events: (seq, key, value, t); returns ({(key, s, e): [values]}, [(seq, s, e)] late)."""
    elements = [(s, "event", t, k, v) for s, k, v, t in events] + \
        [(s, "mark", m, None, None) for s, m in marks]
    acc, late = {}, []
    for el, wm, _ in watermarks([e[:3] + e[3:] for e in elements], lateness):
        if el[1] != "event":
            continue
        seq, _, t, key, value = el
        for s, e in windows_of(t):
            if wm is not None and e <= wm:
                late.append((seq, s, e))
            else:
                acc.setdefault((key, s, e), []).append(value)
    return acc, late


def sessions(events, marks, lateness, gap):
    """Sessions under the watermark: returns ({(key, start, end): [values]}, [late seqs])."""
    elements = [(s, "event", t, k, v) for s, k, v, t in events] + \
        [(s, "mark", m, None, None) for s, m in marks]
    open_ = {}
    emitted, late = {}, []
    for el, wm, _ in watermarks(elements, lateness):
        if el[1] != "event":
            continue
        seq, _, t, key, value = el
        cur = open_.setdefault(key, [])
        if wm is not None:
            for sess in [x for x in cur if x[1] <= wm]:
                emitted[(key, sess[0], sess[1])] = sess[2]
                cur.remove(sess)
        lo, hi = t, t + gap
        over = [x for x in cur if x[0] < hi and lo < x[1]]
        if not over:
            if wm is not None and hi <= wm:
                late.append(seq)
                continue
            cur.append([lo, hi, [value]])
            continue
        for x in over:
            cur.remove(x)
        merged = [min([lo] + [x[0] for x in over]), max([hi] + [x[1] for x in over]),
                  [value] + [v for x in over for v in x[2]]]
        cur.append(merged)
    for key, cur in open_.items():
        for sess in cur:
            emitted[(key, sess[0], sess[1])] = sess[2]
    return emitted, late


def complete_sessions(events, gap):
    """Sessions over a whole table: chain rows less than ``gap`` apart per key."""
    by_key = {}
    for _, k, v, t in events:
        by_key.setdefault(k, []).append((t, v))
    out = {}
    for k, rows in by_key.items():
        rows.sort(key=lambda r: r[0])
        start = prev = None
        vals = []
        for t, v in rows:
            if prev is not None and t - prev >= gap:
                out[(k, start, prev + gap)] = vals
                start, vals = None, []
            if start is None:
                start = t
            vals.append(v)
            prev = t
        out[(k, start, prev + gap)] = vals
    return out


def fsum(values):
    vals = [v for v in values if v is not None]
    if any(isinstance(v, float) and math.isnan(v) for v in vals):
        return float("nan")
    return round(sum(vals), 6) if vals else 0.0
