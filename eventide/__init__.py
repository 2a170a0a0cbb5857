"""Event-time window analytics on Spark DataFrames and Structured Streaming.

Group timestamped events by key into tumbling, sliding, sampling and session
windows; compute sums, averages, minima, maxima, counts, nearest-rank
percentiles and user-defined mergeable aggregates; use a watermark to decide
when each window is final, and route events that arrive too late to a side
output instead of dropping them. One window definition serves a historical
table and a live stream.
"""

from eventide.functions.aggregates import (Avg, Count, CustomAggregate, Max, Min, Sum,
                                           spread)
from eventide.operators.aggregate import window_aggregate, window_percentile
from eventide.operators.lateness import accepted_aggregate, late_rows, tag_late
from eventide.operators.sessions import session_aggregate
from eventide.operators.session_fold import fold_sessions, sessions_from_fold
from eventide.operators.watermark import (combine_watermarks, watermark_advances,
                                          with_watermark_columns)
from eventide.operators.windows import (Custom, Sliding, Tumbling, sampling, window_contains,
                                        window_struct)

__all__ = [
    "Avg", "Count", "CustomAggregate", "Max", "Min", "Sum", "spread",
    "window_aggregate", "window_percentile", "accepted_aggregate", "late_rows", "tag_late",
    "session_aggregate", "fold_sessions", "sessions_from_fold", "combine_watermarks",
    "watermark_advances", "with_watermark_columns", "Custom", "Sliding", "Tumbling", "sampling",
    "window_contains", "window_struct",
]
