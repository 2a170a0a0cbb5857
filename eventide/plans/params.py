"""Parameters of the trip jobs, in milliseconds."""

MINUTE = 60_000
QUARTER_HOUR = 900_000
HOUR = 3_600_000
DAY = 86_400_000

# Hourly zone windows and their sliding variant.
WINDOW_SIZE = HOUR
SLIDE = QUARTER_HOUR
UNEVEN_SLIDE = 1_500_000
# Sampling: the first ten minutes of every hour.
SAMPLE_SIZE = 600_000
SAMPLE_EVERY = HOUR
# Watermark hold-back of the trip jobs.
LATENESS = 600_000
# Driver shifts: trips less than 30 minutes apart chain into one session.
SESSION_GAP = 1_800_000
# Live dashboard: one-minute windows with 30 seconds of lateness.
DASHBOARD_SIZE = MINUTE
DASHBOARD_LATENESS = 30_000
# Hold-backs compared by the lateness sweep.
SWEEP_LATENESS = (0, 60_000, 300_000, 600_000, 1_800_000, 3_600_000)
# Fares are currency with two decimals; sums are exact at that scale.
FARE_SCALE = 2
# 2025-03-03 12:00 to 13:00 UTC: the window of the membership check.
MEMBERSHIP_WINDOW = (1_741_003_200_000, 1_741_006_800_000)
