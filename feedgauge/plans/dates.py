"""Default run times and date ranges for the plans."""

from datetime import datetime

REPORT_TIME = datetime(2025, 4, 6, 11, 0)
ALERT_TIME = datetime(2025, 4, 6, 11, 7)

INTRADAY_REFRESH_TIMES = (
    datetime(2025, 4, 4, 11, 7),
    datetime(2025, 4, 5, 11, 7),
    ALERT_TIME,
)
DAILY_REFRESH_TIMES = (
    datetime(2025, 3, 30, 11, 0),
    datetime(2025, 4, 2, 11, 0),
    REPORT_TIME,
)

# Date range with complete logs and labeled incidents; the end is exclusive.
HISTORY_START = datetime(2025, 3, 3)
HISTORY_END = datetime(2025, 4, 7)

# Models train on data before their cutoff and score data from the cutoff onward.
DETECTOR_CUTOFF = datetime(2025, 3, 24)
PREDICTION_CUTOFF = datetime(2025, 3, 31)
