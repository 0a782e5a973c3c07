"""Default date parameters for jobs.

Jobs never read the system clock, so reruns are deterministic. A scheduler should pass its own dates.
"""

from datetime import date, datetime

# Start date of the current crawls, and the date on which the previous crawls were interrupted.
RUN_DATE = date(2024, 11, 11)
INTERRUPTED_RUN_DATE = date(2024, 11, 10)

# Stay date used when searching the listing API for hotels.
API_SEARCH_NIGHT = date(2024, 9, 14)

# Start of the collector outage, and the range of nights with no observations.
OUTAGE_START = datetime(2024, 10, 27, 10)
OUTAGE_FIRST_NIGHT = date(2024, 10, 27)
OUTAGE_LAST_NIGHT = date(2024, 11, 7)

# Range of nights stored without room ids.
MISSING_IDS_FIRST_NIGHT = date(2024, 8, 1)
MISSING_IDS_LAST_NIGHT = date(2024, 10, 10)

# Range of observed nights held out to evaluate imputation and forecasts.
HOLDOUT_FIRST_NIGHT = date(2024, 10, 15)
HOLDOUT_LAST_NIGHT = date(2024, 10, 26)
