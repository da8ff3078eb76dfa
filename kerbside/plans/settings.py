"""Run settings of the scheduled jobs over the city history.

The reference clock of a run is ``AS_OF`` rather than the wall clock, so a
rerun over the same history gives the same answer. Other values are the
pipeline's fixed constants (look-back, local zone, seed).
"""

from __future__ import annotations

# Reference clock of the run, UTC.
AS_OF = "2024-05-01 00:00:00"
# Cursor of the pollers that relay new readings, UTC.
RELAY_CURSOR = "2024-04-30 00:00:00"
# Page size of a poller's capped fetch.
RELAY_PAGE = 100
# Look-back of the snapshot and routing jobs, hours.
LOOKBACK_HOURS = 300
# Calendar months of portal export loaded into an empty history.
BACKFILL_MONTHS = 3
# Local zone of the city; footfall hours are local.
LOCAL_ZONE = "Australia/Melbourne"
# Footfall rows at or before this local wall-clock time build the profile.
PROFILE_CUTOFF_LOCAL = "2024-03-01 00:00:00"
# Period of imputed hourly footfall, UTC, both ends included.
HOURLY_FILL_START = "2024-02-29 13:00:00"
HOURLY_FILL_END = "2024-05-01 00:00:00"
# Period of simulated five-minute footfall, UTC, end excluded.
FIVE_MIN_FILL_START = "2024-04-30 00:00:00"
FIVE_MIN_FILL_END = "2024-05-01 00:00:00"
# Seed of the repeatable Poisson draws.
SEED = 42
# Newest counter messages shown on the dashboard.
NEWEST_FOOTFALL = 4
# Zone cells per degree of latitude and longitude for routing.
ZONE_CELLS_PER_DEGREE = 256
# Clock of the first start of an empty installation, UTC.
FIRST_START = "2024-02-15 00:00:00"
# Nightly snapshot runs that are replayed, UTC, both ends included.
REPLAY_FIRST = "2024-01-21 00:00:00"
REPLAY_LAST = "2024-05-01 00:00:00"
# Readings from here on test the fill forecast, UTC.
BACKTEST_START = "2024-04-01 00:00:00"
