"""The sync schedule of the savings warehouse.

Syncs run quarterly at midnight UTC; each user-document export is stamped with the run that
reads it. Models are built as of the last run, and freshness is reported and the
raw tables are repaired a day later. Every
job takes its times as arguments; these are the defaults of the scheduled refresh.
"""

from __future__ import annotations

from datetime import datetime

SYNC_RUNS = (datetime(2025, 7, 1), datetime(2025, 10, 1), datetime(2026, 1, 1))
LAST_RUN = SYNC_RUNS[-1]
PREVIOUS_RUN = SYNC_RUNS[-2]
FRESHNESS_AS_OF = datetime(2026, 1, 2)
REPAIR_RUN = datetime(2026, 1, 2)

# Calendar range of the date dimension.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def runs_up_to(as_of: datetime, runs=SYNC_RUNS) -> tuple:
    return tuple(r for r in runs if r <= as_of)
