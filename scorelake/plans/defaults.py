"""Default reporting dates and dashboard views for the named queries."""

from datetime import date, datetime

from scorelake.operators.filters import DashboardFilter

# Reference time for classifying sessions as active or expired. Data is complete up to this time.
AS_OF = datetime(2024, 6, 1, 11)

# Time at which the scheduler requests the next load windows.
NOW = datetime(2024, 6, 1, 11, 30)

# Window bounds for a full-term load and for a backfill within the term.
TERM_BOUNDS = ("2024:04:01 00", "2024:06:01 11")
BACKFILL_BOUNDS = ("2024:04:15 10", "2024:05:27 11")

# Run times at which the look-back load is replayed, and its look-back period in hours.
LOOK_BACK_RUN_TIMES = (
    datetime(2024, 5, 8, 19),
    datetime(2024, 5, 17, 15),
    datetime(2024, 5, 17, 16),
    AS_OF,
)
LOOK_BACK_HOURS = 3

# Models are trained on data before these cutoffs and evaluated on the rest.
PREDICTION_CUTOFF = datetime(2024, 5, 18)
FORECAST_CUTOFF = datetime(2024, 5, 25)

_MAY_FILTER = {"first_day": date(2024, 5, 1), "last_day": date(2024, 5, 31)}
_PLACEMENT_FILTER = {"title": "General placement quiz"}
_INCOMPLETE_FILTER = {"completion": "incomplete"}

# The dashboard's saved views.
VIEWS = {
    "all": DashboardFilter(),
    "may": DashboardFilter(**_MAY_FILTER),
    "placement": DashboardFilter(**_PLACEMENT_FILTER),
    "incomplete": DashboardFilter(**_INCOMPLETE_FILTER),
    "combined": DashboardFilter(
        **_MAY_FILTER, **_PLACEMENT_FILTER, **_INCOMPLETE_FILTER
    ),
}

# Saved views for the accuracy chart and the test overview.
TAB_VIEWS = {
    "all": DashboardFilter(),
    "may_incomplete": DashboardFilter(**_MAY_FILTER, **_INCOMPLETE_FILTER),
    "placement_completed": DashboardFilter(**_PLACEMENT_FILTER, completion="completed"),
}
