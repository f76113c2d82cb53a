"""Default date ranges and as-of timestamps for jobs."""

from datetime import date, datetime, timezone

from skyledger.functions.times import Period

REPORT_PERIOD = Period(date(2023, 10, 31), date(2023, 11, 30))

# As-of time for the timeline and for the load that refreshes the daily summary.
REPORT_AS_OF = datetime(2023, 11, 30, tzinfo=timezone.utc)

# As-of time for the upcoming forecast.
FORECAST_AS_OF = datetime(2023, 12, 7, tzinfo=timezone.utc)

# As-of time for the serving tables built directly from recorded API responses.
SERVICE_AS_OF = datetime(2023, 12, 5, tzinfo=timezone.utc)

# Date of the loads to roll back.
FAULTY_LOAD_DATE = date(2023, 11, 18)

# As-of time for determining which locations are due for collection.
COLLECTION_AS_OF = datetime(2023, 12, 9, tzinfo=timezone.utc)

# Train/test split: models are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2023, 11, 23)
