"""Default dates of the first-half 2024 reporting period. Jobs take each of them as an argument."""

from datetime import date, datetime

# Extraction time of the source tables. Later events are not in the data.
SNAPSHOT_TIME = datetime(2024, 7, 1)

# The last load cutoff before the snapshot, used to build the previous version of a table.
PREVIOUS_CUTOFF = datetime(2024, 5, 1)

# Cutoffs of the runs that replay the period. Each run reads the data loaded before its cutoff;
# None means no cutoff.
REPLAY_CUTOFFS = (datetime(2024, 3, 1), PREVIOUS_CUTOFF, None)

# Monthly load cutoffs: the first day of each month from February to June.
MONTHLY_CUTOFFS = tuple(datetime(2024, month, 1) for month in range(2, 7))

# Train/test split: models are trained on data before this time and evaluated on later data.
TRAINING_END = datetime(2024, 5, 1)

# First day of the four-week forecast that can still be compared with complete actuals.
FORECAST_START = date(2024, 5, 27)
