"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take a working directory, which defaults to a new directory under
``spark.checkpoint.dir``. A ``*_stream`` job replays its input table through the streaming service,
stops and restarts the service during the replay, and returns the service's stored output.
"""

from datetime import datetime, timezone

# Defaults for the recorded dataset: its end timestamp and its base currency.
AS_OF = datetime(2024, 3, 10, 6, tzinfo=timezone.utc)
BASE_CURRENCY = "DOLQ"
# The history ends one day before AS_OF. About a quarter of it falls after FIRST_EXPORT.
HISTORY_END = datetime(2024, 3, 9, 6, tzinfo=timezone.utc)
FIRST_EXPORT = datetime(2024, 3, 8, tzinfo=timezone.utc)
