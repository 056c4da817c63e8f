"""listenchurn: listener engagement and churn analytics on Spark.

The package turns raw play and download log lines of a music streaming
service into per-listener engagement features over configurable time
windows, labels the listeners who went quiet, trims outliers, and trains,
tunes and compares churn classifiers. Every step is a Spark DataFrame,
Spark SQL or MLlib job.
"""

from listenchurn.config import Calendar, DEFAULT_CALENDAR

__all__ = ["Calendar", "DEFAULT_CALENDAR"]
