"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_add, weekday, when

from tallyloom.functions.columns import ColumnOrName, column

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)


def utc_date(text: ColumnOrName) -> Column:
    """Return the date of a valid timestamp in the exact form ``2024-03-01T12:00:00Z``, or null."""
    source = column(text)
    return when(
        source.rlike(UTC_TIMESTAMP_PATTERN), source.substr(1, 10).try_cast("date")
    )


def week_end(day: ColumnOrName) -> Column:
    """Return the Sunday of the Monday-to-Sunday week containing ``day``."""
    return date_add(column(day), 6 - weekday(column(day)))
