"""Convert source dates to timestamps and UTC periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import ColumnOrName, to_column

# The platform's date format, e.g. 2023-03-04T05:06:07.089-08:00. The offset may also be Z.
SOURCE_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)\z"
)

SECONDS_PER_DAY = 24 * 60 * 60


def parse_source_date(text: ColumnOrName) -> Column:
    """Parse a source date as a timestamp. Return null for other formats and invalid dates."""
    text = to_column(text)
    return F.when(text.rlike(SOURCE_DATE_PATTERN), text.try_cast("timestamp"))


def source_date_to_epoch(text: ColumnOrName) -> Column:
    """Convert a source date to Unix epoch seconds, rounded down."""
    return F.unix_seconds(parse_source_date(text))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp, e.g. ``2023-03``."""
    return F.substring_index(utc_day(timestamp).cast("string"), "-", 2)
