"""Time helpers: export times in archive names and durations in seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive names read EXPORT_SITES_dd-mm-YYYY_HHhMMmSSs.zip.
ARCHIVE_TIME_PATTERN = r"^EXPORT_SITES_([0-9]{2}-[0-9]{2}-[0-9]{4}_[0-9]{2}h[0-9]{2}m[0-9]{2}s)\.zip$"
ARCHIVE_TIME_FORMAT = "dd-MM-yyyy_HH'h'mm'm'ss's'"
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def archive_export_time(archive: Column | str = "archive") -> Column:
    archive = F.col(archive) if isinstance(archive, str) else archive
    text = F.regexp_extract(archive, ARCHIVE_TIME_PATTERN, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit(ARCHIVE_TIME_FORMAT)).cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", start, end)


def parse_stamp(text: Column) -> Column:
    return F.try_to_timestamp(F.trim(text), F.lit(STAMP_FORMAT)).cast("timestamp_ntz")
