"""Frequency-band keys: band ends rounded half away from zero (790.5 gives 791)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_end(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col, 0).cast("bigint")
