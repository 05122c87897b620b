"""Reporting dates kept as text such as ``31 Mar 2023``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_DATE_PATTERN = r"^[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}$"


def parse_reporting_date(text: Column | str) -> Column:
    """``dd MMM yyyy`` to a date; null if malformed or not a real calendar date."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(REPORTING_DATE_PATTERN), F.try_to_date(t, "dd MMM yyyy"))
