"""Filter report inputs by pickup date, pickup hour and licence."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.schemas import LICENSE

# Any table with these columns can be filtered, whether trip-level or aggregated.
FILTER_COLUMNS = ("pickup_date", "pickup_hour", LICENSE)


@dataclass(frozen=True)
class TripFilter:
    """Filter criteria for trips; the default matches all trips.

    Ranges are inclusive. The date filter is skipped if either bound is missing, and an empty list
    matches all licences. Hours do not wrap around midnight, so a reversed range matches nothing.
    Licences must match exactly.
    """

    start_date: date | None = None
    end_date: date | None = None
    hours: tuple[int, int] | None = None
    licenses: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Return matching rows. Each condition supports partition pruning or predicate pushdown."""
        if self.start_date and self.end_date:
            df = df.filter(F.col("pickup_date").between(self.start_date, self.end_date))
        if self.hours:
            df = df.filter(F.col("pickup_hour").between(*self.hours))
        if self.licenses:
            df = df.filter(F.col(LICENSE).isin(list(self.licenses)))
        return df


ALL_TRIPS = TripFilter()
