"""The monthly schedule for pipeline runs, labelling and retraining."""

from dataclasses import dataclass
from datetime import date


def month_range(first: date, last: date | None = None) -> list[date]:
    """Return month start dates from `first` to `last` inclusive. `last` defaults to `first`."""
    last = last or first
    if first.day != 1 or last.day != 1:
        raise ValueError(f"months are named by their first day, got {first} and {last}")
    if last < first:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    start, end = (day.year * 12 + day.month - 1 for day in (first, last))
    return [date(index // 12, index % 12 + 1, 1) for index in range(start, end + 1)]


@dataclass(frozen=True)
class Schedule:
    """The pipeline's run months and the schedule for building labels and retraining models.

    Loans need about six months on book before their outcome is known, so labelling and all
    downstream stages start later than ingestion.
    """

    first_month: date = date(2023, 1, 1)
    last_month: date = date(2024, 12, 1)
    labels_from: date = date(2023, 6, 1)
    retrain_in: tuple[int, ...] = (1, 7)

    @property
    def months(self) -> list[date]:
        """All run months in chronological order."""
        return month_range(self.first_month, self.last_month)

    @property
    def retraining_dates(self) -> list[date]:
        """The run months in which a model is retrained."""
        return [month for month in self.months if self.retrains(month)]

    def has_labels(self, month: date) -> bool:
        """Return whether labels are built and models can be used in `month`."""
        return month >= self.labels_from

    def retrains(self, month: date) -> bool:
        """Return whether retraining and the exploratory report are scheduled for `month`."""
        return self.has_labels(month) and month.month in self.retrain_in


DEFAULT_SCHEDULE = Schedule()
