"""The outcome of a job for each requested fiscal year."""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum

from erario.errors import SourceError


class Status(StrEnum):
    """The load status of a fiscal year. All but the first three are failures."""

    LOADED = "loaded"
    UNCHANGED = "unchanged"
    NO_ROWS = "no_rows"
    NO_SOURCE = "no_source"
    MISSING_COLUMNS = "missing_columns"
    UNREADABLE = "unreadable"
    NO_DETAIL = "no_detail"
    ERROR = "error"


@dataclass(frozen=True, order=True)
class YearOutcome:
    """A fiscal year, its load status and an optional human-readable reason."""

    year: int
    status: Status
    reason: str = ""

    @property
    def failed(self) -> bool:
        """Whether the year failed to load."""
        return self.status not in (Status.LOADED, Status.UNCHANGED, Status.NO_ROWS)

    def __str__(self) -> str:
        return f"{self.year}: {self.status}" + (
            f" ({self.reason})" if self.reason else ""
        )


def raise_on_spark_errors(outcomes: Iterable[YearOutcome]) -> None:
    """Fail if Spark failed on any year, for callers who return rows instead of outcomes.

    A year that is rejected for its data is an ordinary result. One that broke off is not, and the
    other years' rows must not pass for the whole.
    """
    if errors := [
        str(outcome) for outcome in outcomes if outcome.status is Status.ERROR
    ]:
        raise SourceError("; ".join(errors))
