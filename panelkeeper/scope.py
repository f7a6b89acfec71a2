"""Run policy and date range. Jobs take an explicit as-of time so that runs are reproducible."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

EXCHANGE_ZONE = "Asia/Shanghai"
HISTORY_START = date(2016, 1, 1)


def exchange_time() -> datetime:
    """Return the current time in the exchange time zone as a naive datetime."""
    return datetime.now(ZoneInfo(EXCHANGE_ZONE)).replace(tzinfo=None)


@dataclass(frozen=True)
class Policy:
    """Settings for the daily cutoff and for retrying, reviewing and auditing absences.

    Attributes:
        settlement: the exchange-local cutoff time from which a day's data is considered final.
        max_attempts: the number of failed fetches after which a key is confirmed as absent.
        short_review_days: the TTL in days of an unexplained absence entry.
        long_review_days: the TTL in days of any other absence entry.
        audit_floor: the number of unexplained absences allowed per day without being flagged.
        audit_percent: the same threshold as a percentage of the day's symbols; the larger applies.
        roster_wait_days: how many days past its date a streamed delivery may wait for a roster.
    """

    settlement: time = time(18, 0)
    max_attempts: int = 3
    short_review_days: int = 30
    long_review_days: int = 365
    audit_floor: int = 50
    audit_percent: float = 1
    roster_wait_days: int = 365


@dataclass(frozen=True)
class Scope:
    """The date range of a run and its as-of time, given in exchange wall-clock time."""

    as_of: datetime
    start: date = HISTORY_START
    end: date | None = None
    policy: Policy = Policy()

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of is an exchange wall-clock time and must not carry a zone"
            )

    @property
    def today(self) -> date:
        """The calendar day of ``as_of``."""
        return self.as_of.date()

    @property
    def last_day(self) -> date:
        """The last settled day in range. Today's missing data is not a gap until settlement."""
        is_settled = self.as_of.time() >= self.policy.settlement
        last_settled_day = self.today if is_settled else self.today - timedelta(days=1)
        return min(last_settled_day, self.end or last_settled_day)
