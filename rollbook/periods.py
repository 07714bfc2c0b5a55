"""Parse and validate date arguments once, before any data is read or written."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime

from rollbook.errors import InvalidPeriodError


def parse_day(text: str) -> date:
    """Parse a YYYYMMDD string into a date."""
    return _parse(text, "YYYYMMDD").date()


def parse_timestamp(text: str) -> datetime:
    """Parse a YYYYMMDDhhmmss string into a timezone-naive datetime."""
    return _parse(text, "YYYYMMDDhhmmss")


def _parse(text: str, date_format: str) -> datetime:
    if not isinstance(text, str) or not re.fullmatch(
        f"[0-9]{{{len(date_format)}}}", text
    ):
        raise InvalidPeriodError(f"{text!r} is not written as {date_format}")
    try:
        return datetime(int(text[:4]), *map(int, re.findall("..", text[4:])))
    except ValueError as error:
        raise InvalidPeriodError(f"{text!r} is not on the calendar: {error}") from None


def add_months(day: date, months: int) -> date:
    """Shift a date forward or back by ``months``, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise InvalidPeriodError(
                f"the start {self.first} lies after the end {self.last}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        return cls(parse_day(start), parse_day(end))

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the period."""
        num_months = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [
            add_months(self.first.replace(day=1), offset)
            for offset in range(num_months)
        ]
