"""Field expressions: date parts, owner names, integer properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(date: str | Column) -> Column:
    """The grant date split on '-', unparsed. NULL for a NULL date."""
    return F.split(_col(date), "-")


def full_name(first: str | Column = "name_first", last: str | Column = "name_last") -> Column:
    """First name, one space, last name; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def assignee_name(
    organization: str | Column = "organization",
    first: str | Column = "name_first",
    last: str | Column = "name_last",
) -> Column:
    """Owner display name: the organization, else the person's full name (may be NULL)."""
    return F.coalesce(_col(organization), full_name(first, last))


def year_month_key(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Year text followed directly by month text, e.g. '201005'."""
    return F.concat(_col(year), _col(month))
