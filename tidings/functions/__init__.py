"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation deleted before tokenising: full stop, comma, exclamation mark,
# question mark and hyphen (so "covid-19" becomes "covid19").
DELETED_PUNCTUATION = r"[.,!?-]"

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def ntz(value: _dt.datetime | _dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; plain literals would be zoned timestamps."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_datetime(value: _dt.datetime | _dt.date | str) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def published_after(as_of, days: float, column: str = "published_time") -> Column:
    """``published_time > as_of - days``: strict, with no upper bound."""
    cutoff = as_datetime(as_of) - _dt.timedelta(days=days)
    return F.col(column) > ntz(cutoff)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that is NULL (never infinite, NaN or an error) on a zero or NULL side."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def read_time_per_view(
    read_time: str = "total_read_time", pageviews: str = "total_pageviews"
) -> Column:
    return ratio(F.col(read_time), F.col(pageviews))


def list_length(column: str) -> Column:
    """Length of a list column, 0 for NULL (``size(NULL)`` is NULL or -1)."""
    return F.when(F.col(column).isNull(), F.lit(0)).otherwise(F.size(column))


def dot(left: Column, right: Column) -> Column:
    """Dot product of two equal-length ``array<double>`` columns."""
    return F.aggregate(F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(column: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-column))


def rounded(column: Column | str, places: int = 9) -> Column:
    """Scores are compared after rounding, so float noise never decides a rank."""
    col = F.col(column) if isinstance(column, str) else column
    return F.round(col, places)


def normalised_text(
    title: str = "title",
    subtitle: str = "subtitle",
    body: str = "body",
    category: str = "category_str",
) -> Column:
    """Title, subtitle, body and section, each NULL as empty and followed by a
    space; the punctuation ``. , ! ? -`` deleted; lower-cased by Unicode rules."""
    parts = []
    for name in (title, subtitle, body, category):
        parts.append(F.coalesce(F.col(name), F.lit("")))
        parts.append(F.lit(" "))
    return F.lower(F.regexp_replace(F.concat(*parts), DELETED_PUNCTUATION, ""))


def tokens_of(text: Column) -> Column:
    """Maximal runs of two or more Unicode word characters, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
