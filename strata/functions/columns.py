"""Column expressions used by the cleaning steps and the KPIs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Duration bucket labels and their inclusive bounds, in seconds: below 150 is
# low, 150 to 300 inclusive is medium, anything else (including null) is high.
DURATION_LABELS = ("low", "medium", "high")
DURATION_BOUNDS = (150, 300)

# Well-formed email: local part, '@', domain, '.', two or more letters. The
# final line feed allowance mirrors a regex '$' that accepts one trailing '\n'.
EMAIL_PATTERN = r"(?i)^[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\n?\z"

# All characters with Unicode's White_Space property.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_bucket(c: ColumnOrName, bounds: tuple[int, int] = DURATION_BOUNDS,
                    labels: tuple[str, str, str] = DURATION_LABELS) -> Column:
    """Low below ``bounds[0]``, medium up to ``bounds[1]`` inclusive, else high.

    A null duration matches neither test and falls through to the last label.
    """
    c = _col(c)
    return (F.when(c < bounds[0], F.lit(labels[0]))
            .when((c >= bounds[0]) & (c <= bounds[1]), F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def replace_all(c: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace every match of a regular expression."""
    return F.regexp_replace(_col(c), pattern, replacement)


def hyphens_to_spaces(c: ColumnOrName) -> Column:
    return replace_all(c, "-", " ")


def upper_full(c: ColumnOrName) -> Column:
    """Upper-case with the full Unicode case mapping ('ß' becomes 'SS')."""
    return F.upper(_col(c))


def trimmed_lower(c: ColumnOrName) -> Column:
    """Lower-case, without white space at either end."""
    return F.lower(F.btrim(_col(c), F.lit(WHITE_SPACE)))


def week_of_year(c: ColumnOrName) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(c)).cast("int")


def calendar_year(c: ColumnOrName) -> Column:
    return F.year(_col(c)).cast("int")


def iso_week_year(c: ColumnOrName) -> Column:
    """ISO-8601 week-numbering year, so that a week spanning New Year is one group."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def days_before(c: ColumnOrName, days: int) -> Column:
    """The date ``days`` days before the date of ``c`` (a DATE)."""
    return F.date_sub(F.to_date(_col(c)), days)


def yyyymmdd(c: ColumnOrName) -> Column:
    """Integer date key year*10000 + month*100 + day of a date or timestamp."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def email_is_valid(c: ColumnOrName) -> Column:
    """True for a well-formed address; false for malformed values and null."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))
