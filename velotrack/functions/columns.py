"""Scalar cleaning rules as Spark Column expressions.

The rules are written with regular expressions and ``try_*`` constructors so a
malformed value gives NULL whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotrack.schema import CATEGORY_DEFAULTS, MISSING_TOKENS, PREMISES_RECODE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NULL when the text is exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


_WHITESPACE = " \t\n\r\f\u000b"


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def _int(c: Column) -> Column:
    return c.try_cast("int")


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of one Column).

    Spark does not share a subexpression between the branches of a CASE, so
    an expensive value used in several branches is bound to a lambda
    variable instead of being repeated.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _digits(s: Column) -> Column:
    return F.regexp_extract_all(s, F.lit(r"\d+"), 0)


# Occurrence time forms accepted by parse_timestamp.  There is no year 0.
_CLOCK = r"(?: \d{1,2}:\d{1,2}(?::\d{1,2})?)?$"
_YEAR_FIRST = r"^(?!0000)\d{4}([-/])\d{1,2}\1\d{1,2}" + _CLOCK
_YEAR_LAST = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}" + _CLOCK
_WITH_OFFSET = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}(?:Z|[+-]\d{2}:?\d{2})$"


def parse_timestamp(c: Column | str) -> Column:
    """Read free-form occurrence text as a TIMESTAMP_NTZ wall-clock time.

    Accepted, after trimming white space: ``y-M-d`` or ``y/M/d`` and ``M/d/y``,
    each alone or followed by a space and ``H:m`` or ``H:m:s``; and
    ``y-M-dTH:m:s`` with a UTC offset, which is dropped so the written clock
    time is kept.  A date alone is midnight.  Anything else is NULL.

    Each form is rewritten to the one that a cast reads, which Spark compiles.
    """
    s = strip_whitespace(c)
    written = (F.when(s.rlike(_YEAR_FIRST), F.translate(s, "/", "-"))
               .when(s.rlike(_YEAR_LAST), F.regexp_replace(s, r"^(\d+)/(\d+)/(\d+)", "$3-$1-$2"))
               .when(s.rlike(_WITH_OFFSET), F.regexp_replace(s, r"(?:Z|[+-]\d{2}:?\d{2})$", "")))
    return written.try_cast("timestamp_ntz")


# White space around a date or a number.  Casts ignore it, so it is matched instead of trimmed, which is slow.
_AROUND = r"[ \t\n\r\f\x0B]*"
_DATE_PREFIX = rf"^{_AROUND}(?!0000)\d{{4}}-\d{{1,2}}-\d{{1,2}}(?:{_AROUND}$|[ T])"


def normalize_date(c: Column | str) -> Column:
    """Reduce text to a DATE when it starts with a valid hyphenated ``y-M-d``.

    The date may stand alone or be followed by a space or ``T`` and anything
    else, which is ignored.  Other forms and impossible dates give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_PREFIX), c).try_cast("date")


# A decimal number with optional sign, fraction and exponent.
_NUMBER = rf"^{_AROUND}[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?{_AROUND}$"


def parse_number(c: Column | str) -> Column:
    """Read text as a DOUBLE, ignoring surrounding white space; NULL if not a number."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double")).otherwise(F.lit(None).cast("double"))


def default_cost(c: Column | str) -> Column:
    """Declared value as DOUBLE: NULL becomes 0.0, malformed text becomes NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0.0)).otherwise(parse_number(c.cast("string")))


# The whole text is ASCII digits, optionally a point and more digits (\z: no
# trailing line break either).
_SPEED = r"^[0-9]+(?:\.[0-9]+)?\z"


def validate_speed(c: Column | str) -> Column:
    """Gear count as DOUBLE when the text is a plain unsigned decimal, else NULL."""
    s = _col(c).cast("string")
    return F.when(s.rlike(_SPEED), s.try_cast("double")).otherwise(F.lit(None).cast("double"))


def recode_premises(c: Column | str) -> Column:
    """Fold premises types into the reporting categories (exact, case-sensitive)."""
    c = _col(c)
    expr = None
    for source, target in PREMISES_RECODE.items():
        expr = (F.when(c == source, F.lit(target)) if expr is None
                else expr.when(c == source, F.lit(target)))
    return expr.otherwise(c)


def fill_category(c: Column | str, name: str) -> Column:
    """Replace NULL by the column's default category."""
    return F.coalesce(_col(c), F.lit(CATEGORY_DEFAULTS[name]))


def normalize_text(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends and upper-case by full Unicode rules."""
    return F.upper(F.btrim(_col(c), F.lit(" ")))


def report_delay(occ_day: Column, report_day: Column) -> Column:
    """Calendar days from occurrence to report, times 24, as DOUBLE; NULL if either is NULL."""
    return (F.datediff(report_day, occ_day) * F.lit(24)).cast("double")


# Requested day text: y-M-d or y/M/d, M/d/y or yyyyMMdd, optionally followed by
# a space or T and a time with or without an offset.
_REQ_TIME = r"(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
_REQ_YMD = r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})" + _REQ_TIME
_REQ_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _REQ_TIME
_REQ_COMPACT = r"^(\d{4})(\d{2})(\d{2})" + _REQ_TIME


def _make_date(y: Column, m: Column, d: Column) -> Column:
    y, m, d = _int(y), _int(m), _int(d)
    return F.when(y >= 1, F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))).cast("date")


def parse_request_day(c: Column | str) -> Column:
    """The DATE a day request names, or NULL when it names no valid day."""
    def build(order: tuple[int, int, int]):
        def make(n: Column) -> Column:
            y, m, d = (F.get(n, i) for i in order)
            return _make_date(y, m, d)
        return make

    def from_text(s: Column) -> Column:
        compact = F.array(F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
        return (
            F.when(s.rlike(_REQ_YMD), bind(_digits(s), build((0, 1, 2))))
            .when(s.rlike(_REQ_MDY), bind(_digits(s), build((2, 0, 1))))
            .when(s.rlike(_REQ_COMPACT), bind(compact, build((0, 1, 2))))
            .otherwise(F.lit(None).cast("date"))
        )

    return bind(strip_whitespace(c), from_text)
