"""Column expressions shared by the models, all built from Spark built-ins.

Every function returns a ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space: tab to carriage return, next line, and every
# separator (spaces, no-break spaces, line and paragraph separators).
_WHITESPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

UNKNOWN = "Unknown"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as SQL ``TRIM`` does."""
    return F.regexp_replace(_col(c), f"^{_WHITESPACE}+|{_WHITESPACE}+$", "")


def normalize_text(c: Column | str) -> Column:
    """``LOWER(TRIM(x))`` with Unicode white space; NULL stays NULL."""
    return F.lower(strip_whitespace(c))


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the given columns by a default of the column's type.

    Unlike ``fillna`` this leaves NaN in double columns alone.
    """
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items()}
    )


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    day = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def parse_zip(c: Column | str, name: str) -> Column:
    """Zip prefix text to its integer; NULL stays NULL; other text fails the job.

    Accepts decimal digits with optional surrounding white space, so
    ``' 04110'`` gives 4110.
    """
    text = strip_whitespace(_col(c).cast("string"))
    valid = text.rlike("^[0-9]+$")
    return (
        F.when(_col(c).isNull(), F.lit(None).cast("long"))
        .when(valid, text.cast("long"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{name}: not a zip prefix: "), _col(c).cast("string")))
        )
        .cast("long")
    )
