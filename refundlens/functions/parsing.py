"""Column expressions that type the raw, all-text ticket export.

All parsing is strict and never throws: a value that does not have the
expected shape becomes null, so ANSI mode stays on for everything else.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

from refundlens import config

# Tokens that mean "no value" in the export, compared after trimming and lower-casing.
MISSING_TOKENS = ("na", "n/a", "null", "none", "")

# A plain decimal number: optional minus, digits, optional dot and fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# The export's timestamp layout, yyyy-MM-dd HH:mm, zone-less local time.
MINUTE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"

AMOUNT_TYPE = "decimal(18,2)"
NORM_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(22,2)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    c = col_of(c)
    return F.when(~F.lower(F.trim(c)).isin(*MISSING_TOKENS), c)


def plain_number(c, dtype: str = AMOUNT_TYPE) -> Column:
    """Trimmed value cast to ``dtype`` when it is a plain decimal number, else null."""
    s = F.trim(col_of(c))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(dtype))


def minute_timestamp(c) -> Column:
    """Strict yyyy-MM-dd HH:mm parse to timestamp_ntz; impossible dates give null."""
    c = col_of(c)
    return F.when(c.rlike(MINUTE_TIMESTAMP), c.try_cast("timestamp_ntz"))


def month_of(ts) -> Column:
    """yyyy-MM of a timestamp_ntz, or 'unknown'.  Formatted without the session time zone."""
    ts = col_of(ts)
    return F.coalesce(F.substring(ts.cast("string"), 1, 7), F.lit("unknown"))


def quarter_of(ts) -> Column:
    """yyyyQn of a timestamp_ntz, or 'unknown'."""
    ts = col_of(ts)
    return F.coalesce(
        F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string")),
        F.lit("unknown"),
    )


def source_priority(source="source_system") -> Column:
    """0 for the preferred system, 1 for the legacy system, 2 for anything else."""
    s = col_of(source)
    return (F.when(s == config.PREFERRED_SOURCE, 0)
            .when(s == config.LEGACY_SOURCE, 1)
            .otherwise(2))


def scale_divisor(source="source_system") -> Column:
    return F.when(col_of(source) == config.LEGACY_SOURCE, F.lit(config.LEGACY_DIVISOR)).otherwise(F.lit(1))


def rupees(amount_raw, source="source_system") -> Column:
    """Raw amount in rupees: legacy paise are divided by 100, exactly (decimal(18,4))."""
    a = col_of(amount_raw)
    legacy = col_of(source) == config.LEGACY_SOURCE
    scaled = a * F.lit(0.01).cast("decimal(3,2)")
    return F.when(legacy, scaled).otherwise(a).cast(NORM_TYPE)


def money(c) -> Column:
    """Round a money sum to the published decimal(22,2)."""
    return col_of(c).cast(TOTAL_TYPE)


def zero_money(c) -> Column:
    return F.coalesce(col_of(c), F.lit(0)).cast(TOTAL_TYPE)


def ratio(num, den) -> Column:
    """num / den as double, null when the divisor is zero or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
