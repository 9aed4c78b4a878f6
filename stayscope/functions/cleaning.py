"""SQL expressions that clean and parse numbers, labels and timestamps without failing on malformed input."""

from stayscope.functions.expressions import text

MISSING_CATEGORY = "0"
MICROSECONDS_PER_DAY = 86_400_000_000

# Validate with a regex because Spark's cast is too lenient: it also accepts 'NaN', '1d' and '0x1p3'.
_DECIMAL = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(value: str) -> str:
    """Check whether the value is finite: false for NaN (which Spark orders above infinity), null for null."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Replace null, NaN and infinite values with 0."""
    return f"IF({is_finite(value)}, {value}, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def exact_mean(value: str) -> str:
    """Compute the mean, avoiding floating-point rounding error when all values are equal."""
    return f"IF(min({value}) = max({value}), min({value}), avg({value}))"


def parse_decimal(value: str, *, padded: bool = True) -> str:
    """Parse a decimal string as a double, or return null if invalid. ``padded`` allows surrounding spaces."""
    spaces = " *+" if padded else ""
    return rf"IF({value} RLIKE r'\A{spaces}{_DECIMAL}{spaces}\z', try_cast({value} AS DOUBLE), NULL)"


def parse_integer(value: str) -> str:
    """Parse digits with an optional sign as a 32-bit integer, or return null if invalid."""
    return rf"IF({value} RLIKE r'\A[+-]?[0-9]++\z', try_cast({value} AS INT), NULL)"


def fill_missing_category(value: str) -> str:
    """Replace null with ``MISSING_CATEGORY``, leaving other values unchanged."""
    return f"coalesce({value}, {text(MISSING_CATEGORY)})"


def has_training_label(value: str) -> str:
    """Check whether the label is exactly Yes or No. The predicate is pushed down to the Parquet scan."""
    return f"({value} IS NOT NULL AND {value} IN ('Yes', 'No'))"


def parse_training_label(value: str) -> str:
    """Map Yes to 1 and No to 0 (exact match), and anything else to null."""
    return f"CASE {value} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"


def parse_outcome_label(value: str) -> str:
    """Parse a reported outcome as 1 or 0, or return null if invalid. The billing system writes both 1/0 and Yes/No."""
    return f"CASE WHEN {value} IN ('Yes', '1') THEN 1 WHEN {value} IN ('No', '0') THEN 0 END"


def period_number(timestamp: str, days: int) -> str:
    """Return the timestamp's ``days``-day period index since the Unix epoch, regardless of session time zone."""
    micros = f"unix_micros({timestamp})"
    period_micros = days * MICROSECONDS_PER_DAY
    return f"int(({micros} - pmod({micros}, {period_micros})) div {period_micros})"


def utc_date(timestamp: str) -> str:
    """Return the timestamp's calendar date in UTC."""
    return f"date_from_unix_date({period_number(timestamp, 1)})"
