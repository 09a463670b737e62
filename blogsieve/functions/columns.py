"""General-purpose column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

ASCII_SPACE = " \t\n\x0b\f\r"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced.

    Without this, an expression inside a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), func)[0]


def trim_ascii(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def round_for_comparison(value: ColumnOrName, decimals: int = 9) -> Column:
    """Round a double so that floating-point summation order cannot affect tie-breaking.

    Avoids the decimal conversion that makes ``round`` slow on large tables.
    """
    scale = 10.0**decimals
    return F.rint(to_column(value) * scale) / scale


def digest(*values: ColumnOrName) -> Column:
    """Hash long values into a compact 32-byte SHA-256 shuffle key. Null and '' hash differently."""
    fields = [to_column(value).alias(str(index)) for index, value in enumerate(values)]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals.

    For long word lists, building the expression from SQL text is much faster.
    """
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join("'" + value.replace("{", "\\{") + "'" for value in escaped)
