"""Missing-value handling and parsing of record fields from strings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectionqc.schemas import RECORD_TYPES

_DATE_TEXT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EMPTY_AS_NULL = {
    "string": "if({0} = '', null, {0})",
    "double": "if(isnan({0}), null, {0})",
}


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"if(abs({name}) < double('inf'), {name}, null)")


def all_finite(*names: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    conditions = (
        f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in names
    )
    return F.expr(" AND ".join(conditions))


def sample_sd(name: str) -> Column:
    """Compute the sample standard deviation.

    Returns exactly 0 for identical values, regardless of floating-point error across partitions.
    """
    return F.expr(f"stddev_samp({name}) * int(min({name}) < max({name}))")


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and '' with null in record fields, leaving other columns unchanged."""

    def build_column_expr(name: str) -> str:
        type_name = RECORD_TYPES[name].typeName() if name in RECORD_TYPES else None
        return (
            _EMPTY_AS_NULL.get(type_name, "{0}").format(f"`{name}`") + f" AS `{name}`"
        )

    return df.selectExpr(*map(build_column_expr, df.columns))


@dataclass(frozen=True)
class NumberSyntax:
    """Regex patterns that a string must fully match to be parsed as a count or a double."""

    count: str
    double: str

    def read_sql(self, expr: str, type_name: str) -> str:
        """Build SQL that parses the SQL expression ``expr`` as ``type_name`` (null if invalid)."""
        if type_name == "string":
            return expr
        pattern = {"long": self.count, "double": self.double, "date": _DATE_TEXT}[
            type_name
        ]
        cast_input = f"substring_index({expr}, '.', 1)" if type_name == "long" else expr
        return rf"if({expr} RLIKE r'\A(?:{pattern})\z', try_cast({cast_input} AS {type_name}), null)"


# Manually entered numbers in plain decimal notation.
PLAIN_NUMBERS = NumberSyntax(count=r"[0-9]{1,18}", double=r"-?[0-9]++(?:\.[0-9]++)?")

# Numbers exported by spreadsheet tools: counts like "80.0" and doubles in scientific notation.
SAVED_NUMBERS = NumberSyntax(
    count=r"[0-9]{1,18}(?:\.0)?",
    double=r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
)
