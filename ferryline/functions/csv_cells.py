"""Column expressions that parse and type CSV records held as text rows.

Extracts arrive as one row per CSV record, so a record is parsed where it is:
inside the JVM, with regular expressions and higher-order array functions.
Nothing here leaves whole-stage code generation or calls into Python.

Dialect: comma separator, ``"`` quotes fields and doubles as its own escape,
quoted fields may hold commas, quotes and line breaks, and a trailing carriage
return (CRLF files) is dropped.  Cells are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell: either a quoted field (doubled quotes inside) or an unquoted run
# without commas.  The look-behind anchors each cell at the record start or
# right after a separator, so empty cells are kept.  Possessive quantifiers keep
# the matcher linear on very long quoted values.
CELL_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)'

# Layouts a cell must have before a cast is tried, so that Spark's lenient
# casts (which trim spaces) cannot accept text the dialect rejects.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_PATTERN = "yyyy/MM/dd HH:mm:ss"
TEXT_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Published types, in the order inference tries them.
INFERENCE_ORDER = ("INT", "BIGINT", "DOUBLE", "TIMESTAMP", "STRING")


def strip_cr(record: Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(record, r"\r\z", "")


def raw_cells(record: Column) -> Column:
    """Split a record into its raw cells (quotes still on), as array<string>."""
    rec = strip_cr(record)
    return F.when(rec == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(rec, F.lit(CELL_PATTERN), 1)
    )


def unquote(cell: Column) -> Column:
    """Remove the quotes of a quoted cell and undouble inner quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Cells of a record as array<string>; an empty cell becomes NULL.

    A record without quotes is cut at its commas, which costs less than the pattern.
    """
    quoted = F.transform(raw_cells(record), lambda c: F.nullif(unquote(c), F.lit("")))
    plain = F.transform(F.split(strip_cr(record), ",", -1), lambda c: F.nullif(c, F.lit("")))
    return F.when(F.contains(record, F.lit('"')), quoted).otherwise(plain)


def header_names(record: Column) -> Column:
    """Column names of a header record, as array<string> (empty names kept as '')."""
    return F.transform(raw_cells(record), lambda c: unquote(c))


def convert(cell: Column, type_name: str) -> Column:
    """Typed value of a text cell, NULL when it is empty or does not convert."""
    t = type_name.upper()
    if t == "BIGINT":
        return F.when(cell.rlike(INTEGER_TEXT), cell.try_cast("bigint"))
    if t == "INT":
        return F.when(cell.rlike(INTEGER_TEXT), cell.try_cast("int"))
    if t == "DOUBLE":
        return F.when(cell.rlike(DECIMAL_TEXT), cell.try_cast("double"))
    if t == "TIMESTAMP":
        return F.when(
            cell.rlike(TIMESTAMP_TEXT),
            F.try_to_timestamp(cell, F.lit(TIMESTAMP_PATTERN)),
        )
    return cell


def converts(cell: Column, type_name: str) -> Column:
    """True when a non-empty cell converts to the type (NULL cells count as true)."""
    return cell.isNull() | convert(cell, type_name).isNotNull()


def convert_by_name(cell: Column, type_col: Column) -> Column:
    """Typed value rendered back as text, for a type given per row.

    Used where many columns of different types share one long table: the value
    is returned as canonical text (see :func:`render`).
    """
    return (
        F.when(type_col == "BIGINT", render(convert(cell, "BIGINT"), "BIGINT"))
        .when(type_col == "INT", render(convert(cell, "INT"), "INT"))
        .when(type_col == "DOUBLE", render(convert(cell, "DOUBLE"), "DOUBLE"))
        .when(type_col == "TIMESTAMP", render(convert(cell, "TIMESTAMP"), "TIMESTAMP"))
        .otherwise(cell)
    )


def converts_by_name(cell: Column, type_col: Column) -> Column:
    """Per-row variant of :func:`converts`."""
    return (
        F.when(type_col == "BIGINT", converts(cell, "BIGINT"))
        .when(type_col == "INT", converts(cell, "INT"))
        .when(type_col == "DOUBLE", converts(cell, "DOUBLE"))
        .when(type_col == "TIMESTAMP", converts(cell, "TIMESTAMP"))
        .otherwise(F.lit(True))
    )


def render_double(value: Column) -> Column:
    """Shortest round-trip text of a double, in plain notation where Python's repr is.

    Spark prints doubles outside [1e-3, 1e7) in scientific notation (``1.0E10``);
    this rewrites the mantissa and exponent into a plain decimal for magnitudes in
    [1e-4, 1e16), the range in which ``repr`` of a float is plain.
    """
    s = value.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac = F.regexp_extract(s, sci, 3)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    flen = F.length(frac)
    big = F.when(
        flen <= exp,
        F.concat(sign, lead, frac, F.repeat(F.lit("0"), exp - flen), F.lit(".0")),
    ).otherwise(
        F.concat(sign, lead, F.substring(frac, 1, exp), F.lit("."), F.substring(frac, exp + 1, flen))
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac)
    plain_range = (F.abs(value) >= 1e-4) & (F.abs(value) < 1e16)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(~s.rlike(sci) | ~plain_range, s)
        .when(exp >= 0, big)
        .otherwise(small)
    )


def render(value: Column, type_name: str) -> Column:
    """Canonical text of a typed value: digits, plain decimals, or ``yyyy-MM-dd HH:mm:ss``."""
    t = type_name.upper()
    if t in ("BIGINT", "INT"):
        return value.cast("string")
    if t == "DOUBLE":
        return render_double(value)
    if t == "TIMESTAMP":
        return F.date_format(value, TEXT_TIMESTAMP_PATTERN)
    return value.cast("string")


def infer_type_flags(cell: Column) -> list[Column]:
    """Per-cell acceptance flags for each inference candidate except STRING."""
    return [converts(cell, t) for t in INFERENCE_ORDER[:-1]]


def pick_inferred_type(all_int: Column, all_bigint: Column, all_double: Column,
                       all_ts: Column, non_null: Column) -> Column:
    """First type of the inference order that accepted every non-empty cell."""
    return (
        F.when(non_null == 0, F.lit("STRING"))
        .when(all_int, F.lit("INT"))
        .when(all_bigint, F.lit("BIGINT"))
        .when(all_double, F.lit("DOUBLE"))
        .when(all_ts, F.lit("TIMESTAMP"))
        .otherwise(F.lit("STRING"))
    )


def exemplar_value_type(cell: Column) -> Column:
    """Type fixed by one value of a schema exemplar's dummy row."""
    return (
        F.when(cell.rlike(INTEGER_TEXT), F.lit("BIGINT"))
        .when(cell.rlike(DECIMAL_TEXT), F.lit("DOUBLE"))
        .when(convert(cell, "TIMESTAMP").isNotNull(), F.lit("TIMESTAMP"))
        .otherwise(F.lit("STRING"))
    )
