"""Keys declared in the source warehouse, checked against and enforced on the published tables.

The source did not enforce its primary and foreign keys, and extracts of one
table can give a key column different types.  Keys are therefore compared by
value: ``00123``, ``123`` and ``123.0`` are one number, whatever type holds them,
and everything that is no number is compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.functions import csv_cells as cc
from ferryline.operators.checks import _union
from ferryline.plans import ingest as ing

NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"


def by_value(text: Column, kind: str = "STRING") -> Column:
    """Text that is equal for texts of equal numbers, exact at any size; other text stays as it is.

    A number becomes its significant digits and the place of its decimal point.
    That form is itself a number's text, so no other text is equal to it.
    ``kind`` is the type of the column that the text comes from: whole numbers
    need no pattern to be taken apart, and times are no numbers.
    """
    if kind == "TIMESTAMP":
        return text
    if kind in ("BIGINT", "INT"):
        digits = F.ltrim(text, F.lit("-"))
        return F.when(text == "0", text).otherwise(F.concat(
            F.when(text.startswith("-"), "-").otherwise(""), F.rtrim(digits, F.lit("0")), F.lit("e"), F.length(digits).cast("string")))

    def number(part: Column) -> Column:
        shift = F.when(part["exponent"] == "", F.lit(0)).otherwise(part["exponent"].try_cast("int"))
        digits = F.concat(part["whole"], part["fraction"])
        leading = F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))
        significant = F.btrim(digits, F.lit("0"))
        return F.when(significant == "", F.lit("0")).otherwise(
            F.concat(F.when(part["sign"] == "-", "-").otherwise(""), significant, F.lit("e"), (F.length(part["whole"]) + shift - leading).cast("string")))

    # Inside the function each part has a name, so its pattern is matched once and not wherever it is used.
    parts = F.struct(*[F.regexp_extract(text, NUMBER_PARTS, i).alias(name) for i, name in enumerate(("sign", "whole", "fraction", "exponent"), 1)])
    return F.when(text.rlike(cc.DECIMAL_TEXT), F.coalesce(F.get(F.transform(F.array(parts), number), F.lit(0)), text)).otherwise(text)


def key_of(shape: dict, columns: list[str]) -> Column | None:
    """A published table's key over the named columns, NULL where a part is; None if a column is missing.

    Columns are found by name, ignoring case.
    """
    held = {n.lower(): (n, t) for n, t in zip(shape["names"], shape["types"])}
    if not all(c.lower() in held for c in columns):
        return None
    parts = [by_value(ing.as_text(F.col(ing._q(n)), t), t) for n, t in (held[c.lower()] for c in columns)]
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(ing._q(held[c.lower()][0])).isNotNull()
    return F.when(complete, F.array(*parts))


def constraint_validation(spark: SparkSession, layout: ing.Layout, shapes: list[dict], constraints: DataFrame) -> DataFrame:
    """Check every declared primary (``P``) and foreign key (``R``) over all slices of the published tables.

    For a primary key, violations are the rows beyond the first of each complete
    key, and those with an incomplete one; for a foreign key, the rows whose
    complete key no row of the referenced table has.  A constraint whose tables or
    columns are not published has NULL results.

    Each table is read once, whatever the number of its keys, and all keys are
    compared in one aggregation: rows that share a key are first counted where
    they are, so neither a frequent key nor a large table is gathered or broadcast.
    """
    tables = {s["table_name"]: s for s in shapes}
    uses: dict[str, list] = {}
    declared = []
    for c in constraints.collect():
        sides = [(c["table_name"], c["column_names"], False)]
        if c["constraint_type"] == "R":
            sides.append((c["ref_table_name"], c["ref_column_names"] or [], True))
        keys = [key_of(tables[t], names) if t in tables else None for t, names, _ in sides]
        checked = all(k is not None for k in keys) and len({len(names) for _, names, _ in sides}) == 1
        declared.append((c["constraint_name"], c["owner"], c["table_name"], c["constraint_type"], checked))
        for (table, _, referenced), key in zip(sides, keys) if checked else []:
            uses.setdefault(table, []).append(F.struct(
                F.lit(c["constraint_name"]).alias("constraint_name"), F.lit(referenced).alias("referenced"), key.alias("key")))
    out = spark.createDataFrame(declared, "constraint_name string, owner string, table_name string, constraint_type string, checked boolean")
    if not uses:
        nothing = F.lit(None)
        return out.select("constraint_name", "owner", "table_name", "constraint_type", nothing.cast("bigint").alias("total_rows"),
                          nothing.cast("bigint").alias("violations"), nothing.cast("boolean").alias("valid"))
    keys = _union([ing.read_shape(spark, layout, tables[t]).select(F.inline(F.array(*entries))) for t, entries in uses.items()])
    per_key = keys.groupBy("constraint_name", "key").agg(
        F.count_if(~F.col("referenced")).alias("rows"), F.bool_or("referenced").alias("found"))
    complete = F.col("key").isNotNull()
    counts = per_key.groupBy("constraint_name").agg(
        F.sum("rows").alias("total"), F.count_if(complete & (F.col("rows") > 0)).alias("different"),
        F.sum(F.when(complete & ~F.col("found"), F.col("rows")).otherwise(0)).alias("unmatched"))
    broken = F.when(F.col("constraint_type") == "R", F.col("unmatched")).otherwise(F.col("total") - F.col("different"))
    violations = F.when(F.col("checked"), F.coalesce(broken, F.lit(0)))
    return out.join(counts, "constraint_name", "left").select(
        "constraint_name", "owner", "table_name", "constraint_type", F.when(F.col("checked"), F.coalesce("total", F.lit(0))).alias("total_rows"),
        violations.alias("violations"), (violations == 0).alias("valid"))
