"""Declared keys against plain Python over the made-up rows of each table."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from ferryline.operators import constraints as con
from landed import load

FILES = {
    "/landing/core/ORD_202401.csv": ["ID,LINE,CUST", "1,1,7", "1,2,8", "1,2,8", ",3,7", "2,1,"],
    # The second slice gives every column another type: text among the numbers.
    "/landing/core/ORD_202402.csv": ["id,line,cust", "x,1,007", "01,1.0,9", "3,1,9.0", "3, 1,abc", "4,1,1e1"],
    "/landing/core/CUST.csv": ["CUST_ID,NAME", "7,a", "8,b", "10,c", "abc,d"],
    "/landing/core/EMPTY.csv": ["K"],
}
DECLARED = [
    ("PK", "DW", "ORD", "P", ["ID", "LINE"], None, None), ("PK1", "STG", "ORD", "P", ["Id"], None, None),
    ("FK", "DW", "ORD", "R", ["CUST"], "CUST", ["cust_id"]), ("SELF", "DW", "ORD", "R", ["ID", "LINE"], "ORD", ["LINE", "ID"]),
    ("NO_TABLE", "DW", "GONE", "P", ["A"], None, None), ("NO_COLUMN", "DW", "ORD", "R", ["CUST"], "CUST", ["GONE"]),
    ("NO_REF", "DW", "ORD", "R", ["CUST"], "GONE", ["A"]), ("UNEVEN", "DW", "ORD", "R", ["CUST"], "CUST", ["CUST_ID", "NAME"]),
    ("WRONG_CASE", "DW", "ord", "P", ["ID"], None, None), ("NO_ROWS", "DW", "EMPTY", "P", ["K"], None, None),
]
SCHEMA = ("constraint_name string, owner string, table_name string, constraint_type string, column_names array<string>, "
          "ref_table_name string, ref_column_names array<string>")


def value(cell: str):
    try:
        return Decimal(cell) if cell == cell.strip() else cell
    except InvalidOperation:
        return cell


def keys(table: str, columns: list[str]) -> list[tuple | None]:
    out = []
    for path, lines in FILES.items():
        if path.split("/")[-1].split("_2")[0].split(".")[0] == table:
            at = [lines[0].upper().split(",").index(c.upper()) for c in columns]
            for line in lines[1:]:
                cells = [line.split(",")[i] for i in at]
                out.append(tuple(map(value, cells)) if all(cells) else None)
    return out


def test_numbers_by_value(spark):
    same = [["1", "01", "1.0", "+1", "1e0", "0.1E1", "10e-1"], ["0", "-0", "0.000", ".0"], ["-12.5", "-012.50", "-1.25e1"], [" 1"], ["abc"], ["1e99999999999"], ["12345678901234567890123.0", "12345678901234567890123"], ["1,5"]]
    cells = [(i, x) for i, group in enumerate(same) for x in group]
    found = spark.createDataFrame(cells, "i int, x string").groupBy(con.by_value(F.col("x")).alias("v")).agg(F.collect_set("i").alias("i"), F.count("*").alias("n")).collect()
    assert sorted((r.i, r.n) for r in found) == [([i], len(group)) for i, group in enumerate(same)]


def test_whole_numbers_are_keys_without_patterns(spark):
    """Columns of whole numbers meet text columns with the same values."""
    numbers = [0, 7, -7, 120, -1200, 10**18, -2**63, 2**63 - 1, None]
    held = spark.createDataFrame([(n, None if n is None else str(n)) for n in numbers], "n bigint, t string")
    keys = [con.key_of({"names": ["n", "t"], "types": ["BIGINT", "STRING"]}, [c]) for c in ("N", "T")]
    found = held.select(*[k.alias(c) for k, c in zip(keys, ("n", "t"))])
    rows = found.collect()
    assert [r.n for r in rows] == [r.t for r in rows] and rows[-1].n is None
    assert "regexp" not in held.select(keys[0])._jdf.queryExecution().optimizedPlan().toString().lower()


def test_constraints_of_all_kinds(spark):
    layout, _, shapes = load(spark, FILES, "dw_constraints")
    got = {r.constraint_name: r for r in con.constraint_validation(spark, layout, shapes, spark.createDataFrame(DECLARED, SCHEMA)).collect()}
    assert set(got) == {d[0] for d in DECLARED}
    for name, owner, table, kind, columns, other, other_columns in DECLARED:
        r = got[name]
        assert (r.owner, r.table_name, r.constraint_type) == (owner, table, kind)
        if name.startswith(("NO_T", "NO_C", "NO_REF", "UNEVEN", "WRONG")):
            assert (r.total_rows, r.violations, r.valid) == (None, None, None)
            continue
        rows = keys(table, columns)
        if kind == "P":
            broken = len(rows) - len({k for k in rows if k})
        else:
            there = set(keys(other, other_columns))
            broken = sum(k is not None and k not in there for k in rows)
        assert (r.total_rows, r.violations, r.valid) == (len(rows), broken, broken == 0), name
    nothing = con.constraint_validation(spark, layout, shapes, spark.createDataFrame(DECLARED[4:5], SCHEMA)).collect()
    assert [tuple(r)[4:] for r in nothing] == [(None, None, None)]
