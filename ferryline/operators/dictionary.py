"""Source column dictionary: type classification, declared types and schema exemplars.

The dictionary lists (owner, table, column, position, type, precision, scale)
of the source warehouse.  A column is an integer when it is a ``NUMBER`` with
scale 0 or its name matches ``LIKE '%_KEY'`` (the underscore is a wildcard, so
``MONKEY`` matches and ``KEY`` does not).  An exemplar is a two-line CSV whose
dummy values fix each column's type when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dummy values that fix a column's type in an exemplar row.
DUMMY_DATE = "1900/01/01 00:00:00"
DUMMY_TEXT = "-"
DUMMY_INTEGER = "0"
DUMMY_DECIMAL = "0.1"

SUPPORTED_TYPES = ("NUMBER", "VARCHAR2", "CHAR", "DATE")


def _key_like():
    return F.col("column_name").like("%_KEY")


def classify_columns(dictionary: DataFrame) -> DataFrame:
    """Every dictionary row with is_integer (YES/NO), its published type and a supported flag."""
    dt = F.col("data_type")
    is_int = (dt == "NUMBER") & ((F.col("data_scale") == 0) | _key_like())
    is_int = F.coalesce(is_int, F.lit(False))
    spark_type = (
        F.when((dt == "NUMBER") & is_int, F.lit("BIGINT"))
        .when(dt == "NUMBER", F.lit("DOUBLE"))
        .when(dt == "DATE", F.lit("TIMESTAMP"))
        .otherwise(F.lit("STRING"))
    )
    return dictionary.select(
        "owner", "table_name", "column_name", "column_id", "data_type",
        "data_precision", "data_scale",
        F.when(is_int, F.lit("YES")).otherwise(F.lit("NO")).alias("is_integer"),
        spark_type.alias("spark_type"),
        dt.isin(*SUPPORTED_TYPES).alias("supported"),
    )


def declared_types(dictionary: DataFrame, owner: str = "DW") -> DataFrame:
    """Load types the dictionary declares for one owner's tables.

    Unconstrained numbers (NULL scale) load as BIGINT here, as do ``%_KEY``
    names; other numbers are DOUBLE, dates TIMESTAMP, everything else STRING.
    Returns table_name, column_id, column_name, column_type.
    """
    dt = F.col("data_type")
    integer = (dt == "NUMBER") & (
        F.col("data_scale").isNull() | (F.col("data_scale") == 0) | _key_like()
    )
    column_type = (
        F.when(integer, F.lit("BIGINT"))
        .when(dt == "NUMBER", F.lit("DOUBLE"))
        .when(dt == "DATE", F.lit("TIMESTAMP"))
        .otherwise(F.lit("STRING"))
    )
    return dictionary.filter(F.col("owner") == owner).dropDuplicates(
        ["owner", "table_name", "column_name"]
    ).select("table_name", "column_id", "column_name", column_type.alias("column_type"))


def declared_layouts(dictionary: DataFrame, owner: str = "DW") -> DataFrame:
    """One row per dictionary table: ordered column names and types as arrays."""
    cols = declared_types(dictionary, owner)
    ordered = F.array_sort(F.collect_list(F.struct("column_id", "column_name", "column_type")))
    return cols.groupBy("table_name").agg(ordered.alias("cols")).select(
        "table_name",
        F.col("cols.column_name").alias("names"),
        F.col("cols.column_type").alias("types"),
    )


def exemplars(dictionary: DataFrame) -> DataFrame:
    """One exemplar per (owner, table): header line, dummy row and column counts."""
    dt = F.col("data_type")
    dummy = (
        F.when(dt == "DATE", F.lit(DUMMY_DATE))
        .when(dt.isin("VARCHAR2", "CHAR"), F.lit(DUMMY_TEXT))
        .when((dt == "NUMBER") & F.coalesce((F.col("data_scale") == 0) | _key_like(), F.lit(False)),
              F.lit(DUMMY_INTEGER))
        .when(dt == "NUMBER", F.lit(DUMMY_DECIMAL))
        .otherwise(F.lit(DUMMY_TEXT))
    )
    rows = dictionary.dropDuplicates(["owner", "table_name", "column_name"]).select(
        "owner", "table_name", "column_id", "column_name", dummy.alias("dummy"),
        (~dt.isin(*SUPPORTED_TYPES)).cast("int").alias("unsupported"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("column_id", "column_name", "dummy")))
    return rows.groupBy("owner", "table_name").agg(
        ordered.alias("cols"),
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.sum("unsupported").cast("int").alias("unsupported"),
    ).select(
        "owner", "table_name",
        F.array_join("cols.column_name", ",").alias("header"),
        F.array_join("cols.dummy", ",").alias("dummy_row"),
        "n_columns", "unsupported",
    )


def write_exemplars(exemplar_rows: DataFrame, root: str) -> DataFrame:
    """Write each exemplar as ``<root>/<owner>/<table>.csv`` (header, then dummy row).

    Spark writes a folder of part files per path, the same shape as a directory
    extract, so the landing reader accepts it.  One small write per table: the
    dictionary is a fixed-size source table.  Returns the rows written.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = exemplar_rows.sparkSession
    rows = exemplar_rows.select("owner", "table_name", "header", "dummy_row").collect()

    def write(r):
        spark.createDataFrame([(r.header + "\n" + r.dummy_row,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{root}/{r.owner}/{r.table_name}.csv")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, rows))
    return exemplar_rows


# Reference SQL (DuckDB dialect) over the dictionary, used by the tests.

CLASSIFY_COLUMNS_SQL = """
SELECT owner, table_name, column_name, column_id, data_type, data_precision, data_scale,
       CASE WHEN data_type = 'NUMBER' AND coalesce(data_scale = 0 OR column_name LIKE '%_KEY', false)
            THEN 'YES' ELSE 'NO' END AS is_integer,
       CASE WHEN data_type = 'NUMBER' AND coalesce(data_scale = 0 OR column_name LIKE '%_KEY', false) THEN 'BIGINT'
            WHEN data_type = 'NUMBER' THEN 'DOUBLE'
            WHEN data_type = 'DATE' THEN 'TIMESTAMP'
            ELSE 'STRING' END AS spark_type,
       data_type IN ('NUMBER', 'VARCHAR2', 'CHAR', 'DATE') AS supported
FROM column_dictionary
"""

EXEMPLARS_SQL = """
WITH cols AS (
  SELECT DISTINCT owner, table_name, column_name, column_id,
         CASE WHEN data_type = 'DATE' THEN '1900/01/01 00:00:00'
              WHEN data_type IN ('VARCHAR2', 'CHAR') THEN '-'
              WHEN data_type = 'NUMBER' AND coalesce(data_scale = 0 OR column_name LIKE '%_KEY', false) THEN '0'
              WHEN data_type = 'NUMBER' THEN '0.1'
              ELSE '-' END AS dummy,
         CASE WHEN data_type IN ('NUMBER', 'VARCHAR2', 'CHAR', 'DATE') THEN 0 ELSE 1 END AS unsupported
  FROM column_dictionary)
SELECT owner, table_name,
       string_agg(column_name, ',' ORDER BY column_id) AS header,
       string_agg(dummy, ',' ORDER BY column_id) AS dummy_row,
       CAST(count(*) AS INTEGER) AS n_columns, CAST(sum(unsupported) AS INTEGER) AS unsupported
FROM cols GROUP BY owner, table_name
"""
