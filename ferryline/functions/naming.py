"""Routing rules that turn an extract's name into a target table and partition.

An extract is named ``<TABLE>[_<n>].csv``; the name alone says where its rows
go.  Two rules exist:

* ``suffix`` (default): when the text after the last underscore of the name
  (up to its first dot) is non-empty ASCII digits, that number is the
  partition and the table name drops the underscore and digits.
* ``six_digit``: only an underscore followed by exactly six digits at the end
  (a ``yyyyMM`` month) is a partition; any other name is a whole table named by
  the full text before the first dot.

No match means a NULL partition: the extract replaces the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUFFIX = "suffix"
SIX_DIGIT = "six_digit"

_SUFFIX_TAIL = r"_([0-9]+)$"
_SIX_TAIL = r"_([0-9]{6})$"


def base_name(extract_name: Column) -> Column:
    """The extract name up to its first dot."""
    return F.substring_index(extract_name, ".", 1)


def _route(extract_name: Column, tail: str) -> tuple[Column, Column]:
    base = base_name(extract_name)
    digits = F.regexp_extract(base, tail, 1)
    has = digits != ""
    partition = F.when(has, digits.try_cast("bigint"))
    table = F.when(has, F.regexp_replace(base, tail, "")).otherwise(base)
    return table, partition


def route(extract_name: Column, rule: str = SUFFIX) -> tuple[Column, Column]:
    """(table_name, load_partition) of an extract name under a routing rule."""
    if rule == SUFFIX:
        return _route(extract_name, _SUFFIX_TAIL)
    if rule == SIX_DIGIT:
        return _route(extract_name, _SIX_TAIL)
    raise ValueError(f"unknown routing rule {rule!r}")


def extract_name(path: Column, group_name: Column) -> Column:
    """First path segment under the landing root of the file's group.

    ``/landing/<group>/<name>[/part-...]`` gives ``<name>``.  Files dropped in the
    landing root (no group, or a path without the group folder) are named by the
    first segment after ``/landing/``; a directory extract is named by its
    directory, so its part files share one name.
    """
    group_root = F.concat(F.lit("/landing/"), group_name, F.lit("/"))
    under_group = group_name.isNotNull() & path.startswith(group_root)
    rest = F.when(under_group, F.substring(path, F.length(group_root) + 1, F.length(path))) \
        .otherwise(F.substring(path, F.lit(len("/landing/") + 1), F.length(path)))
    return F.substring_index(rest, "/", 1)


def exemplar_path(group_name: Column, table_name: Column) -> Column:
    """Where the schema exemplar of a table of a group lives."""
    return F.concat(F.lit("/schemas/"), group_name, F.lit("/"), table_name, F.lit(".csv"))
