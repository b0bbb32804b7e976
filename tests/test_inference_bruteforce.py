"""Type inference over extract records, checked against a plain-Python computation."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import duckdb
import pytest

from ferryline import jobs

INT = re.compile(r"^-?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS = re.compile(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _cells(record: str) -> list:
    row = next(csv.reader(io.StringIO(record.removesuffix("\r")), strict=False), [""])
    return [c if c != "" else None for c in row]


def _accepts(t: str, v: str) -> bool:
    if t in ("INT", "BIGINT"):
        if not INT.match(v):
            return False
        n = int(v)
        bits = 31 if t == "INT" else 63
        return -(2 ** bits) <= n < 2 ** bits
    if t == "DOUBLE":
        return bool(DEC.match(v))
    if t == "TIMESTAMP":
        if not TS.match(v):
            return False
        try:
            dt.datetime.strptime(v, "%Y/%m/%d %H:%M:%S")
            return True
        except ValueError:
            return False
    return True


def test_inferred_types_match_plain_python(spark, data_root):
    sf = f"{data_root}/sf0.01"
    manifest = {r["file_id"]: r for r in jobs.landing_manifest(spark, sf).collect() if not r["has_exemplar"]}
    con = duckdb.connect()
    recs = con.execute(
        f"SELECT file_id, record_no, record FROM read_parquet('{sf}/extract_records.parquet') "
        f"WHERE file_id IN ({','.join(str(f) for f in manifest) or 'NULL'}) ORDER BY file_id, record_no").fetchall()
    by_file: dict = {}
    for fid, _, rec in recs:
        by_file.setdefault(fid, []).append(rec)
    groups: dict = {}
    for fid, m in manifest.items():
        groups.setdefault((m["group_name"], m["table_name"]), []).append((m["path"], by_file[fid]))
    expected = {}
    for key, files in groups.items():
        files.sort()
        names = [c or "" for c in _cells(files[0][1][0])]
        for pos, name in enumerate(names, start=1):
            values = [v for _, rs in files for r in rs[1:]
                      for v in [(_cells(r) + [None] * len(names))[pos - 1]] if v is not None]
            kind = "STRING"
            if values:
                for t in ("INT", "BIGINT", "DOUBLE", "TIMESTAMP"):
                    if all(_accepts(t, v) for v in values):
                        kind = t
                        break
            expected[key + (pos,)] = (name, kind, len(values))
    got = {(r["group_name"], r["table_name"], r["position"]): (r["column_name"], r["inferred_type"], r["non_null"])
           for r in jobs.read_inferred_extract(spark, sf).collect()}
    assert got == expected


def _exemplar_type(v):
    if v is None:
        return "STRING"
    if INT.match(v):
        return "BIGINT"
    if DEC.match(v):
        return "DOUBLE"
    if _accepts("TIMESTAMP", v):
        return "TIMESTAMP"
    return "STRING"


def test_malformed_counts_match_plain_python(spark, data_root):
    sf = f"{data_root}/sf0.01"
    manifest = {r["file_id"]: r for r in jobs.landing_manifest(spark, sf).collect() if r["has_exemplar"]}
    con = duckdb.connect()
    recs = con.execute(f"SELECT file_id, record_no, record FROM read_parquet('{sf}/extract_records.parquet') "
                       "ORDER BY file_id, record_no").fetchall()
    by_file: dict = {}
    for fid, _, rec in recs:
        by_file.setdefault(fid, []).append(rec)
    # Current exemplar per path: the latest file id listed under it that has records.
    landed = con.execute(f"SELECT path, file_id FROM read_parquet('{sf}/landed_files.parquet') "
                         "WHERE starts_with(path, '/schemas/') ORDER BY landed_at, file_id").fetchall()
    exemplar = {}
    for path, fid in landed:
        if fid in by_file:
            exemplar[path] = by_file[fid]
    expected = {}
    for fid, m in manifest.items():
        ex = exemplar[f"/schemas/{m['group_name']}/{m['table_name']}.csv"]
        names = [c or "" for c in _cells(ex[0])]
        dummies = _cells(ex[-1]) if len(ex) > 1 else []
        types = [_exemplar_type(dummies[i] if i < len(dummies) else None) for i in range(len(names))]
        header = [c or "" for c in _cells(by_file[fid][0])]
        if [h.lower() for h in header] != [n.lower() for n in names]:
            continue
        short = long = bad = mal = 0
        for r in by_file[fid][1:]:
            cells = _cells(r)
            s, lg = len(cells) < len(header), len(cells) > len(header)
            b = any(v is not None and not _accepts(t, v) for v, t in zip(cells, types))
            short += s
            long += lg
            bad += b
            mal += s or lg or b
        expected[fid] = (len(by_file[fid]) - 1, short, long, bad, mal)
    got = {r["file_id"]: (r["data_records"], r["short_records"], r["long_records"], r["bad_cell_records"],
                          r["malformed_records"])
           for r in jobs.malformed_record_counts(spark, sf).collect() if r["file_id"] in manifest}
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_batch_load_matches_sequential_replay(spark, data_root, name):
    sf = f"{data_root}/{name}"
    con = duckdb.connect()
    manifest = jobs.landing_manifest(spark, sf).collect()
    landed = {r[0]: r[1] for r in con.execute(
        f"SELECT DISTINCT file_id, landed_at FROM read_parquet('{sf}/landed_files.parquet')").fetchall()}
    counts = dict(con.execute(f"SELECT file_id, count(*) FROM read_parquet('{sf}/extract_records.parquet') "
                              "GROUP BY file_id").fetchall())
    rejected = {r["file_id"] for r in jobs.header_mismatch_files(spark, sf).collect()}
    records: dict = {}
    for fid, _, rec in con.execute(f"SELECT file_id, record_no, record FROM read_parquet('{sf}/extract_records.parquet') "
                                   "ORDER BY file_id, record_no").fetchall():
        records.setdefault(fid, []).append(rec)
    exemplar_recs: dict = {}
    for path, fid in con.execute(f"SELECT path, file_id FROM read_parquet('{sf}/landed_files.parquet') "
                                 "WHERE starts_with(path, '/schemas/') ORDER BY landed_at, file_id").fetchall():
        if fid in records:
            exemplar_recs[path] = records[fid]

    def malformed(e) -> int:
        path = f"/schemas/{e['group']}/{e['table']}.csv"
        types = None
        if e["exemplar"] and path in exemplar_recs:
            ex = exemplar_recs[path]
            dummies = _cells(ex[-1]) if len(ex) > 1 else []
            types = [_exemplar_type(dummies[i] if i < len(dummies) else None) for i in range(len(_cells(ex[0])))]
        n = 0
        for f in e["files"]:
            width = len(_cells(records[f][0]))
            for r in records[f][1:]:
                cells = _cells(r)
                bad = types is not None and any(v is not None and not _accepts(t, v) for v, t in zip(cells, types))
                n += len(cells) != width or bad
        return n

    exemplar_files = {r["file_id"] for r in manifest if r["has_exemplar"]}
    extracts: dict = {}
    for r in manifest:
        e = extracts.setdefault((r["group_name"], r["extract_name"]),
                                {"table": r["table_name"], "part": r["load_partition"], "files": [],
                                 "last": None, "group": r["group_name"], "name": r["extract_name"],
                                 "exemplar": r["has_exemplar"]})
        e["files"].append(r["file_id"])
        e["last"] = max(e["last"] or landed[r["file_id"]], landed[r["file_id"]])
    state: dict = {}
    for e in sorted(extracts.values(), key=lambda e: (e["last"], e["name"], e["group"] or "")):
        # A header mismatch against the exemplar keeps the whole extract from being applied.
        if any(f in rejected and f in exemplar_files for f in e["files"]):
            continue
        rows = sum(counts[f] - 1 for f in e["files"])
        table = state.setdefault(e["table"], {})
        if e["part"] is None:
            table.clear()
        table[e["part"]] = (e["group"], rows, malformed(e))
    expected = {(t, p, g, n, m) for t, parts in state.items() for p, (g, n, m) in parts.items()}
    got = {(r["table_name"], r["load_partition"], r["group_name"], r["rows"], r["malformed_rows"])
           for r in jobs.ingest_landing_batch(spark, sf).collect()}
    assert got == expected
