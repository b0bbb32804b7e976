"""Small landing areas that tests make up."""

from __future__ import annotations

import datetime as dt
import tempfile

from ferryline.plans import ingest as ing


def landed(spark, files: dict[str, list[str]], first_id: int = 1):
    """Listing and records from path -> lines; files land an hour apart in the given order."""
    listing, records = [], []
    for i, (path, lines) in enumerate(files.items()):
        group = None if path.startswith("/schemas") else "core"
        listing.append((first_id + i, group, path, 10, dt.datetime(2024, 5, 1) + dt.timedelta(hours=i)))
        records += [(first_id + i, n, line) for n, line in enumerate(lines)]
    return (spark.createDataFrame(listing, "file_id bigint, group_name string, path string, size_bytes bigint, landed_at timestamp"),
            spark.createDataFrame(records, "file_id bigint, record_no bigint, record string"))


def new_layout(name: str) -> ing.Layout:
    return ing.Layout(root=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", database=name)


def load(spark, files: dict[str, list[str]], name: str) -> tuple[ing.Layout, list[dict], list[dict]]:
    """Load the files into a new warehouse; its layout, slices and table shapes."""
    layout = new_layout(name)
    rows = [r.asDict() for r in ing.ingest(spark, *landed(spark, files), layout).slices.collect()]
    return layout, rows, ing.table_shapes(rows)
