"""Compressed CSV exports: headers, quoting and the load that follows."""

from __future__ import annotations

import csv
import gzip

import pytest

from standcast.plans import ingest
from standcast.schemas import DISPATCH

ROUTE = '{"points": [[37.5, 127.0],\n[37.6, 127.1]], "note": "a \\"b\\""}'


def write_export(folder: str, name: str, *rows: list[str]) -> None:
    with gzip.open(f"{folder}/{name}", "wt", encoding="utf-8", newline="") as out:
        csv.writer(out).writerows(rows)


def test_files_load_into_the_table(spark, scratch_dir):
    # A made-up dispatch, with its columns in reverse order.
    values = {"dispatch_id": "1", "created_at": "2026-06-30 08:15:02", "fare": "12400.0",
              "pickup_route_path": ROUTE}
    names = DISPATCH.names[::-1]
    write_export(scratch_dir, "dispatches_20260630_000.csv.gz", names, [values.get(n, "NA") for n in names])
    raw = ingest.landed_export(spark, scratch_dir, "dispatch_export")
    ingest.load_export(spark, raw, "dispatch_export", f"{scratch_dir}/warehouse")
    row, = ingest.read_table(spark, f"{scratch_dir}/warehouse", "dispatch").collect()
    assert (row.dispatch_id, row.fare, row.car_id, row.pickup_route_path) == (1, 12400, None, ROUTE)
