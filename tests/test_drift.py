"""The drift report against layouts read independently from the Parquet footers."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from farelane.plans import reports
from farelane.schema import DECLARED_COLUMNS

ARROW_TO_SPARK = {
    pa.int32(): "int", pa.int64(): "bigint", pa.float64(): "double", pa.string(): "string",
    pa.large_string(): "string", pa.timestamp("us"): "timestamp_ntz", pa.timestamp("us", tz="UTC"): "timestamp",
}


def expected_rows(data_dir: str) -> list[tuple]:
    out = []
    for table in ("trip_records", "legacy_trip_records"):
        path = os.path.join(data_dir, f"{table}.parquet")
        schema = pq.read_schema(path)
        months = sorted(set(pq.read_table(path, columns=["source_month"]).column(0).to_pylist()))
        stored = {f.name.lower(): (f.name, ARROW_TO_SPARK[f.type]) for f in schema if f.name != "source_month"}
        declared = {n.lower() for n, _ in DECLARED_COLUMNS}
        for m in months:
            for name, dtype in DECLARED_COLUMNS:
                want = dtype.simpleString()
                if name.lower() not in stored:
                    out.append((m, name, None, None, want, "missing"))
                    continue
                sname, stype = stored[name.lower()]
                status = "cast" if stype != want else ("case" if sname != name else "same")
                out.append((m, name, sname, stype, want, status))
            for low, (sname, stype) in stored.items():
                if low not in declared:
                    out.append((m, sname, sname, stype, None, "extra"))
    return out


def _key(row):
    return tuple("" if v is None else v for v in row)


def test_drift_report_matches_footers(spark, sf_dir):
    got = sorted((tuple(r) for r in reports.schema_drift_report(spark, sf_dir).collect()), key=_key)
    assert got == sorted(expected_rows(sf_dir), key=_key)
