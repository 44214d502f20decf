"""Parsing landed export files agrees with Python's csv module, file by file."""

import csv
import datetime as dt
import io
import os

from atmos.jobs import LANDING_FILES
from atmos.plans.quality import landing_file_audit
from atmos.schemas import EXPORT_HEADER, RAW_COLUMNS
from atmos.sources.files import read_table


def _eligible(path):
    name = path.rsplit("/", 1)[-1]
    return name.endswith(".csv") and not name.startswith((".", "_"))


def _brute_force(listing_rows):
    out = []
    for r in listing_rows:
        if not _eligible(r.path):
            continue
        records = list(csv.reader(io.StringIO(bytes(r.content).decode("utf-8"), newline="")))
        for rec in records[1:]:
            if not rec:
                continue
            rec = (rec + [""] * len(RAW_COLUMNS))[: len(RAW_COLUMNS)]
            out.append((r.path, *[v if v != "" else None for v in rec]))
    return out


def _listing(spark, files):
    t0 = dt.datetime(2026, 1, 5)
    rows = [(p, t0 + dt.timedelta(minutes=i), len(c), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def _export(lines, eol="\n"):
    return (eol.join([",".join(EXPORT_HEADER)] + lines) + eol).encode("utf-8")


# Export rows invented for the test: quoted commas, a quoted line break, doubled
# quotes, quotation marks inside plain fields, padded numbers, empty fields and a blank line.
ROWS = [
    '04,031,0100,"1 Main St, Suite ""B""",Calvera,Harrow,Port Calder,2015-01-28,ppb, 3.5 ,7.6,15,20,ppm,0.01,0.02,9,30,ppb,1,2,3,,ppm,0.1,0.2,4,5',
    '04,031,0101,"two\nlines",Calvera,Harrow,,2015-13-28,ppb,abc,7.6,7.0,20,ppm,NaN,0.02,9,30,ppb,1,2,3,4,ppm,0.1,0.2,4,5',
    "",
    '04,031,0102,12" intake pipe,Calvera,Harrow,Port Calder,2015-01-28,ppb,3.5,7.6,15,20,ppm,0.01,0.02,9,30,ppb,1,2,3,4,ppm,0.1,0.2,4,5',
    '04,031,0103,Elm 7" pipe,Calvera,Harrow,Port Calder,2015-01-28,ppb,3.5,7.6,15,20,ppm,0.01,0.02,9,30,ppb,1,2,3,4,ppm,0.1,0.2,4,5',
    "05,001,0007,Elm,Ostria,Anul,Not in a city,2003-4-7,,,,,,,,,,,,,,,,,,,,",
]


def test_audit_counts_lines_and_copies(spark):
    files = [
        ("file:/l/x.csv", _export(ROWS)),
        ("file:/l/y.csv", _export(ROWS)),
        ("file:/l/.x.csv", _export(ROWS)),
        ("file:/l/readme.txt", b"hello\n"),
    ]
    got = {r.path: r for r in landing_file_audit(_listing(spark, files)).collect()}
    assert got["file:/l/x.csv"].data_lines == 5 and got["file:/l/x.csv"].same_content_paths == 3
    assert got["file:/l/.x.csv"].eligible is False and got["file:/l/.x.csv"].data_lines is None
    assert got["file:/l/readme.txt"].same_content_paths == 1


def test_audit_matches_csv_module_on_tables(spark, medium_tables):
    listing = read_table(spark, medium_tables, LANDING_FILES)
    got = {r.path: (r.eligible, r.data_lines, r.same_content_paths) for r in landing_file_audit(listing).collect()}
    rows = listing.collect()
    for r in rows:
        copies = sum(bytes(o.content) == bytes(r.content) for o in rows)
        if _eligible(r.path):
            records = list(csv.reader(io.StringIO(bytes(r.content).decode("utf-8"), newline="")))
            expected = (True, sum(1 for rec in records[1:] if rec), copies)
        else:
            expected = (False, None, copies)
        assert got[r.path] == expected


def _materialise(listing_rows, folder):
    for r in listing_rows:
        target = os.path.join(folder, r.path.split(":", 1)[-1].lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r.content))
