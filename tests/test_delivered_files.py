"""The master file by header name, and delivered CSV files picked up by the streaming refresh."""

from __future__ import annotations

import os
from pathlib import Path
from velotrack.operators.occurrence import drop_undated
from velotrack.sources.files import read_master_csv


def test_master_columns_are_found_by_name(spark, workdir):
    rows = "".join(f'n{i},"two\nlines, {i}",{i}\n' for i in range(2_000))
    Path(workdir, "master.csv").write_text(f"NEIGHBOURHOOD,BIKE_MODEL,ROW_ID\n{rows}NA,last,2000")
    found = read_master_csv(spark, workdir).select("ROW_ID", "BIKE_MODEL", "NEIGHBOURHOOD", "STATUS").collect()
    expected = [(i, f"two\nlines, {i}", f"n{i}", None) for i in range(2_000)] + [(2_000, "last", None, None)]
    assert sorted(map(tuple, found)) == expected
