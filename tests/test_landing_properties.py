"""Property test: the landing parser equals the Python CSV model on generated files."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from velotrack.schema import LINES_SCHEMA
from velotrack.sources.landing import landing_records

# Generated values are made up for the test: short texts drawn from characters
# that matter to CSV (comma, quote, CR, LF, space) plus letters.
value = st.text(alphabet=st.sampled_from(list('ab ,"\r\n')), max_size=6)
row = st.lists(value, min_size=3, max_size=3)


def encode(v: str) -> str:
    # A quote inside an unquoted field is plain text.
    if v == "" or v[0] != '"' and not any(ch in v for ch in ',\r\n'):
        return v
    return '"' + v.replace('"', '""') + '"'


@st.composite
def files(draw):
    out = []
    for i in range(draw(st.integers(1, 3))):
        rows = draw(st.lists(row, min_size=0, max_size=6))
        sep = draw(st.sampled_from(["\n", "\r\n"]))
        text = "A,B,C" + sep + "".join(",".join(encode(v) for v in r) + sep for r in rows)
        if draw(st.booleans()) and rows:
            text = text[: draw(st.integers(6, len(text)))]
        out.append((f"/gen/f{i}.csv", text))
    return out


def to_lines(path, text):
    parts = text.split("\n")
    rows = []
    for i, p in enumerate(parts):
        last = i == len(parts) - 1
        if last and p == "":
            break
        rows.append((path, i + 1, p, not last, "20220101", "20220102000000", dt.datetime(2022, 1, 2)))
    return rows


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(generated=files(), chunk=st.integers(1, 4))
def test_parser_matches_model(spark, generated, chunk):
    rows = [r for path, text in generated for r in to_lines(path, text)]
    if not rows:
        return
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    got = sorted(
        ((r.FILE_PATH, r.record_no, r.text if r.complete else None, r.complete)
         for r in landing_records(lines, chunk_lines=chunk).where("start_line > 1").collect()),
        key=repr)
    want = []
    for path, text in generated:
        recs = model.file_records(text)
        for i, (rec, ok) in enumerate(recs[1:], start=1):
            want.append((path, i, rec if ok else None, ok))
    assert got == sorted(want, key=repr)
