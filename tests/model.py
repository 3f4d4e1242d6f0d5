"""A plain-Python model of the cleaning and parsing rules, used to check the Spark jobs.

It works row by row with ``re``, ``csv`` and ``datetime`` and shares no code
with the library, so agreement between the two is evidence for both.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}

MASTER_COLUMNS = [
    "ROW_ID", "EVENT_UNIQUE_ID", "PRIMARY_OFFENCE", "OCC_DATE", "OCC_YEAR", "OCC_MONTH", "OCC_DOW",
    "OCC_HOUR", "REPORT_DATE", "DIVISION", "LOCATION_TYPE", "PREMISES_TYPE", "BIKE_MAKE",
    "BIKE_MODEL", "BIKE_TYPE", "BIKE_SPEED", "BIKE_COLOUR", "BIKE_COST", "STATUS", "HOOD_ID",
    "NEIGHBOURHOOD", "LONG_WGS84", "LAT_WGS84",
]
INT_COLUMNS = {"OCC_YEAR", "OCC_MONTH", "OCC_DOW", "OCC_HOUR", "HOOD_ID"}
FLOAT_COLUMNS = {"LONG_WGS84", "LAT_WGS84"}


def missing(v):
    return None if v is None or (isinstance(v, str) and v in MISSING) else v


def _ts(y, mo, d, h=0, mi=0, s=0):
    try:
        y, mo, d, h, mi, s = (int(x) for x in (y, mo, d, h, mi, s))
        if y < 1:
            return None
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def parse_timestamp(v):
    if v is None:
        return None
    s = v.strip()
    m = re.fullmatch(r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?", s)
    if m:
        return _ts(m[1], m[3], m[4], m[5] or 0, m[6] or 0, m[7] or 0)
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?", s)
    if m:
        return _ts(m[3], m[1], m[2], m[4] or 0, m[5] or 0, m[6] or 0)
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(?:Z|[+-]\d{2}:?\d{2})", s)
    if m:
        return _ts(*m.groups())
    return None


def normalize_date(v):
    if v is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T].*)?", v.strip(), flags=re.S)
    if not m:
        return None
    t = _ts(m[1], m[2], m[3])
    return t.date() if t else None


def parse_number(v):
    s = v.strip()
    if not re.fullmatch(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?", s):
        return None
    return float(s)


def default_cost(v):
    return 0.0 if v is None else parse_number(v)


def validate_speed(v):
    if v is None or not re.fullmatch(r"[0-9]+(?:\.[0-9]+)?", v):
        return None
    return float(v)


def recode(v):
    return {"Apartment": "Residential", "House": "Residential", "Transit": "Other",
            "Educational": "Commercial"}.get(v, v) if v is not None else None


def normalize_text(v):
    return None if v is None else v.strip(" ").upper()


def report_delay(occ, rep):
    if occ is None or rep is None:
        return None
    return float((rep - occ).days * 24)


def lower_median(values):
    vals = sorted(values)
    if not vals:
        return None
    n = len(vals)
    return vals[math.ceil(n / 2) - 1]


def clean_rows(rows, median=None):
    """Clean dict rows as the fact table does; the median is taken over the rows unless given."""
    has_speed = any("BIKE_SPEED" in r for r in rows) if rows else True
    if median is None and has_speed:
        median = lower_median([s for s in (validate_speed(r.get("BIKE_SPEED")) for r in rows)
                               if s is not None])
    out = []
    for r in rows:
        c = dict(r)
        occ, rep = normalize_date(r["OCC_DATE"]), normalize_date(r["REPORT_DATE"])
        c["OCC_DATE"], c["REPORT_DATE"] = occ, rep
        p = recode(r["PREMISES_TYPE"])
        c["PREMISES_TYPE"] = "Other" if p is None else p
        c["BIKE_COST"] = default_cost(r["BIKE_COST"])
        c["BIKE_TYPE"] = r["BIKE_TYPE"] if r["BIKE_TYPE"] is not None else "UNKNOWN"
        c["LOCATION_TYPE"] = r["LOCATION_TYPE"] if r["LOCATION_TYPE"] is not None else "UNKNOWN"
        c["BIKE_MAKE"], c["BIKE_MODEL"] = normalize_text(r["BIKE_MAKE"]), normalize_text(r["BIKE_MODEL"])
        if "BIKE_SPEED" in r:
            s = validate_speed(r["BIKE_SPEED"])
            c["BIKE_SPEED"] = s if s is not None else median
        c["REPORT_DELAY"] = report_delay(occ, rep)
        out.append(c)
    return out


def summarize(rows, keys, with_sum):
    groups = {}
    for r in rows:
        k = tuple(r[x] for x in keys)
        g = groups.setdefault(k, [0, 0.0, 0])
        g[0] += 1
        cost = r["BIKE_COST"]
        if cost is not None and cost != 0:
            g[1] += cost
            g[2] += 1
    out = {}
    for k, (n, s, m) in groups.items():
        avg = s / m if m else None
        out[k] = (n, s, avg) if with_sum else (n, avg)
    return out


# --- Landing files -------------------------------------------------------------

def file_text(lines):
    """Text of one file from ``(line_no, line, terminated)`` tuples."""
    return "".join(line + ("\n" if term else "") for _, line, term in sorted(lines))


def file_records(text):
    """``(records, complete_flags)`` of one file's text: header first, CR before LF dropped.

    Only a quote at the start of a field opens a quoted field.
    """
    records = []
    i, n = 0, len(text)
    while i < n:
        place, j = "start", i
        while j < n:
            ch = text[j]
            if place == "quoted":
                if ch == '"' and text[j + 1:j + 2] == '"':
                    j += 1
                elif ch == '"':
                    place = "plain"
            elif ch == "\n":
                break
            elif ch == ",":
                place = "start"
            else:
                place = "quoted" if ch == '"' and place == "start" else "plain"
            j += 1
        complete = j < n
        rec = text[i:j]
        if complete and rec.endswith("\r"):
            rec = rec[:-1]
        records.append((rec, complete))
        i = j + 1
    return records


def split_fields(rec):
    row = next(csv.reader(io.StringIO(rec, newline=""), quotechar='"', doublequote=True), [])
    if rec == "":
        row = [""]
    return [None if f == "" else f for f in row]


def typed(name, v):
    if v is None:
        return None
    try:
        if name == "ROW_ID" or name in INT_COLUMNS:
            return int(v)
        if name in FLOAT_COLUMNS:
            return float(v)
    except ValueError:
        return None
    return v


def landed_records(lines_by_file):
    """Complete data records of every file as dicts (FILE_PATH plus the master columns)."""
    out = []
    for path, lines in lines_by_file.items():
        recs = file_records(file_text(lines))
        if not recs:
            continue
        header = split_fields(recs[0][0])
        for rec, complete in recs[1:]:
            if not complete:
                continue
            fields = split_fields(rec)
            row = {"FILE_PATH": path}
            for name in MASTER_COLUMNS:
                pos = header.index(name) if name in header else -1
                row[name] = typed(name, fields[pos] if 0 <= pos < len(fields) else None)
            out.append(row)
    return out


def lines_by_file(pdf):
    files = {}
    for row in pdf.itertuples(index=False):
        files.setdefault(row.FILE_PATH, []).append((row.LINE_NO, row.LINE, bool(row.TERMINATED)))
    return files
