"""Inferred column types, date orders and makes against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from test_landing import lines_of
from velotrack import jobs
from velotrack.operators import inference
from velotrack.operators.inference import (
    canonical_makes,
    infer_schema,
    read_slashed_dates,
    unclear_sources,
    with_inferred_columns,
)
from velotrack.schema import LINES_SCHEMA
from velotrack.sources.landing import landing_records


def test_types_of_all_header_names(spark):
    # Made-up files: columns in different orders, unknown ones, and a last record that was cut off.
    first = ("a,n,x,when,day,ok,big,Text,none\n"
             '1,1,1.,2021-01-02,2021-01-02,TRUE,3000000000, 3,\n-2,+7,.5,2021-01-02 03:04:05,2020-02-29,false,1,"q,1",\n')
    second = "n,text,a,bad\n3000000000,b,,2021-02-30\n5,,4,2021-01-01\n9,cut"
    third = "a\n"
    lines = spark.createDataFrame(lines_of("/1", first) + lines_of("/2", second) + lines_of("/3", third), LINES_SCHEMA)
    found = {r.column_name: tuple(r)[1:] for r in infer_schema(lines).collect()}
    assert found == {
        "a": ("INT", 3, 1), "n": ("BIGINT", 2, 0), "x": ("DOUBLE", 1, 0), "when": ("TIMESTAMP", 1, 0),
        "day": ("DATE", 1, 0), "ok": ("BOOLEAN", 1, 0), "big": ("BIGINT", 1, 0), "Text": ("STRING", 1, 0),
        "none": ("STRING", 1, 2), "text": ("STRING", 1, 1), "bad": ("STRING", 1, 0)}
    table = with_inferred_columns(lines, [(name, kind) for name, (kind, _, _) in sorted(found.items())])
    assert table.columns == ["Text", "a", "bad", "big", "day", "n", "none", "ok", "text_2", "when", "x"]
    rows = sorted(table.select("a", "n", "x", "when", "text_2", "bad").collect(), key=lambda r: r.n)
    assert [tuple(r) for r in rows] == [
        (1, 1, 1.0, dt.datetime(2021, 1, 2), None, None), (4, 5, None, None, None, "2021-01-01"),
        (-2, 7, 0.5, dt.datetime(2021, 1, 2, 3, 4, 5), None, None), (None, 3000000000, None, None, "b", "2021-02-30")]


def test_landed_files_are_searched_for_records_once(spark, tmp_path, monkeypatch):
    searches = []

    def counted(lines, **options):
        searches.append(lines)
        return landing_records(lines, **options)

    monkeypatch.setattr(inference, "landing_records", counted)
    lines = spark.createDataFrame(lines_of("/1", "a,b\n1,x\n") + lines_of("/2", 'b\n"y\nz"\n'), LINES_SCHEMA)
    lines.write.parquet(f"{tmp_path}/landed_lines.parquet")
    found = {r.column_name: (r.type, r.files, r.n_null) for r in jobs.landing_schema(spark, str(tmp_path)).collect()}
    assert found == {"a": ("INT", 1, 0), "b": ("STRING", 2, 0)}
    assert len(searches) == 1


def test_sources_vote_for_the_order_of_day_and_month(spark):
    texts = [(1, 1, "25/03/2021"), (2, 1, "03/04/2021"), (3, 1, "04/13/2021"), (4, 1, "26/03/2021"), (5, 1, None),
             (6, 2, "03/25/2021"), (7, 2, "03/04/2021"), (8, 2, "31/02/2021"), (9, 3, "03/04/2021"), (10, 3, "05/05/2021"),
             (11, None, "13/01/2021"), (12, None, "02/01/2021"), (13, 4, "13/01/2021"), (14, 4, "01/13/2021")]
    found = read_slashed_dates(spark.createDataFrame(texts, "ROW_ID long, source int, text string"))
    day = dt.date
    assert {r.ROW_ID: (r.source_order, r.OCC_DATE) for r in found.collect()} == {
        1: ("day_first", day(2021, 3, 25)), 2: ("day_first", day(2021, 4, 3)), 3: ("day_first", day(2021, 4, 13)),
        4: ("day_first", day(2021, 3, 26)), 5: ("day_first", None), 6: ("month_first", day(2021, 3, 25)),
        7: ("month_first", day(2021, 3, 4)), 8: ("month_first", None), 9: ("unclear", None),
        10: ("unclear", day(2021, 5, 5)), 11: ("day_first", day(2021, 1, 13)), 12: ("day_first", day(2021, 1, 2)),
        13: ("unclear", day(2021, 1, 13)), 14: ("unclear", day(2021, 1, 13))}
    assert sorted(tuple(r) for r in unclear_sources(found).collect()) == [(3, 1), (4, 0)]


def close(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_makes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    makes = {"".join(rng.choice("ABé ") for _ in range(rng.randrange(1, 6))): 10 ** rng.randrange(5) for _ in range(150)}
    makes |= {"😀": 1, "😀A": 10, "Z": 3}
    following = {}
    for make, cases in makes.items():
        better = [(-n, other) for other, n in makes.items() if n >= 10 * cases and close(make, other)]
        following[make] = min(better)[1] if better else make

    def canonical(make):
        return make if following[make] == make else canonical(following[make])

    found = canonical_makes(spark.createDataFrame(list(makes.items()), "make string, cases long")).collect()
    assert Counter(map(tuple, found)) == Counter((m, n, canonical(m)) for m, n in makes.items())
    assert sum(r.make != r.canonical_make for r in found) > 50
