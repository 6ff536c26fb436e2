"""The landed-CSV parser: hand-checked cases and an independent parser.

Every line below is made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest

from dimloom.functions.sales import SOURCE_COLUMNS
from dimloom.sources.csv_lines import file_retries, header_layouts, parse_landed_lines
from tests.conftest import assert_same_rows, data_folder

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"
LANDED = dt.datetime(2024, 3, 2, 4, 5, 6)


def lines_frame(spark, files: dict[str, list[str]], landed: dict[str, dt.datetime] | None = None):
    rows = []
    for name, lines in files.items():
        when = (landed or {}).get(name, LANDED)
        rows += [(name, when, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no int, line string")


def test_quoting_numbers_and_rejects(spark):
    files = {
        "a.csv": [
            HEADER + "\r",
            'B1,D1,Ax-M1,100,2,DT00001,1,1,2021,North,"Lee, Ray Cars",Ax\r',
            'B2,D2,Bo-M2, 90 ,4.7,DT00001,3,1,2021,South,"Say \\"Hi\\" \\\\ Co",Bo\r',
            "\r",
            "B3,D3,Cy-M3,-2.9,,DT00002,4,1,2021,,Hill,Cy\r",
            "B4,D4,Dz-M4,abc,1,DT00002,4,1,2021,East,Bay,Dz\r",
            "B5,D5,Ez-M5,10,1,DT2,4,1,2021,East,Bay,Ez\r",
            "B6,D6,Fz-M6,10,1,DT00002,4,1,2021,East,Bay\r",
            "B7,D7,Gz-M7,n/a,1,DT3,4,1,2021,East,Bay,Gz,extra\r",
            "",
        ],
        # Columns in another order, no Product_Name, no carriage returns.
        "b.csv": [
            "Date_ID,Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Day,Month,Year,DealerName,BranchName",
            "DT00003,B1,D1,Plain9,+50,0,5,1,2021,Bay Cars,East ",
        ],
    }
    parsed = parse_landed_lines(lines_frame(spark, files))
    got = {(r["file_name"], r["line_no"]): r for r in parsed.accepted.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("b.csv", 2)]
    assert got[("a.csv", 2)]["DealerName"] == "Lee, Ray Cars"
    assert got[("a.csv", 3)]["DealerName"] == 'Say "Hi" \\ Co'
    assert (got[("a.csv", 3)]["Revenue"], got[("a.csv", 3)]["Units_Sold"]) == (90, 4)
    assert (got[("a.csv", 5)]["Revenue"], got[("a.csv", 5)]["Units_Sold"]) == (-2, None)
    assert got[("a.csv", 5)]["BranchName"] is None
    b = got[("b.csv", 2)]
    assert (b["Branch_ID"], b["Date_ID"], b["Revenue"], b["Units_Sold"]) == ("B1", "DT00003", 50, 0)
    assert (b["BranchName"], b["DealerName"], b["loaded_at"]) == ("East ", "Bay Cars", LANDED)
    rejected = {(r["line_no"]): r["reason"] for r in parsed.rejected.collect()}
    assert rejected == {6: "bad_number", 7: "bad_date_id", 8: "field_count", 9: "field_count"}


@pytest.mark.parametrize("value", ["x" * 100_000, '\\"' * 100_000, "a\\\\," * 50_000, ","], ids=["plain", "quotes", "mixed", "comma"])
def test_long_quoted_fields_stay_whole(spark, value):
    line = f'B1,D1,Ax-M1,100,2,DT00001,1,1,2021,North,"{value}",Ax'
    [row] = parse_landed_lines(lines_frame(spark, {"a.csv": [HEADER, line]})).accepted.collect()
    assert row["DealerName"] == value.replace('\\"', '"').replace("\\\\", "\\")


def test_lines_without_their_header_are_quarantined(spark):
    lines = lines_frame(spark, {"a.csv": [HEADER, "B1,D1,Ax-M1,1,2,DT00001,1,1,2021,North,Lee,Ax"]})
    parsed = parse_landed_lines(lines.where("line_no > 1"))
    assert parsed.accepted.count() == 0
    assert [r["reason"] for r in parsed.rejected.collect()] == ["no_header"]


def test_header_layouts_and_retries(spark):
    files = {
        "x.csv": [HEADER, "B1,D1,Ax-M1,1,1,DT00001,1,1,2021,N,D,Ax", ""],
        "x_retry.csv": [HEADER, "B1,D1,Ax-M1,1,1,DT00001,1,1,2021,N,D,Ax", ""],
        "y.csv": [HEADER + "\r", "B1,D1,Ax-M1,1,1,DT00001,1,1,2021,N,D,Ax\r"],
        "z.csv": ["Dealer_ID,Branch_ID", "D1,B1", "D2,B2"],
    }
    landed = {"x_retry.csv": LANDED + dt.timedelta(hours=1)}
    lines = lines_frame(spark, files, landed)
    layouts = sorted(tuple(r) for r in header_layouts(lines).collect())
    assert layouts == [(HEADER, 3, 3, True), ("Dealer_ID,Branch_ID", 1, 2, False)]
    assert [tuple(r) for r in file_retries(lines).collect()] == [("x_retry.csv", "x.csv", 3)]


# An independent reading of the same rules, line by line in Python.
_NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
_INTS = {"Revenue", "Units_Sold", "Day", "Month", "Year"}


def _fields(text: str) -> list[str | None]:
    row = next(csv.reader([text], delimiter=",", quotechar='"', escapechar="\\", doublequote=False))
    return [None if f == "" else f for f in row]


def brute_force(rows):
    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    accepted, rejected = [], []
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        def strip(s):
            return s[:-1] if s.endswith("\r") else s

        header = _fields(strip(lines[0]["line"]))
        for r in lines[1:]:
            text = strip(r["line"])
            if text == "":
                continue
            f = _fields(text)
            values, reason = {}, None
            for c in SOURCE_COLUMNS:
                v = f[header.index(c)] if c in header and header.index(c) < len(f) else None
                if c in _INTS and v is not None:
                    t = v.strip(" ")
                    if _NUM.fullmatch(t):
                        v = int(t.split(".")[0])
                    else:
                        reason = reason or "bad_number"
                values[c] = v
            if len(f) != len(header):
                reason = "field_count"
            elif reason is None and values["Date_ID"] is not None and not re.fullmatch(r"DT[0-9]{5}", values["Date_ID"]):
                reason = "bad_date_id"
            if reason:
                rejected.append((name, r["line_no"], reason, r["line"]))
            else:
                accepted.append((name, r["line_no"], *[values[c] for c in SOURCE_COLUMNS], r["landed_at"]))
    return accepted, rejected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_independent_parser(spark, scale):
    lines = spark.read.parquet(f"{data_folder(scale)}/sales_csv_lines.parquet")
    expected_accepted, expected_rejected = brute_force(lines.collect())
    parsed = parse_landed_lines(lines)
    assert_same_rows([tuple(r) for r in parsed.rejected.collect()], expected_rejected)
    assert_same_rows([tuple(r) for r in parsed.accepted.collect()], expected_accepted)


def test_landed_files_become_numbered_lines(spark, tmp_path):
    from dimloom.sources.landed_files import landed_lines

    # Made-up landed files: CRLF line ends, an empty last line, a quoted comma.
    (tmp_path / "a.csv").write_bytes((HEADER + "\r\n" + 'B1,D1,Ax-M1,1,1,DT00001,1,1,2021,N,"L, R",Ax\r\n').encode())
    (tmp_path / "b.csv").write_bytes((HEADER + "\nB2,D2,Bo-M2,2,2,DT00002,2,1,2021,S,H,Bo\n\n").encode())
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in landed_lines(spark, str(tmp_path)).collect())
    assert got == [
        ("a.csv", 1, HEADER + "\r"),
        ("a.csv", 2, 'B1,D1,Ax-M1,1,1,DT00001,1,1,2021,N,"L, R",Ax\r'),
        ("b.csv", 1, HEADER),
        ("b.csv", 2, "B2,D2,Bo-M2,2,2,DT00002,2,1,2021,S,H,Bo"),
        ("b.csv", 3, ""),
    ]
    parsed = parse_landed_lines(landed_lines(spark, str(tmp_path)))
    assert sorted(r["DealerName"] for r in parsed.accepted.collect()) == ["H", "L, R"]


def test_sql_over_a_parquet_folder(spark):
    from dimloom.sources.tables import query_parquet, table_path

    folder = data_folder("odd")
    df = query_parquet(spark, table_path(folder, "water_table"), "last_load")
    assert df.columns == ["last_load"] and df.count() == 1


def _encode(value: str | None) -> str:
    """A field as a landed file writes it: quoted when it holds , " or \\."""
    if value is None:
        return ""
    if any(c in value for c in ',"\\'):
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return value


def test_round_trip_of_random_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\\é-')), min_size=1, max_size=12))
    number = st.one_of(st.none(), st.integers(min_value=-10**12, max_value=10**12))
    row = st.tuples(text, text, text, number, number, st.one_of(st.none(), st.integers(0, 99999).map(lambda n: f"DT{n:05d}")), text)

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=40))
    def check(rows):
        header = "DealerName,Branch_ID,Model_ID,Revenue,Units_Sold,Date_ID,BranchName"
        lines = [header] + [",".join(_encode(v if not isinstance(v, int) else str(v)) for v in r) for r in rows]
        parsed = parse_landed_lines(lines_frame(spark, {"r.csv": lines}))
        got = sorted(
            (r["line_no"], r["DealerName"], r["Branch_ID"], r["Model_ID"], r["Revenue"], r["Units_Sold"], r["Date_ID"], r["BranchName"])
            for r in parsed.accepted.collect()
        )
        expected = sorted((i + 2, *r) for i, r in enumerate(rows))
        assert parsed.rejected.count() == 0
        assert got == expected

    check()
