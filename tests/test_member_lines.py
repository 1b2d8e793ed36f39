"""Raw member lines: parsing, safe ids and rejects, on lines built here.

Handles, ids and brands below are made up for the test.
"""

from __future__ import annotations

from table_rows import rows

from tablesync.sources.member_files import (
    accepted_member_rows,
    member_ids,
    parse_member_lines,
    read_member_files,
    rejected_member_lines,
)

LINES = [
    ("f1", "anna01,60000001,brandx,3,2017-01-07 00:00:00,VIP,2017-01-07\r"),
    ("f1", "bert02,,brandx,null,2017-01-08 00:00:00,Former VIP,2017-01-08\r"),
    ("f1", "\r"),
    ("f1", ""),
    ("f2", "\"carl,03\",60000003,brandx,NULL,2017-01-09 00:00:00,VIP,2017-01-09"),
    ("f2", "dora04,60000004,brandx,1,2017-01-10 00:00:00,VIP,2017-01-10,extra\r"),
    ("f2", "emil05,60000005,brandx,2,2017-01-11 00:00:00\r"),
    ("f2", "fred06,-7,brandx,2,2017-02-30 00:00:00,VIP,2017-02-30\r\r"),
    ("f2", "gina07,99999999999999999999,brandx,2,2017-01-12 00:00:00,VIP,2017-01-12\r"),
    ("f2", "anna01,60000001,brandx,3,2017-01-07 00:00:00,VIP,2017-01-07\r"),
    ("f3", "hugo08, 60000008,brandx,2,2017-01-13 00:00:00,VIP,\r"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_name string, line string")


def test_safe_ids(spark):
    got = [r["id"] for r in member_ids(lines_df(spark)).collect()]
    assert got == [60000001, 0, 0, 0, 0, 60000004, 60000005, -7, 0, 60000001, 0]


def test_parse_keeps_text_untrimmed_and_pads_missing_fields(spark):
    parsed = parse_member_lines(lines_df(spark))
    got = rows(parsed, ["usrname", "id", "vipstartdate", "vipstatus", "datestamp"])
    assert len(got) == 9
    by_name = {r[0]: r for r in got}
    assert by_name['"carl'] == ('"carl', 0, "NULL", "2017-01-09 00:00:00", "VIP")
    assert by_name["emil05"] == ("emil05", 60000005, "2017-01-11 00:00:00", None, None)
    assert by_name["fred06"][4] == "2017-02-30\r"
    assert by_name["hugo08"][4] == ""


def test_rejects_in_check_order(spark):
    got = rows(rejected_member_lines(lines_df(spark)), ["file_name", "reason"])
    assert got == [("f1", "bad_id"), ("f1", "empty"), ("f1", "empty"), ("f2", "bad_time"), ("f2", "field_count"),
                   ("f2", "field_count"), ("f2", "field_count"), ("f3", "bad_id")]


def test_accepted_rows_skip_short_lines(spark):
    accepted = accepted_member_rows(lines_df(spark))
    assert sorted(r["usrname"] for r in accepted.collect()) == sorted(
        ["anna01", "anna01", "bert02", '"carl', "dora04", "fred06", "gina07", "hugo08"])


def test_read_member_files_keeps_carriage_returns(spark, tmp_path):
    path = tmp_path / "vip_2017-01.txt"
    path.write_bytes(b"anna01,60000001,brandx,3,2017-01-07 00:00:00,VIP,2017-01-07\r\n\r\nbert02,1,b,1,x,VIP,d\r\n")
    df = read_member_files(spark, str(path))
    got = [(r["file_name"], r["line"]) for r in df.collect()]
    assert got[0] == ("vip_2017-01.txt", "anna01,60000001,brandx,3,2017-01-07 00:00:00,VIP,2017-01-07\r")
    assert len(parse_member_lines(df).collect()) == 2
