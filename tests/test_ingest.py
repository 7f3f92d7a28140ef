"""Record-level rules of the CSV and JSON parsers, on rows built here."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import ingest

HEADER = "customer_id,first_name,last_name,email,region,signup_date"


def lines_df(spark, path, lines):
    return spark.createDataFrame([(path, i + 1, text) for i, text in enumerate(lines)],
                                 "file_path string, line_no bigint, line string")


def test_customer_csv_rules(spark):
    # Made-up customers, some deliberately malformed.
    rows = [HEADER,
            '1,Ana,Ito,ana@example.com,East,2024/01/01',
            '2,Bo,"Lund, Jr.",bo@example.com,West,2023-12-01\r',
            ' 3 ,Cy,"O""Vos",,North,',
            ',Flo,Ng,flo@example.com,West,2024/01/10',
            'C4,Di,Roy,di@example.com,South,2024/02/05',
            '5,Ed,Kim,ed@example.com,East,2024/02/30',
            '6,Gus,Oh,gus@example.com,North,30/01/2024',
            '7,Too,Few,fields',
            '8,"broken,quote,x@y,East,2024/01/01',
            '']
    valid, rejects = ingest.parse_customer_csv(lines_df(spark, "in/a.csv", rows))
    got = {r.customer_id: r for r in valid.collect()}
    assert set(got) == {1, 2, 3, None}
    assert got[2].last_name == "Lund, Jr." and got[2].signup_date == dt.date(2023, 12, 1)
    assert got[3].last_name == 'O"Vos' and got[3].email is None and got[3].signup_date is None
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {6: "customer_id", 7: "signup_date", 8: "signup_date", 9: "field_count",
                       10: "field_count"}


def test_only_csv_files_are_read(spark):
    # Made-up landed files: an upper-case extension, a note file and a subfolder.
    rows = [(p, n, t) for p, n, t in [
        ("in/a.CSV", 2, "1,A,B,a@x,East,2024/01/01"),
        ("in/notes.txt", 2, "batch notes"),
        ("in/sub/b.csv", 2, "2,C,D,c@x,West,2024/01/01")]]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    valid, rejects = ingest.parse_customer_csv(df)
    assert [r.customer_id for r in valid.collect()] == [2]
    assert rejects.count() == 0


def test_click_record_rules(spark):
    # Made-up click records; most are deliberately broken.
    fine = ('{"EVENT_ID":"e2","Timestamp":"2024-01-10T08:00:00+01:00","USER_ID":"12",'
            '"extra":{"x":[1]},"duration_ms":7}')
    same_time = {f'{{"timestamp":"2024-01-10T{x}"}}' for x in (
        "07:00Z", "08:00+01", "12:30:00.000+0530", "07:00:00.0000009Z")}
    cases = {
        '{"event_id":"e1"': "json",
        '[1, 2]': "json",
        '{"a":1} trailing': "json",
        '{"a":1}{"b":2}': "json",
        '{"a":1},{"b":2}': "json",
        '{"a":1}] trailing': "json",
        '{"a":NaN}': "json",
        '{"a":"\\ud83d"}': "json",
        '{"a":"\\ude00"}': "json",
        '{"a":"\\ud83d\\ude00 \\\\ud83d"}': None,
        '{"a":[{"b":1,"b":2}], "c":{}}': None,
        '{"user_id":12345678901234567890}': "user_id",
        '{"duration_ms":7.0}': "duration_ms",
        '{"event_id":"a","Event_Id":"b"}': "duplicate_key",
        '{"event_id":"a","timestamp":"2024-02-30T00:00:00Z"}': "timestamp",
        '{"event_id":"a","timestamp":"2024-01-01T00:00:00"}': "timestamp",
        '{"event_id":"a","timestamp":12}': "timestamp",
        '{"event_id":"a","user_id":1.5}': "user_id",
        '{"event_id":"a","user_id":"12a"}': "user_id",
        '{"event_id":"a","user_id":true}': "user_id",
        '{"event_id":"a","duration_ms":"2.5"}': "duration_ms",
        '{"event_id":7}': "type",
        '{"event_id":"a","page_url":["x"]}': "type",
    }
    nulls = '{"event_id":null,"user_id":null,"timestamp":null}'
    lines = [fine, nulls, *same_time, *cases]
    found = {r.line: r for r in ingest.check_click_json(lines_df(spark, "in/a.json", lines)).collect()}
    assert {line: found[line].reason for line in cases} == cases
    assert found[fine][3:] == (None, "e2", dt.datetime(2024, 1, 10, 7), 12, None, None, 7)
    assert {found[line].timestamp for line in same_time} == {dt.datetime(2024, 1, 10, 7)}
    assert found[nulls][3:] == (None,) * 7


def test_blank_lines_are_skipped(spark):
    # Made-up lines: one record, two blank lines and one cut short.
    df = lines_df(spark, "in/x.json", ['{"event_id":"a"}', "   ", "", '{"event_id":"b"'])
    valid, rejects = ingest.parse_click_json(df)
    assert [r.event_id for r in valid.collect()] == ["a"]
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(4, "json")]
