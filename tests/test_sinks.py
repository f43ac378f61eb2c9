"""Writers and the segment-trend script: what is written reads back exactly, in order."""

import csv
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyflow.plans import complaints, segments
from tallyflow.sources.sinks import read_quarantined, write_quarantined, write_single_csv, write_table


def _one_csv(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    files = [f for f in files if os.path.getsize(f) > 0]
    assert len(files) == 1, files
    with open(files[0], newline="") as fh:
        return list(csv.reader(fh))


def test_single_csv_is_ordered(spark, tmp_path):
    df = spark.range(5000).selectExpr("id", "(id * 7919) % 5000 AS k").repartition(9)
    out = str(tmp_path / "lines")
    write_single_csv(df, out, order_by=["k"])
    keys = [int(r[1]) for r in _one_csv(out)]
    assert keys == sorted(keys) and len(keys) == 5000


def test_quarantine_split_covers_input(spark, tmp_path):
    rows = [(1, "a", "x", None), (2, "b", "y", "bad_date"), (3, None, "z", None), (4, "d", None, "null_field")]
    tagged = spark.createDataFrame(rows, "id bigint, v string, text string, reason string")
    columns, path = (["id", "v"], ["id", "text"]), str(tmp_path / "out")
    assert write_quarantined(tagged, path, *columns) == {"kept": 2, "rejected": 2}
    kept, rejected = read_quarantined(spark, path, *columns)
    assert kept.columns == ["id", "v"] and sorted(map(tuple, kept.collect())) == [(1, "a"), (3, None)]
    assert sorted(map(tuple, rejected.collect())) == [(2, "y", "bad_date"), (4, None, "null_field")]
    assert write_quarantined(tagged.where("id < 0"), str(tmp_path / "none"), *columns) == {"kept": 0, "rejected": 0}


def test_totals_are_taken_while_writing(spark, tmp_path):
    table = spark.range(1000).selectExpr("id", "id % 7 AS k").repartition(5)
    totals = write_table(table, str(tmp_path / "t"), partition_by=["k"], total=F.sum("id"), largest=F.max("k"))
    assert totals == {"rows": 1000, "total": 499500, "largest": 6}


def test_damaged_records_are_kept_with_their_text(spark, tmp_path):
    head = ",".join(complaints.COMPLAINT_FIELDS)
    good = '1,2019-3-7,Loan,,Issue,"Bank, ""N.A.""",NY,100XX,"first line\nsecond, line",Web,Closed,Yes'
    records = {"short": "2,2019-03-07,Loan", "long": good.replace("1,", "3,", 1) + ",", "date": good.replace("1,2019-3-7", "4,2018-02-30"),
               "null": good.replace("1,2019-3-7", "5,"), "word": "oops"}
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([head, records["short"], good, records["long"], records["word"]]) + "\n")
    (folder / "b.csv").write_text("\n".join([head, records["date"], records["null"]]))
    out = str(tmp_path / "out")
    assert complaints.intake_complaint_files(spark, str(folder), out) == {"kept": 1, "rejected": 5}
    kept, rejected = read_quarantined(spark, out, *complaints.INTAKE_COLUMNS)
    row = kept.first()
    assert (row.complaint_id, str(row.received), row.company, row.consumer_narrative) == (1, "2019-03-07", 'Bank, "N.A."', "first line\nsecond, line")
    found = {(r.complaint_id, r.fields, r.reason, r.record, os.path.basename(r.file)) for r in rejected.collect()}
    assert found == {(2, 3, "field_count", records["short"], "a.csv"), (3, 13, "field_count", records["long"], "a.csv"),
                     (None, 1, "field_count", "oops", "a.csv"), (4, 12, "bad_date", records["date"], "b.csv"), (5, 12, "bad_date", records["null"], "b.csv")}
    assert complaints.intake_outcomes(spark, out).count() == 6


def test_raw_case_report_header_then_sorted_lines(spark, sf001, tmp_path):
    report = complaints.complaint_report_raw_case_job(spark, sf001)
    out = str(tmp_path / "raw")
    complaints.write_raw_case_report(report, out)
    files = [f for f in sorted(glob.glob(os.path.join(out, "part-*"))) if os.path.getsize(f) > 0]
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        lines = list(csv.reader(fh))
    assert ",".join(lines[0]) == complaints.RAW_CASE_HEADER
    body = [(r[0], int(r[1])) for r in lines[1:]]
    assert body == sorted(body)
    assert len(body) == report.count()


def test_segment_script_writes_the_trend(spark, sf001, tmp_path):
    out = str(tmp_path / "trend")
    tickets = str(tmp_path / "tickets")
    os.makedirs(tickets)
    t = pq.read_table(os.path.join(sf001, "violations.parquet"))
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(tickets, "a.parquet"))
    pq.write_table(t.slice(half), os.path.join(tickets, "b.parquet"))
    segments.main([tickets, os.path.join(sf001, "centerline.parquet"), out])
    lines = _one_csv(out)
    want = segments.segment_violation_trend_job(spark, sf001).collect()
    assert [int(r[0]) for r in lines] == [r["physical_id"] for r in want]
    assert [[int(x) for x in r[1:6]] for r in lines] == [[r[f"c{y}"] for y in segments.YEARS] for r in want]


def test_complaint_report_csv_quotes_commas(spark, sf001, tmp_path):
    report = complaints.complaint_report_job(spark, sf001)
    out = str(tmp_path / "report")
    complaints.write_complaint_report(report, out)
    lines = _one_csv(out)
    assert lines[0] == complaints.REPORT_HEADER
    want = [[r[0], str(r[1]), str(r[2]), str(r[3]), str(r[4])] for r in report.collect()]
    assert lines[1:] == want
    raw = open([f for f in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(f) > 0][0]).read()
    for r in want:
        if "," in r[0]:
            assert '"' + r[0].replace('"', '""') + '"' in raw


def test_complaint_quarantine_reconciles(spark, sf001, tmp_path):
    table = spark.read.parquet(os.path.join(sf001, "complaints.parquet"))
    counts = complaints.write_complaints_clean(table, str(tmp_path / "out"))
    outcomes = {r["outcome"]: r["rows"] for r in complaints.complaint_outcomes(table).collect()}
    assert counts["kept"] == outcomes.get("kept", 0) == complaints.complaints_clean(table).count()
    assert counts["kept"] + counts["rejected"] == table.count()
    rejected = spark.read.parquet(str(tmp_path / "out" / "outcome=rejected")).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejected} == {k: v for k, v in outcomes.items() if k != "kept"}


def test_ticket_quarantine_reads_a_folder(spark, sf001, tmp_path):
    folder = str(tmp_path / "tickets")
    os.makedirs(folder)
    t = pq.read_table(os.path.join(sf001, "violations.parquet"))
    third = t.num_rows // 3
    for i in range(3):
        pq.write_table(t.slice(i * third, third if i < 2 else t.num_rows - 2 * third),
                       os.path.join(folder, f"part{i}.parquet"))
    from tallyflow.plans import tickets
    counts = tickets.write_violations_clean(spark, folder, str(tmp_path / "out"))
    outcomes = {r["outcome"]: r["rows"] for r in tickets.violation_outcomes(spark.read.parquet(folder)).collect()}
    assert counts["kept"] == outcomes["kept"]
    assert counts["kept"] + counts["rejected"] == t.num_rows


def test_writers_refuse_existing_output(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("earlier output")
    df = spark.range(3)
    with pytest.raises(AnalysisException):
        write_single_csv(df, str(out), order_by=["id"])
    assert (out / "keep.txt").read_text() == "earlier output"
