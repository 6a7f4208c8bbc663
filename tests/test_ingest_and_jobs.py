"""Raw line validation, the file-to-file report jobs and their text output.

Lines below are made up for the test: well-formed lines and deliberately
damaged ones (extra fields, quoted commas, bad numbers, a header, a carriage
return), each with the status it must get.
"""

from __future__ import annotations

import os

import pytest

from shopflow.plans import jobs
from shopflow.sources import landing, log_lines
from shopflow.sources.tables import read_log_lines, read_raw_log_folder

DIRTY = [
    ("t,view,1,c,cc,acme,1.0,u,s", 9, "ok"),
    ("t,view,2,,,,2.0,,s", 9, "ok"),
    ("t,view,3,c,cc,acme,3.0,u,s,,", 9, "ok"),
    ("t,view,4,c,cc,acme,4.0,u,", 8, "bad_field_count"),
    ("t,view,5,c,cc,acme,5.0,u,s,x", 10, "bad_field_count"),
    ('t,view,6,c,cc,"a,b",6.0,u,s', 10, "bad_field_count"),
    ("t,view,7", 3, "bad_field_count"),
    ("", 1, "bad_field_count"),
    (",,,", 1, "bad_field_count"),
    ("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
     9, "bad_product_id"),
    ("t,view,2147483648,c,cc,acme,1.0,u,s", 9, "bad_product_id"),
    ("t,view,12.0,c,cc,acme,1.0,u,s", 9, "bad_product_id"),
    ("t,view,x,c,cc,acme,1.0,u,s", 9, "bad_product_id"),
    ("t,view, 13 ,c,cc,acme,1.0,u,s", 9, "ok"),
    ("t,view,-14,c,cc,acme,1.0,u,s", 9, "ok"),
    ("t,view,8,c,cc,acme,n/a,u,s", 9, "bad_price"),
    ("t,view,9,c,cc,acme,NaN,u,s", 9, "bad_price"),
    ("t,view,15,c,cc,acme,Infinity,u,s", 9, "bad_price"),
    ("t,view,16,c,cc,acme,-,u,s", 9, "bad_price"),
    ("t,view,17,c,cc,acme,,u,s", 9, "bad_price"),
    ("t,view,18,c,cc,acme,1e999,u,s", 9, "bad_price"),
    ("t,view,19,c,cc,acme,2.5e1,u,s", 9, "ok"),
    ("t,view,20,c,cc,acme,1.0,u,s\r", 9, "ok"),
    ("t,view,21\r,c,cc,acme,1.0,u,s", 9, "bad_product_id"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f1", i + 1, text) for i, (text, _, _) in enumerate(DIRTY)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_statuses(lines):
    got = {r.line_no: (r.field_count, r.status) for r in log_lines.line_status(lines).collect()}
    expected = {i + 1: (n, s) for i, (_, n, s) in enumerate(DIRTY)}
    assert got == expected


def test_summary_counts_and_coverage(lines):
    row = log_lines.invalid_record_summary(lines).first()
    statuses = [s for _, _, s in DIRTY]
    assert row.invalid_record_count == statuses.count("bad_field_count")
    assert row.bad_product_id_count == statuses.count("bad_product_id")
    assert row.bad_price_count == statuses.count("bad_price")
    assert row.ok_count == statuses.count("ok")
    assert row.total_count == len(DIRTY)
    typed = {r.line_no for r in log_lines.typed_events(lines).collect()}
    quarantined = {r.line_no for r in log_lines.quarantine_lines(lines).collect()}
    assert typed.isdisjoint(quarantined) and typed | quarantined == set(range(1, len(DIRTY) + 1))


def test_scan_keeps_text(lines):
    rows = {r.line_no: r for r in log_lines.scan_event_log(lines).collect()}
    assert rows[2].brand == "" and rows[2].user_session == "s"
    assert rows[7].category_id is None and rows[7].field_count == 3
    assert rows[14].product_id == " 13 "
    typed = {r.line_no: r for r in log_lines.typed_events(lines).collect()}
    assert typed[14].product_id == 13 and typed[15].product_id == -14
    assert typed[8 + 8].price is None and typed[22].price == 25.0


CLEAN_LOG = """\
t01,view,10,1,electronics.phone,acme,10.00,501,s1
t02,view,10,1,electronics.phone,acme,10.00,502,s2
t03,purchase,10,1,electronics.phone,acme,10.00,501,s1
t04,view,9,1,electronics.phone,acme,20.00,503,s3
t05,cart,11,1,electronics.phone,acme,60.00,503,s3
t06,purchase,11,1,electronics.phone,acme,50.00,503,s3
t07,view,21,2,,bolt,5.00,504,s4
t08,view,20,2,,bolt,5.00,504,s4
t09,cart,22,2,,bolt,8.00,504,s4
t10,purchase,30,3,home.lamp,solo,7.50,505,s5
t11,view,40,4,,,1.00,506,s6
t12,purchase,41,4,,,3.00,506,s6
t13,view,51,5,promo.gift,zero,0.00,507,s7
t14,view,50,5,promo.gift,zero,0.00,507,s7
t15,VIEW,60,1,electronics.phone,Acme,99.00,508,s8
"""


def read_report(path: str) -> str:
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    return "".join(open(os.path.join(path, p)).read() for p in parts)


@pytest.fixture(scope="module")
def log_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("log")
    (folder / "a.csv").write_text(CLEAN_LOG)
    return str(folder)


@pytest.mark.parametrize("kind,brand,text", [
    ("views", "acme", "9,1\n10,2\n"),
    ("views", "all", "9,1\n10,2\n20,1\n21,1\n40,1\n50,1\n51,1\n"),
    ("average", "all", ",3.0\nacme,30.0\nsolo,7.5\n"),
    ("extremes", "acme", "acme,10.0\t10\nacme,60.0\t11\n"),
    ("extremes", "all", ",1.0\t40\n,3.0\t41\nAcme,99.0\t60\nAcme,99.0\t60\nacme,10.0\t10\n"
                        "acme,60.0\t11\nbolt,5.0\t20\nbolt,8.0\t22\nsolo,7.5\t30\nsolo,7.5\t30\n"
                        "zero,0.0\t50\nzero,0.0\t50\n"),
    ("stddev", "solo", "solo,NaN\n"),
    ("median", "bolt", "bolt,5.0\n"),
    ("median", "all", ",2.0\nAcme,99.0\nacme,15.0\nbolt,5.0\nsolo,7.5\nzero,0.0\n"),
])
def test_job_writes_exact_text(spark, log_folder, tmp_path, kind, brand, text):
    out = str(tmp_path / "out")
    jobs.run_report_job_on_folder(spark, log_folder, kind, out, brand)
    assert read_report(out) == text
    counts = spark.read.json(out + ".invalid_records").first()
    assert counts.invalid_record_count == 0 and counts.total_count == 15


def test_job_refuses_existing_output(spark, log_folder, tmp_path):
    out = str(tmp_path / "out")
    jobs.run_report_job_on_folder(spark, log_folder, "views", out)
    with pytest.raises(Exception):
        jobs.run_report_job_on_folder(spark, log_folder, "views", out)


def test_result_does_not_depend_on_file_split(spark, tmp_path):
    one, two = tmp_path / "one", tmp_path / "two"
    one.mkdir()
    two.mkdir()
    lines = [f"t,purchase,{i},c,cc,b,{p},u,s\n" for i, p in enumerate([1.0, 2.0, 3.0, 10.0])]
    (one / "all.csv").write_text("".join(lines))
    (two / "a.csv").write_text("".join(lines[:3]))
    (two / "b.csv").write_text(lines[3])
    for kind, expected in [("average", "b,4.0\n"), ("median", "b,2.5\n"),
                           ("stddev", "b,4.08248290463863\n")]:
        for folder in (one, two):
            out = str(tmp_path / f"{kind}-{folder.name}")
            jobs.run_report_job_on_folder(spark, str(folder), kind, out)
            assert read_report(out) == expected


def test_all_reports_job(spark, log_folder, tmp_path):
    from shopflow.sources.tables import read_raw_log_folder
    out = str(tmp_path / "all")
    result = {r.report: r.lines_written for r in
              jobs.run_all_reports(read_raw_log_folder(spark, log_folder), out, "all").collect()}
    assert result == {"views": 7, "average": 3, "extremes": 12, "stddev": 6, "median": 6}
    assert read_report(f"{out}/median") == ",2.0\nAcme,99.0\nacme,15.0\nbolt,5.0\nsolo,7.5\nzero,0.0\n"


def test_raw_files_are_numbered_per_file(spark, tmp_path):
    from shopflow.sources.tables import read_raw_log_files
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up delivery files: one ending in a line break, one not, one with a carriage return.
    (folder / "a.csv").write_text("l1\nl2\n")
    (folder / "b.csv").write_text("m1\n\nm3")
    (folder / "c.csv").write_text("n1\r\nn2\n")
    got = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r.line
           for r in read_raw_log_files(spark, str(folder)).collect()}
    assert got == {("a.csv", 1): "l1", ("a.csv", 2): "l2", ("b.csv", 1): "m1", ("b.csv", 2): "",
                   ("b.csv", 3): "m3", ("c.csv", 1): "n1\r", ("c.csv", 2): "n2"}


def test_command_line_usage_error():
    from shopflow.__main__ import main
    assert main(["nonsense"]) == 2
    assert main(["views", "in", "out"]) == 2


def test_refused_job_writes_nothing(spark, log_folder, tmp_path):
    out = tmp_path / "reports"
    (out / "median").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        jobs.run_all_reports(read_raw_log_folder(spark, log_folder), str(out))
    assert [p.name for p in out.iterdir()] == ["median"]


def test_extremes_of_the_least_and_greatest_product_ids(spark, tmp_path):
    line = "2026-10-01 00:00:00 UTC,view,{},1,a.b,acme,{},5,s"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "log.csv").write_text("\n".join(
        line.format(*x) for x in [(-2147483648, 2.0), (2147483647, 2.0), (2147483647, 7.5), (-2147483648, 7.5)]))
    rows = jobs.run_report_job_on_folder(spark, str(tmp_path / "in"), "extremes", str(tmp_path / "out")).collect()
    assert sorted(map(tuple, rows)) == [("acme", "max", 7.5, -2147483648), ("acme", "min", 2.0, -2147483648)]


def test_landing_writes_few_files_for_a_date(spark, sf001, tmp_path):
    lines = read_log_lines(spark, sf001).repartition(16)
    landing.land_new_files(lines, str(tmp_path / "landed"))
    dates = list((tmp_path / "landed" / "events").glob("event_date=*"))
    assert len(dates) > 20
    assert all(len(list(d.glob("load_id=*/*.parquet"))) <= 2 for d in dates)
