"""Golden results of the five reports on a small hand-written event log.

The rows are made up for the test; they exercise case-sensitive brands, the
empty and the null brand, repeated rows, ties and one-row groups.
"""

from __future__ import annotations

import math

import pytest

from shopflow.plans import reports

CLEAN = """\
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
t14,view,50,5,promo.gift,zero,-0.00,507,s7
t15,VIEW,60,1,electronics.phone,Acme,99.00,508,s8"""


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for line in CLEAN.splitlines():
        f = line.split(",")
        rows.append((f[1], int(f[2]), f[5], float(f[6])))
    # One extra row with a null brand and one with a NaN price.
    rows.append(("view", 70, None, 4.0))
    rows.append(("view", 10, "acme", float("nan")))
    return spark.createDataFrame(rows, "event_type string, product_id bigint, brand string, price double")


def as_dict(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_view_counts(events):
    got = {r.product_id: r.view_count for r in reports.product_view_counts(events).collect()}
    assert got == {9: 1, 10: 3, 20: 1, 21: 1, 40: 1, 50: 1, 51: 1, 70: 1}
    acme = {r.product_id: r.view_count for r in reports.product_view_counts(events, "acme").collect()}
    assert acme == {9: 1, 10: 3}
    assert reports.product_view_counts(events, "Acme").count() == 0
    assert reports.product_view_counts(events, "missing").count() == 0


def test_average(events):
    got = {r.brand: (r.avg_price, r.purchase_count)
           for r in reports.brand_avg_purchase_price(events).collect()}
    assert got == {"": (3.0, 1), "acme": (30.0, 2), "solo": (7.5, 1)}


def test_extremes(events):
    got = {(r.brand, r.kind): (r.price, r.product_id)
           for r in reports.brand_price_extremes(events).collect()}
    assert got[("acme", "min")] == (10.0, 10)
    assert got[("acme", "max")] == (60.0, 11)
    assert got[("bolt", "min")] == (5.0, 20)
    assert got[("bolt", "max")] == (8.0, 22)
    assert got[("solo", "min")] == got[("solo", "max")] == (7.5, 30)
    # -0.0 and 0.0 are one price, so the tie goes to the lower product id.
    assert got[("zero", "min")] == (0.0, 50) and got[("zero", "max")] == (0.0, 50)
    assert got[("Acme", "min")] == (99.0, 60)
    assert got[(None, "min")] == (4.0, 70)
    assert len(got) == 14


def test_stddev_and_median(events):
    sd = {r.brand: r.stddev_price for r in reports.brand_price_stddev(events).collect()}
    assert math.isclose(sd[""], 1.414213562, rel_tol=1e-9)
    assert math.isclose(sd["acme"], 22.509257354845513, rel_tol=1e-12)
    assert math.isclose(sd["bolt"], 1.7320508075688772, rel_tol=1e-12)
    assert sd["solo"] is None and sd["Acme"] is None
    assert sd["zero"] == 0.0
    med = {r.brand: r.median_price for r in reports.brand_price_median(events).collect()}
    assert med == {"": 2.0, "Acme": 99.0, "acme": 15.0, "bolt": 5.0, "solo": 7.5,
                   "zero": 0.0, None: 4.0}


def test_profile_agrees_with_single_reports(events):
    prof = as_dict(reports.brand_price_profile(events), ["brand"])
    assert prof["acme"].event_count == 7 and prof["acme"].price_count == 6
    assert prof["acme"].median_price == 15.0
    assert prof["zero"].min_price == 0.0 and prof["zero"].max_price == 0.0
    assert set(prof) == {"", "Acme", "acme", "bolt", "solo", "zero", None}


def test_numbered_report_lines(events):
    from shopflow.sources.report_text import numbered_report_lines
    lines = [(r.line_no, r.text) for r in
             numbered_report_lines(reports.brand_price_extremes(events), "extremes").orderBy("line_no").collect()]
    assert [n for n, _ in lines] == list(range(1, 15))
    assert [t for _, t in lines] == [
        ",4.0\t70", ",4.0\t70", ",1.0\t40", ",3.0\t41", "Acme,99.0\t60", "Acme,99.0\t60",
        "acme,10.0\t10", "acme,60.0\t11", "bolt,5.0\t20", "bolt,8.0\t22",
        "solo,7.5\t30", "solo,7.5\t30", "zero,0.0\t50", "zero,0.0\t50"]
    stddev = [r.text for r in numbered_report_lines(reports.brand_price_stddev(events), "stddev")
              .orderBy("line_no").collect()]
    assert stddev[0] == ",NaN" and stddev[1] == ",1.4142135623730951" and "solo,NaN" in stddev
