"""The stock balance, the vendor fact and the reports on them against plain Python.

The calculations start from the staged purchase lines and sales, which have
tests of their own, and walk each product and store day by day.
"""

import datetime as dt
from collections import defaultdict

import pytest

import golden
from conftest import data
from stockmart.plans import jobs

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "golden"])
def root(request, spark, tmp_path_factory):
    if request.param == "golden":
        return golden.write_extracts(spark, str(tmp_path_factory.mktemp("movements")))
    return data(request.param)


@pytest.fixture(scope="module")
def walked(spark, root):
    """For each product and store: (day, received, sold, balance so far), days in order, undated rows last."""
    moved = defaultdict(lambda: [0, 0])
    for r in jobs.stg_purchase_items(spark, root).collect():
        side = "in" if None in (r.product_id, r.store_id, r.receiving_date) else ""
        moved[r.product_id, r.store_id, r.receiving_date, side][0] += r.quantity or 0
    for r in jobs.stg_sales(spark, root).collect():
        side = "out" if None in (r.product_id, r.store_id, r.sales_date) else ""
        moved[r.product_id, r.store_id, r.sales_date, side][1] += r.quantity or 0
    pairs = defaultdict(list)
    for (product, store, day, _), (received, sold) in moved.items():
        pairs[product, store].append((day, received, sold))
    found = {}
    for pair, days in pairs.items():
        until = lambda day: sum(i - o for d, i, o in days if day is None or d is not None and d <= day)
        found[pair] = [(d, i, o, until(d)) for d, i, o in sorted(days, key=lambda x: (x[0] is None, x[0] or dt.date.max))]
    return found


@pytest.fixture(scope="module")
def opening(spark, root):
    counted = defaultdict(lambda: None)
    for r in spark.read.parquet(f"{root}/opening_stock.parquet").collect():
        if r.on_hand is not None:
            counted[r.brand, r.store] = max(r.on_hand, counted[r.brand, r.store] or r.on_hand)
    return counted


def held(walked, opening):
    """For each product and store: (balance, days until the next movement), dated rows only."""
    last = max(d for days in walked.values() for d, *_ in days if d)
    found = {}
    for pair, days in walked.items():
        dated = [(d, (opening.get(pair) or 0) + b) for d, _, _, b in days if d]
        ends = [d for d, _ in dated[1:]] + [last + DAY]
        if dated:
            found[pair] = [(b, (end - d).days) for (d, b), end in zip(dated, ends)]
    return found


def date_key(day):
    return day and int(day.strftime("%Y%m%d"))


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_daily_balance(spark, root, walked):
    expected = [(*pair, date_key(d), i, o, b) for pair, days in walked.items() for d, i, o, b in days]
    assert ordered(jobs.fct_inventory_balance_daily(spark, root).collect()) == ordered(expected)


def test_balance_from_the_opening_count(spark, root, walked, opening):
    expected = [(*pair, date_key(d), i, o, opening.get(pair) or 0, (opening.get(pair) or 0) + b)
                for pair, days in walked.items() for d, i, o, b in days]
    assert ordered(jobs.balance_with_opening_stock(spark, root).collect()) == ordered(expected)


def test_negative_balances(spark, root, walked):
    below = defaultdict(list)
    for (product, store), days in walked.items():
        for d, _, _, b in days:
            if d and b < 0:
                below[store].append((product, b))
    expected = [(s, len(x), len({p for p, _ in x}), min(b for _, b in x)) for s, x in below.items()]
    assert ordered(jobs.negative_balance_summary(spark, root).collect()) == ordered(expected)


def test_turnover_and_days_without_stock(spark, root, walked, opening):
    stock = held(walked, opening)
    turnover = {(r.product_id, r.store_id): r for r in jobs.inventory_turnover(spark, root).collect()}
    empty = {(r.product_id, r.store_id): r for r in jobs.stockout_days(spark, root).collect()}
    assert set(turnover) == set(empty) == set(stock)
    for pair, spans in stock.items():
        days, units = sum(n for _, n in spans), sum(o for _, _, o, _ in walked[pair])
        mean, out = sum(b * n for b, n in spans) / days, sum(n for b, n in spans if b <= 0)
        assert turnover[pair].units_sold == units and turnover[pair].avg_on_hand == pytest.approx(mean)
        assert turnover[pair].turnover == (pytest.approx(units / mean) if mean > 0 else None)
        assert (empty[pair].days_observed, empty[pair].stockout_days) == (days, out)
        assert empty[pair].stockout_share == pytest.approx(out / days)


def test_vendor_performance(spark, root):
    orders = {r.purchase_id: r for r in jobs.stg_purchases(spark, root).collect()}
    lines = defaultdict(list)
    for r in jobs.stg_purchase_items(spark, root).collect():
        if head := orders.get(r.purchase_id):
            lines[head.vendor_id, r.product_id, head.po_date].append(r)
    found = {(r.vendor_id, r.product_id, r.po_date): r for r in jobs.fct_vendor_performance(spark, root).collect()}
    assert set(found) == set(lines)
    for (vendor, product, day), own in lines.items():
        r, lead = found[vendor, product, day], [(x.receiving_date - day).days for x in own if x.receiving_date and day]
        assert r.date_id == date_key(day) and r.total_quantity_ordered == sum(x.quantity for x in own)
        assert r.total_spend == pytest.approx(sum(x.total_amount for x in own))
        assert r.avg_lead_time_days == (pytest.approx(sum(lead) / len(lead)) if lead else None)
        assert r.total_stores_supplied == len({x.store_id for x in own if x.store_id is not None})
