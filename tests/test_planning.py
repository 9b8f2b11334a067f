"""Costs, transfers, classes, monthly flows and the sales fact against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from conftest import data
from stockmart.operators.sequence import with_total_before
from stockmart.plans import costing, jobs, planning
from stockmart.sources.extracts import EXTRACT_SCHEMAS

DAY = dt.date(2016, 12, 31)


def made_table(spark, name, rows):
    """An extract with the given columns of made-up rows; the others are NULL."""
    fields = EXTRACT_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], EXTRACT_SCHEMAS[name])


def test_stock_cost_equals_a_queue(spark):
    rng = random.Random(2)
    stock = [dict(store=s, brand=b, on_hand=rng.choice([None, -3, 0, 4, 25, 90]), inventory_id="x", count_date="2016-12-31")
             for s in range(4) for b in range(5) for _ in range(rng.randint(1, 2))]
    days = [None, "2016-03-01", "2016-03-01", "2016-07-09", "2016-12-31", "2017-01-02"]
    lines = [dict(line_no=i, store=rng.randrange(5), brand=rng.randrange(5), quantity=rng.choice([None, -2, 0, 3, 7, 20]),
                  dollars=rng.choice([None, 10.0, 33.5]), receiving_date=rng.choice(days)) for i in range(150)]
    expected = {}
    for s, b in {(r["store"], r["brand"]) for r in stock}:
        counted = max([r["on_hand"] or 0 for r in stock if (r["store"], r["brand"]) == (s, b)] + [0])
        queue = []  # one entry for each unit received, oldest first
        for r in sorted(lines, key=lambda r: (r["receiving_date"] or "", r["line_no"])):
            usable = (r["quantity"] or 0) > 0 and r["dollars"] is not None and (r["receiving_date"] or "") <= "2016-12-31"
            if usable and (r["store"], r["brand"]) == (s, b):
                queue += [r["dollars"] / r["quantity"]] * r["quantity"]
        left = queue[max(len(queue) - counted, 0) :]
        expected[s, b] = (counted, len(left), pytest.approx(sum(left)), counted - len(left))
    found = costing.closing_stock_cost(made_table(spark, "closing_stock", stock), made_table(spark, "purchase_lines", lines), DAY)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected


def plain_transfers(stock, sales):
    units = defaultdict(int)
    for s, b, n in stock:
        units[b, s] = max(units[b, s], n or 0)
    sold = defaultdict(int)
    stores = {s for s, _, _ in stock}
    for s, b, day, n in sales:
        if b is not None and s in stores and day and dt.date(2016, 12, 2) <= day <= DAY:
            sold[b, s] += n or 0
    for key, n in sold.items():
        units[key] -= max(n, 0)
    out = {}
    for product in {b for b, _ in units}:
        spare = sorted((-n, s) for (b, s), n in units.items() if b == product and n > 0)
        short = sorted((n, s) for (b, s), n in units.items() if b == product and n < 0)
        while spare and short:
            (have, sender), (need, receiver) = spare.pop(0), short.pop(0)
            n = min(-have, -need)
            out[product, sender, receiver] = n
            if -have > n:
                spare.insert(0, (have + n, sender))
            if -need > n:
                short.insert(0, (need + n, receiver))
    return out


def test_transfers_equal_serving_the_lines_in_turn(spark):
    rng = random.Random(7)
    stock = [(s, b, rng.choice([None, -1, 0, 5, 5, 12, 40])) for s in range(12) for b in range(9) if rng.random() < 0.8]
    days = [None, dt.date(2016, 12, 1), dt.date(2016, 12, 2), DAY, dt.date(2017, 1, 1)]
    sales = [(rng.randrange(14), rng.choice([None, *range(10)]), rng.choice(days), rng.choice([None, -4, 3, 5, 9])) for _ in range(400)]
    counted = made_table(spark, "closing_stock", [dict(store=s, brand=b, on_hand=n) for s, b, n in stock])
    sold = spark.createDataFrame(sales, "store_id int, product_id int, sales_date date, quantity int")
    found = {tuple(r)[:3]: r.units for r in planning.stock_transfers(counted, sold, DAY).collect()}
    assert found and found == plain_transfers(stock, sales)


def test_classes_have_no_single_task_window(spark):
    rows = [(p, 2.0 ** -p) for p in range(60)] + [(70, None), (71, -5.0), (None, 9.0)]
    classes = planning.abc_classes(spark.createDataFrame(rows, "product_id int, total_amount double"))
    found = {r.product_id: (r.revenue, r.abc_class) for r in classes.collect()}
    assert [found[p][1] for p in (0, 1, 2, 3, 4, 5, 59, 70, 71)] == list("AAABBCCCC")
    assert found[70][0] == 0 and found[71][0] == -5 and len(found) == 62
    plan, *subqueries = classes._jdf.queryExecution().executedPlan().toString().split("Subquery")
    assert "Exchange SinglePartition" not in plan


def test_total_before_counts_every_earlier_row(spark):
    rows = [(i % 7 if i % 5 else None, i, i % 4) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b int, n int").repartition(7)
    total = 0
    for r in with_total_before(df, "before", "n", ["a", "b"]).orderBy("a", "b").collect()[60:]:  # NULLs sort first here
        assert r.before == total
        total += r.n


def test_monthly_flow_keeps_its_balance(spark):
    root = data("sf0.001")
    fact = jobs.fct_inventory_balance_daily(spark, root).where("date_id IS NOT NULL").collect()
    city = {r.store_id: r.city for r in jobs.dim_store(spark, root).where("is_current").collect()}
    band = {r.product_id: r.size_category for r in jobs.dim_product(spark, root).where("is_current").collect()}
    flows = defaultdict(lambda: [0, 0])
    for r in fact:
        key = dt.date(r.date_id // 10000, r.date_id // 100 % 100, 1), city.get(r.store_id), band.get(r.product_id)
        flows[key][0] += r.qty_in
        flows[key][1] += r.qty_out
    left = lambda month, *group: sum(i - o for (m, *g), (i, o) in flows.items() if m <= month and g == [*group])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.stock_flow_monthly(spark, root).collect()}
    assert found == {k: (i, o, left(*k)) for k, (i, o) in flows.items()}


def test_sales_fact_takes_the_version_of_the_day(spark):
    root = data("sf0.001")
    stores, products = defaultdict(list), defaultdict(list)
    for r in jobs.dim_store(spark, root).collect():
        stores[r.store_id].append((r.valid_from, r.valid_to, r.store_key))
    for r in jobs.dim_product(spark, root).collect():
        products[r.product_id].append((r.valid_from, r.valid_to, r.product_key))

    def key(versions, day):
        versions = sorted(versions)
        if day is None:
            return next((k for _, to, k in versions if to is None), None)
        day = dt.datetime(day.year, day.month, day.day)
        if versions and day < versions[0][0]:
            return versions[0][2]
        return next((k for since, to, k in versions if since <= day and (to is None or day < to)), None)

    sales = {r.sales_id: r for r in jobs.load_sales(spark, root).collect()}
    found = {r.sales_id: r for r in jobs.fct_sales(spark, root).collect()}
    assert found.keys() == sales.keys()
    for i, s in sales.items():
        r, day = found[i], s.sales_date
        assert (r.store_key, r.product_key) == (key(stores[s.store_id], day), key(products[s.product_id], day))
        assert r.date_id == (day and day.year * 10000 + day.month * 100 + day.day)
        assert (r.store_id, r.product_id, r.quantity, r.total_amount) == (s.store_id, s.product_id, s.quantity, s.total_amount)
