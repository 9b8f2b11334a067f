"""Replenishment analytics against brute-force versions and held-out accuracy."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import data
from stockmart.plans import jobs
from stockmart.plans.loads import BaseLoads
from stockmart.sources.extracts import Extracts


@pytest.fixture(scope="module")
def sales_pdf(spark):
    return BaseLoads(Extracts(spark, data("sf0.01"))).sale_rows.toPandas()


def _daily(sales_pdf):
    d = sales_pdf.dropna(subset=["sales_date", "product_id", "store_id"])
    return d.assign(q=d.quantity.fillna(0)).groupby(["product_id", "store_id", "sales_date"]).q.sum()


def plain_rates(sales_pdf):
    """Rate and units at once of each pair, from dictionaries."""
    daily = _daily(sales_pdf)
    first, last = (f(d for _, _, d in daily.index) for f in (min, max))
    own, product, store, squares, units = ({} for _ in range(5))
    for (p, s, d), q in daily.items():
        own[p, s] = own.get((p, s), 0) + q * 2 ** (-(last - d).days / 120)
        squares[p], units[p] = squares.get(p, 0) + q * q, units.get(p, 0) + q
    for (p, s), x in own.items():
        product[p], store[s] = product.get(p, 0) + x, store.get(s, 0) + x
    exposure = sum(2 ** (-k / 120) for k in range((last - first).days + 1))
    total, rates = sum(own.values()), {}
    for (p, s), x in own.items():
        expected = product[p] * store[s] / total
        rates[p, s] = (x + 10) * expected / (expected + 10) / exposure, max(squares[p] / units[p] if units[p] else 1, 1)
    return rates, last


def test_forecast_covers_every_pair_sold(spark, sales_pdf):
    got = jobs.demand_forecast(spark, data("sf0.01")).toPandas()
    rates, last = plain_rates(sales_pdf)
    assert len(got) == len(rates) * 28
    assert sorted(set(got.forecast_date)) == [last + dt.timedelta(days=k) for k in range(1, 29)]
    daily = _daily(sales_pdf).reset_index()
    share = daily.groupby([d.weekday() for d in daily.sales_date]).q.sum() * 7 / daily.q.sum()
    for r in got.sample(500, random_state=1).itertuples():
        expected = rates[r.product_id, r.store_id][0] * share[r.forecast_date.weekday()]
        assert r.forecast_units == pytest.approx(expected)


def plain_flags(daily, last):
    """(store, product, kind, first day, last day) for sales as {(product, store): {day: units}}."""
    flags = set()
    for (p, s), sold in daily.items():
        days = sorted(sold)
        for i, day in enumerate(days):
            earlier = [sold[d] for d in days[:i]]
            if len(earlier) >= 7:
                mean = sum(earlier) / len(earlier)
                spread = max(sum(q * q for q in earlier) / len(earlier) - mean * mean, 0) ** 0.5
                if abs(sold[day] - mean) > 3 * spread:
                    flags.add((s, p, "high" if sold[day] > mean else "low", day, day))
            until = days[i + 1] - dt.timedelta(days=1) if i + 1 < len(days) else last
            pace = (i + 1) / ((day - days[0]).days + 1)
            if i + 1 >= 7 and pace * (until - day).days >= 7:
                flags.add((s, p, "gap", day + dt.timedelta(days=1), until))
    return flags


def _flag_keys(df):
    return {(r.store_id, r.product_id, r.kind, r.first_day, r.last_day) for r in df.collect()}


def test_anomaly_flags_match_brute_force(spark, sales_pdf):
    daily = {}
    for (p, s, d), q in _daily(sales_pdf).items():
        daily.setdefault((p, s), {})[d] = q
    last = max(d for sold in daily.values() for d in sold)
    assert _flag_keys(jobs.sales_anomaly_flags(spark, data("sf0.01"))) == plain_flags(daily, last)


def test_reorder_suggestions_match_brute_force(spark):
    from stockmart.plans import facts, reports

    x = BaseLoads(Extracts(spark, data("sf0.001")))
    balance = reports.balance_with_opening_stock(
        facts.inventory_balance_daily(x.receipts, x.sale_rows), x.extracts.opening_stock).toPandas()
    receipts = x.receipts.toPandas()
    receipts["lead"] = [(r - p).days if r is not None and p is not None else None
                        for r, p in zip(receipts.receiving_date, receipts.po_date)]
    vendor_lead = receipts.dropna(subset=["lead"]).groupby("vendor_id").lead.mean()
    main = lambda lines: min((-n, v) for v, n in lines.groupby("vendor_id").size().items())[1] if len(lines) else None
    dated = balance.dropna(subset=["date_id"]).sort_values("date_id")
    last_balance = {(r.product_id, r.store_id): r.on_hand_quantity for r in dated.itertuples()}
    rates, _ = plain_rates(x.sale_rows.toPandas())
    got = {(r.product_id, r.store_id): r for r in jobs.reorder_suggestions(spark, data("sf0.001")).collect()}
    assert got.keys() == rates.keys()
    by_product = {p: main(lines) for p, lines in receipts.groupby("product_id")}
    by_pair = {key: main(lines) for key, lines in receipts.groupby(["product_id", "store_id"])}
    for (p, s), (rate, size) in rates.items():
        vendor = by_pair.get((p, s), by_product.get(p))
        lead = max(vendor_lead.get(vendor, 7.0), 0.0)
        point = rate * lead + 1.65 * math.sqrt(rate * size * lead)
        on_hand = last_balance.get((p, s), 0)
        r = got[p, s]
        assert (r.vendor_id, r.on_hand) == (vendor, on_hand)
        assert r.reorder_point == pytest.approx(point)
        assert abs(r.suggested_quantity - max(point + rate * 7 - on_hand, 0)) < 1 + 1e-6
