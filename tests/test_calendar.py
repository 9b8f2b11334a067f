"""Values of the calendar dimension."""

import datetime as dt

from stockmart.plans.dimensions import dim_date


def test_calendar_against_plain_dates(spark):
    start, end = dt.date(2015, 12, 25), dt.date(2017, 1, 5)
    rows = {r.full_date: r for r in dim_date(spark, start, end).collect()}
    assert sorted(rows) == [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    for day, r in rows.items():
        assert tuple(r) == (
            int(day.strftime("%Y%m%d")), day, day.year, (day.month + 2) // 3, day.month, day.strftime("%B"),
            day.isocalendar().week, day.day, day.isoweekday() % 7, day.strftime("%A"), day.isoweekday() >= 6,
        )


def test_first_sunday_of_2016_keeps_its_year_in_the_last_week(spark):
    day = dt.date(2016, 1, 3)
    r = dim_date(spark, day, day).first()
    assert (r.year, r.week_of_year, r.day_of_week, r.day_name, r.is_weekend) == (2016, 53, 0, "Sunday", True)
