"""Rolling active users against a direct count, and survival against a worked example."""

import datetime as dt

import pytest

from listenchurn.operators import activity
from listenchurn.plans import landed, reports


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_rolling_users_equal_a_direct_count(spark, data_root, source):
    folder = f"{data_root}/{source}"
    active = {(r.uid, r.event_date) for events in (landed.valid_plays(spark, folder), landed.parse_download_log(spark, folder))
              for r in events.select("uid", "event_date").distinct().collect()}
    found = reports.rolling_active_users(spark, folder).collect()
    assert [r.event_date for r in sorted(found)] == [dt.date(2017, 3, 29) + dt.timedelta(i) for i in range(45)]
    for r in found:
        dau, wau, mau = (len({u for u, d in active if 0 <= (r.event_date - d).days < n}) for n in (1, 7, 30))
        assert (r.dau, r.wau, r.mau) == (dau, wau, mau)
        assert r.stickiness == (pytest.approx(dau / mau) if mau else None)


def test_no_events_leave_zeros(spark):
    none = spark.createDataFrame([], "uid long, event_date date")
    found = activity.rolling_active_users(none, none).collect()
    assert len(found) == 45 and {tuple(r[1:]) for r in found} == {(0, 0, 0, None)}


def test_survival_of_a_worked_example(spark):
    found = activity.survival_curve(spark.createDataFrame([(0, True), (2, False), (3, True), (3, False)], "tenure int, label boolean"))
    assert sorted(map(tuple, found.collect())) == [(0, 4, 1, 0.75), (2, 3, 0, 0.75), (3, 2, 1, 0.375)]


def test_survival_covers_all_listeners(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = sorted(reports.listener_survival(spark, folder).collect())
    labels = [r.label for r in landed.churn_label_any_activity(spark, folder).collect()]
    assert found[0].at_risk == len(labels) and sum(r.churned for r in found) == sum(labels)
    assert all(a.survival >= b.survival for a, b in zip(found, found[1:]))
