"""Jobs that follow tables through time, compared with plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import pytest

from opsledger.jobs import cafes, timeline, workforce
from opsledger.operators.chains import shortest_chains
from opsledger.operators.in_order import carry_forward
from opsledger.plans.cafes import VENUE_TYPES
from opsledger.sources.store import TableStore
from opsledger.sources.tables import Inputs

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def first_after(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small partitions, so that groups spread over several of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_values_are_carried_over_partitions(spark, scratch):
    rows = [(g, t, (7 * t) % 5, t if t % 40 == 3 else None) for g in ("a", None, "b") for t in range(300 if g == "a" else 9)]
    table = spark.createDataFrame(rows, "g string, t int, n int, seen int")
    found = carry_forward(table, ["g"], ["t"], TableStore(spark, scratch), "x", {"total": "n"}, {"last": "seen"}).collect()
    assert len(found) == len(rows)
    for r in found:
        before = [x for x in rows if x[0] == r.g and x[1] <= r.t]
        assert r.total == sum(x[2] for x in before)
        assert r["last"] == next((x[3] for x in reversed(before) if x[3] is not None), None)


def test_chains_with_cycles(spark, scratch):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("x", "y"), ("a", "b")]
    found = shortest_chains(spark.createDataFrame(links, "start string, end string"), TableStore(spark, scratch), "x")
    assert sorted(map(tuple, found.collect())) == [
        ("a", "b", 1), ("a", "c", 2), ("a", "d", 3), ("b", "a", 2), ("b", "c", 1), ("b", "d", 2),
        ("c", "a", 1), ("c", "b", 2), ("c", "d", 1), ("x", "y", 1)]
    assert shortest_chains(found.select("start", "end").limit(0), TableStore(spark, scratch), "none").count() == 0


def test_pairs_of_chains_are_not_stored(spark, scratch):
    links = spark.range(300).selectExpr("id AS start", "(id * 7 + 1) % 300 AS end").union(
        spark.range(300).selectExpr("id AS start", "(id + 1) % 300 AS end"))
    store = TableStore(spark, scratch)
    found = shortest_chains(links, store, "held")
    joined = shortest_chains(links, store, "joined", held_links=10)
    assert found.schema.simpleString() == joined.schema.simpleString()
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, joined.collect()))
    assert found.count() == 300 * 299 and store.read_batches("held").count() < 600


@FOLDERS
def test_dividend_ledger(spark, data_dir, folder):
    root = str(data_dir / folder)
    late = dt.datetime.max
    payments = sorted({tuple(r) for r in Inputs(spark, root).dividends.collect()}, key=lambda p: p[1] or late)
    everyone, clients, moments = Decimal(0), defaultdict(Decimal), defaultdict(list)
    for payment in payments:
        moments[payment[1]].append(payment)
    want = set()
    for together in moments.values():
        for client, _, amount in together:
            everyone += amount
            clients[client] += amount
        want |= {(c, t, a, clients[c], everyone) for c, t, a in together}
    ledger = timeline.dividend_ledger(spark, root)
    assert Counter(map(tuple, ledger.collect())) == Counter(want)
    assert "SinglePartition" not in ledger._jdf.queryExecution().toString()


@FOLDERS
def test_menu_update_checks(spark, data_dir, folder):
    root = str(data_dir / folder)
    days = defaultdict(dict)
    for r in cafes.venue_daily_sales(spark, root).filter("avg_check is not null").collect():
        days[r.name][r.sales_date] = r.avg_check
    want = set()
    for r in Inputs(spark, root).cafe_menus.collect():
        sales, day = days[r.cafe_name], r.updated_at.date()
        before = max((d for d in sales if d < day), default=None)
        after = min((d for d in sales if d > day), default=None)
        want.add((r.cafe_name, r.updated_at, before, sales.get(before), after, sales.get(after)))
    assert Counter(map(tuple, cafes.menu_update_checks(spark, root).collect())) == Counter(want)


@FOLDERS
def test_venue_manager_reach(spark, data_dir, folder):
    root = str(data_dir / folder)
    spans = defaultdict(dict)
    for r in Inputs(spark, root).cafe_reports.collect():
        if r.type in VENUE_TYPES:
            first, last = spans[r.manager, r.manager_phone].get(r.cafe_name, (r.report_date, r.report_date))
            spans[r.manager, r.manager_phone][r.cafe_name] = (min(first, r.report_date), max(last, r.report_date))
    moves = defaultdict(set)
    for venues in spans.values():
        for a, (first, _) in venues.items():
            moves[a] |= {b for b, (_, last) in venues.items() if a != b and first < last}
    want = set()
    for start in list(moves):
        steps, queue = {start: 0}, deque([start])
        while queue:
            at = queue.popleft()
            for b in moves.get(at, ()):
                if b not in steps:
                    steps[b] = steps[at] + 1
                    queue.append(b)
        want |= {(start, end, n) for end, n in steps.items() if n}
    found = cafes.venue_manager_reach(spark, root).collect()
    assert Counter(map(tuple, found)) == Counter(want)


@FOLDERS
def test_yearly_check_refreshes(spark, data_dir, scratch, folder):
    root, store = str(data_dir / folder), TableStore(spark, scratch)
    names = {r.cafe_name for r in Inputs(spark, root).cafe_menus.collect()}
    loads = defaultdict(set)
    for r in Inputs(spark, root).cafe_reports.collect():
        if r.type in VENUE_TYPES and r.cafe_name in names and (r.avg_check is None or r.avg_check >= 0):
            loads[first_after(r.loaded_at.date())].add((r.loaded_at, r.cafe_name, r.report_date, r.avg_check))
    known, figures, want = defaultdict(dict), {}, set()
    for refresh in sorted(loads):
        changed = set()
        for _, name, day, check in sorted(loads[refresh], key=lambda x: x[0]):
            known[name, day.year][day] = check
            changed.add((name, day.year))
        for key in changed:
            checks = [c for c in known[key].values() if c is not None]
            mean = (sum(checks) / len(checks)).quantize(Decimal("0.01"), ROUND_HALF_UP) if checks else None
            if key not in figures or figures[key] != mean:
                want.add((refresh, *key, figures.get(key), mean))
            figures[key] = mean
    assert Counter(map(tuple, cafes.yearly_check_refreshes(spark, root, store).collect())) == Counter(want)
    assert {(r.name, r.year): r.avg_check for r in store.read("yearly_checks").collect()} == figures


@FOLDERS
def test_monthly_pay_runs(spark, data_dir, scratch, folder):
    root, store = str(data_dir / folder), TableStore(spark, scratch)
    staff = {r.id for r in Inputs(spark, root).employees.collect()}
    periods = defaultdict(list)
    for r in workforce.staff_rate_periods(spark, root).collect():
        periods[r.employee_id].append(r)
    hours, want = defaultdict(lambda: defaultdict(int)), set()
    for log in {r.id: r for r in Inputs(spark, root).work_logs.collect()}.values():
        if log.employee_id in staff:
            run = max(first_after(log.logged_at.date()), first_after(log.work_date))
            hours[log.employee_id, log.work_date.replace(day=1), log.required_review][run] += log.work_hours or 0
    for (employee, month, review), runs in hours.items():
        end = first_after(month) - dt.timedelta(days=1)
        rate = next((p.rate for p in periods[employee] if p.valid_from <= end and (p.valid_to is None or end <= p.valid_to)), None)
        known, worth = 0, lambda h: h + Decimal("0.25") * max(h - 160, 0)
        for run, more in sorted(runs.items()):
            if more:
                want.add((run, employee, month, review, more, None if rate is None else rate * (worth(known + more) - worth(known))))
            known += more
    for _ in range(2):
        assert Counter(map(tuple, workforce.monthly_pay_runs(spark, root, store).collect())) == Counter(want)


@FOLDERS
def test_project_estimate_overruns(spark, data_dir, folder):
    root = str(data_dir / folder)
    logs = defaultdict(list)
    for log in {r.id: r for r in Inputs(spark, root).work_logs.collect()}.values():
        logs[log.project_id].append((log.work_date, log.work_hours or 0))
    want = []
    for p in Inputs(spark, root).projects.collect():
        over = [d for d, _ in logs[p.id] if p.estimated_time is not None and sum(h for e, h in logs[p.id] if e <= d) > p.estimated_time]
        want.append((p.id, p.estimated_time, sum(h for _, h in logs[p.id]), min(over, default=None)))
    assert Counter(map(tuple, workforce.project_estimate_overruns(spark, root).collect())) == Counter(want)
