"""Staffing rules on small hand-built tables. Ids, names and hours are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from opsledger.operators.fold import step_rate
from opsledger.plans import workforce as wf
from opsledger.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)


def _employees(spark, rates):
    return spark.createDataFrame([(f"E{i}", f"Name {i}", r, dt.date(2020, 1, 1)) for i, r in enumerate(rates)],
                                 SCHEMAS["employees"])


def _requests(spark, payloads):
    return spark.createDataFrame([(i, T0 + dt.timedelta(days=i), p) for i, p in enumerate(payloads)],
                                 SCHEMAS["rate_requests"])


def test_step_rate_floor_rounding_and_null():
    assert step_rate(520, Decimal("-10"), 500) == 500
    assert step_rate(500, Decimal("10"), 500) == 550
    assert step_rate(1001, Decimal("0.5"), 500) == 1006  # 1006.005 rounds half up
    assert step_rate(None, Decimal("1"), 500) is None and step_rate(600, None, 500) is None


def test_rate_changes_apply_in_order_and_case_blind(spark):
    emps = _employees(spark, [520, 800])
    reqs = _requests(spark, [
        '[{"employee_id": "e0", "rate_change": -10}, {"rate_change": "10", "employee_id": "E0"}]',
        '[{"employee_id": "E1", "rate_change": null}, {"employee_id": "E1", "rate_change": 50}]',
        '[{"employee_id": "nobody", "rate_change": 5}]',
        '[{"employee_id": "E0", "rate_change": 1',
    ])
    changes, quarantine = wf.parse_rate_requests(reqs)
    assert [r.request_id for r in quarantine.collect()] == [3]
    staff, written = wf.apply_rate_changes(emps, changes)
    assert {r.id: r.rate for r in staff.collect()} == {"E0": 550, "E1": None}
    assert sorted((r.request_id, r.position, r.rate) for r in written.collect()) == [
        (0, 0, 500), (0, 1, 550), (1, 0, None), (1, 1, None)]


def test_index_rates_example(spark):
    staff = wf.index_rates(_employees(spark, [500, 1000, 1500, None]), 10)
    assert [r.rate for r in staff.orderBy("id").collect()] == [560, 1100, 1650, None]


def _projects(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["projects"])


def _logs(spark, rows):
    return spark.createDataFrame([(lid, emp, prj, dt.date(2024, 4, d), h, rev, paid, T0)
                                  for lid, emp, prj, d, h, rev, paid in rows], SCHEMAS["work_logs"])


def test_close_projects_bonus_per_log_and_rejects(spark):
    projects = _projects(spark, [("P1", "one", True, 100), ("P2", "two", False, 100), ("P3", "three", None, 10)])
    logs = _logs(spark, [("L1", "E1", "P1", 1, 20, False, False), ("L2", "E1", "P1", 2, 20, False, False),
                         ("L3", "E2", "P1", 3, 20, False, False), ("L3", "E2", "P1", 3, 20, False, False),
                         ("L4", "E3", "P3", 3, 20, False, False)])
    reqs = spark.createDataFrame([(1, "P1", T0), (2, "P1", T0 + dt.timedelta(hours=1)), (3, "P2", T0),
                                  (3, "P2", T0), (4, "P3", T0), (5, "P9", T0)], SCHEMAS["close_requests"])
    out = wf.close_projects(projects, logs, reqs, dt.date(2024, 7, 1))
    rows = sorted((r.kind, r.request_id, r.employee_id, r.work_hours, r.message) for r in out["outcome"].collect())
    assert rows == [("bonus", 1, "E1", 15, None), ("bonus", 1, "E1", 15, None), ("bonus", 1, "E2", 15, None),
                    ("reject", 2, None, None, "Project closed"), ("reject", 3, None, None, "Project closed")]
    assert {r.id: r.is_active for r in out["projects"].collect()} == {"P1": False, "P2": False, "P3": False}


def test_validate_hours_and_dates(spark):
    projects = _projects(spark, [("P1", "one", True, 10), ("P2", "two", False, 10)])
    day = dt.date(2024, 1, 10)
    entries = [(1, "E", "P1", day, 0), (2, "E", "P1", day, 1), (3, "E", "P1", day, 16), (4, "E", "P1", day, 17),
               (5, "E", "P1", day, 24), (6, "E", "P1", day, 25), (7, "E", "P1", day - dt.timedelta(days=7), 8),
               (8, "E", "P1", day - dt.timedelta(days=8), 8), (9, "E", "P1", day + dt.timedelta(days=1), 8),
               (10, "E", "P2", day, 8), (11, "E", "P9", day, None), (11, "E", "P9", day, None)]
    df = spark.createDataFrame([e + (T0,) for e in entries], SCHEMAS["work_entries"])
    got = {r.entry_id: (r.status, r.message, r.required_review)
           for r in wf.validate_work_entries(df, projects).collect()}
    assert got == {
        1: ("rejected", "Hours out of bounds", None), 2: ("accepted", None, False), 3: ("accepted", None, False),
        4: ("accepted", None, True), 5: ("accepted", None, True), 6: ("rejected", "Hours out of bounds", None),
        7: ("accepted", None, False), 8: ("accepted", None, True), 9: ("accepted", None, True),
        10: ("rejected", "Project closed", None), 11: ("accepted", None, False)}


def test_payroll_overtime_and_review_split(spark):
    emps = spark.createDataFrame([("E1", "a", 500, dt.date(2020, 1, 1)), ("E2", "b", 500, dt.date(2020, 1, 1))],
                                 SCHEMAS["employees"])
    rows = [(f"A{i}", "E1", "P", 1 + i % 28, 17, False, False) for i in range(10)]
    rows += [(f"B{i}", "E2", "P", 1 + i, 10, flag, False) for i in range(20) for flag in [i % 2 == 0]]
    rows += [("C1", "E2", "P", 2, 5, False, None), ("C2", "E2", "P", 2, 5, False, True)]
    got = {(r.id, r.required_review): (r.worked_hours, r.salary) for r in wf.monthly_payroll(_logs(spark, rows), emps).collect()}
    assert got == {("E1", False): (170, Decimal("86250.00")), ("E2", False): (100, Decimal("50000.00")),
                   ("E2", True): (100, Decimal("50000.00"))}


def test_work_log_audit_first_rule(spark):
    emps = _employees(spark, [600])
    projects = _projects(spark, [("P1", "one", True, 10)])
    logs = _logs(spark, [("L1", "X", "P9", 1, None, False, False), ("L2", "E0", "P9", 1, 5, False, False),
                         ("L3", "E0", "P1", 1, None, False, False), ("L4", "E0", "P1", 1, 25, False, False),
                         ("L5", "E0", "P1", 1, 8, False, False)])
    got = {r.id: r.reason for r in wf.work_log_audit(logs, emps, projects).collect()}
    assert got == {"L1": "unknown employee", "L2": "unknown project", "L3": "hours missing",
                   "L4": "hours out of bounds", "L5": None}


def test_options_per_worker_unknown_projects_and_merged_review(spark):
    projects = _projects(spark, [("P1", "one", True, 100)])
    logs = _logs(spark, [("L1", "E1", "P1", 1, 20, False, False), ("L2", "E1", "P1", 2, 20, True, False),
                         ("L3", "E2", "P1", 3, 20, False, False)])
    reqs = spark.createDataFrame([(1, "P1", T0), (2, "P9", T0)], SCHEMAS["close_requests"])
    out = wf.close_projects(projects, logs, reqs, dt.date(2024, 7, 1), per_worker=True, reject_unknown=True)
    rows = sorted((r.kind, r.request_id, r.employee_id, r.work_hours, r.message) for r in out["outcome"].collect())
    assert rows == [("bonus", 1, "E1", 15, None), ("bonus", 1, "E2", 15, None),
                    ("reject", 2, None, None, "Project not found")]
    emps = spark.createDataFrame([("E1", "a", 500, dt.date(2020, 1, 1))], SCHEMAS["employees"])
    merged = wf.monthly_payroll(logs, emps, merge_review=True).collect()
    assert [(r.id, r.required_review, r.worked_hours) for r in merged] == [("E1", True, 40)]


def test_history_changed_only_skips_unchanged_writes(spark):
    emps = _employees(spark, [500])
    reqs = _requests(spark, ['[{"employee_id": "E0", "rate_change": -10}, {"employee_id": "E0", "rate_change": 10}]'])
    written = wf.fold_rate_changes(emps, wf.parse_rate_requests(reqs)[0])
    assert [r.rate for r in wf.history_rows(written).orderBy("position").collect()] == [500, 550]
    assert [r.rate for r in wf.history_rows(written, changed_only=True).collect()] == [550]


def test_fold_equals_sequential_python_under_any_partitioning(spark):
    import random

    from opsledger.operators.fold import ordered_rate_fold

    for seed in (1, 2, 3):
        rnd = random.Random(seed)
        starts = {f"E{i}": rnd.choice([None, 480, 500, 900, 1500]) for i in range(6)}
        rows = []
        for n in range(300):
            # One employee takes about a third of the changes; times repeat so order falls to ids.
            key = "E0" if rnd.random() < 0.33 else f"E{rnd.randrange(1, 6)}"
            pct = None if rnd.random() < 0.03 else Decimal(rnd.randrange(-400, 400)) / 10
            rows.append((key, starts[key], rnd.randrange(20), n, rnd.randrange(3), pct))
        df = spark.createDataFrame(rows, "k string, start int, t int, req long, pos int, pct decimal(12,4)")
        expected = {}
        for key in starts:
            rate = starts[key]
            for _, _, t, req, pos, pct in sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[3], r[4])):
                rate = step_rate(rate, pct, 500)
                expected[req] = rate
        for parts in (1, 7):
            folded = ordered_rate_fold(df.repartition(parts), "k", ["t", "req", "pos"], "start", "pct")
            assert {r.req: r.rate for r in folded.collect()} == expected, (seed, parts)


def test_only_whole_json_arrays_are_applied(spark):
    good = '[{"employee_id": "a", "rate_change": 5}]'
    payloads = [good, good + " junk", good.replace('"', "'"), good[:-9], good[:-1], "{}", None, f"{good},{good}", "[]"]
    changes, quarantine = wf.parse_rate_requests(_requests(spark, payloads))
    assert [r.request_id for r in changes.collect()] == [0]
    assert sorted(r.request_id for r in quarantine.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_small_approximate_counts_are_exact(spark):
    logs = spark.range(100 * 300).selectExpr("string(id % 300) AS project_id", "string(id) AS employee_id")
    assert {r.workers for r in wf.approx_project_workers(logs).collect()} == {100}
