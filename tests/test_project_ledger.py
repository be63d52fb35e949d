"""Entries and close requests in one order, compared with a plain loop over the events."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from opsledger.jobs import workforce
from opsledger.sources.store import TableStore
from opsledger.sources.tables import Inputs


def replay(projects, logs, entries, requests):
    """Handle one event after the other; returns the added rows and the projects closed in the end."""
    active = {p.id: p.is_active is not False for p in projects}
    estimate = {p.id: p.estimated_time for p in projects}
    booked = defaultdict(list)
    for log in {x.id: x for x in logs}.values():
        booked[log.project_id].append((log.employee_id, log.work_hours))
    events = [(e.submitted_at, 0, e.entry_id, e) for e in {x.entry_id: x for x in entries}.values()]
    events += [(r.requested_at, 1, r.request_id, r) for r in {x.request_id: x for x in requests}.values()]
    added = Counter()
    for at, is_request, source_id, event in sorted(events, key=lambda e: e[:3]):
        project = event.project_id
        if not is_request:
            if active.get(project, True) and (event.hours is None or 1 <= event.hours <= 24):
                booked[project].append((event.employee_id, event.hours))
                added["entry", source_id, project, event.employee_id, event.work_date, event.hours] += 1
        elif active.get(project):
            active[project] = False
            hours = [h for _, h in booked[project] if h is not None]
            workers = {e for e, _ in booked[project] if e is not None}
            if hours and workers and estimate[project] is not None:
                bonus = math.floor(0.75 * (estimate[project] - sum(hours)) / len(workers))
                if bonus > 0:
                    for employee, _ in booked[project]:
                        added["bonus", source_id, project, employee, at.date(), min(bonus, 16)] += 1
    return added, {p for p, open_ in active.items() if not open_}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_equals_a_loop_over_the_events(spark, data_dir, scratch, folder, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")
    root, store = str(data_dir / folder), TableStore(spark, scratch)
    inp = Inputs(spark, root)
    added, closed = replay(*[t.collect() for t in (inp.projects, inp.work_logs, inp.work_entries, inp.close_requests)])
    for _ in range(2):
        rows = workforce.project_time_ledger(spark, root, store).collect()
        assert Counter(map(tuple, rows)) == added
        assert {r.id for r in store.read("projects").filter("not is_active").collect()} == closed
        assert store.read("work_log_additions").count() == len(rows)
    assert {r.source for r in store.read("refusals").collect()} == {"entry", "close request"}
