"""Views for planners, against plain Python over the same dirty rows or over made-up ones."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from rosterlens.jobs import STANDARD_RUN, history_jobs, report_jobs
from rosterlens.operators import filling, history, site_presence, sites
from rosterlens.sources.tables import load_staffing_tables

D, T = dt.date, dt.datetime
DAY = dt.timedelta(days=1)
WINDOW = [STANDARD_RUN.window_start + n * DAY for n in range((STANDARD_RUN.window_end - STANDARD_RUN.window_start).days + 1)]


def monday(day):
    return day - day.weekday() * DAY


def test_peaks_equal_counting_people_at_every_arrival(spark):
    # Made-up clock events: a night shift, a repeated card, overlapping cards, a stay that ends at midnight.
    cards = [
        ("A", 1, T(2025, 1, 6, 22), T(2025, 1, 7, 6)),
        ("A", 2, T(2025, 1, 6, 23), T(2025, 1, 7, 0)),
        ("A", 3, T(2025, 1, 7, 6), T(2025, 1, 7, 14)),
        ("A", 3, T(2025, 1, 7, 6), T(2025, 1, 7, 14)),
        ("A", 3, T(2025, 1, 7, 8), T(2025, 1, 7, 16)),
        ("A", 4, T(2025, 1, 7, 13), T(2025, 1, 7, 13)),
        ("A", 5, None, None),
        ("B", 1, T(2024, 12, 1), T(2025, 1, 6, 2)),
        ("B", 6, T(2025, 3, 30, 12), T(2025, 4, 2, 12)),
    ]
    frame = spark.createDataFrame(cards, "facility_id string, employee_id long, clock_in timestamp_ntz, clock_out timestamp_ntz")
    got = {(r.day, r.facility_id): (r.peak_people, r.peak_at) for r in site_presence.peak_people_on_site(frame, STANDARD_RUN).collect()}
    expected = {}
    for day in WINDOW:
        midnight = T.combine(day, dt.time())
        for site in "AB":
            stays = [(who, a, b) for place, who, a, b in cards if place == site and a and a < b]
            moments = {midnight} | {a for _, a, _ in stays if a.date() == day}
            counts = [(-len({who for who, a, b in stays if a <= moment < b}), moment) for moment in moments]
            if min(counts)[0]:
                expected[day, site] = (-min(counts)[0], min(counts)[1])
    assert got == expected
    assert got[D(2025, 1, 6), "A"] == (2, T(2025, 1, 6, 23)) and got[D(2025, 1, 7), "A"] == (1, T(2025, 1, 7))


def test_retention_follows_each_person_from_first_to_last_day(spark, odd):
    first, last = {}, {}
    for card in report_jobs.timecard_assignment_match(spark, odd).collect():
        key = (card.facility_id, card.employee_id)
        first[key], last[key] = min(first.get(key, card.day), card.day), max(last.get(key, card.day), card.day)
    expected = {}
    for site, who in first:
        start = monday(first[site, who])
        for later in range((monday(WINDOW[-1]) - start).days // 7 + 1):
            cell = expected.setdefault((start, site, later), [0, 0])
            cell[0] += 1
            cell[1] += monday(last[site, who]) >= start + later * 7 * DAY
    rows = report_jobs.retention_by_start_week(spark, odd).collect()
    assert {(r.start_week, r.facility_id, r.weeks_later): [r.started, r.remaining] for r in rows} == expected
    assert all(r.remaining_share == r.remaining / r.started for r in rows)


def test_stored_summaries_answer_every_span(spark, odd):
    booked, present = defaultdict(set), defaultdict(set)
    for match in report_jobs.roster_demand_match(spark, odd).collect():
        booked[match.day, match.facility_id].add(match.person_id)
    for card in report_jobs.timecard_assignment_match(spark, odd).collect():
        present[card.day, card.facility_id].add(card.employee_id)
    rows = report_jobs.distinct_people_any_span(spark, odd).collect()
    assert len({(r.first_day, r.last_day) for r in rows}) == 78
    for r in rows:
        wanted = lambda people: set().union(
            *(who for (day, site), who in people.items() if r.first_day <= day <= r.last_day and r.facility_id in (None, site))
        )
        here, there = wanted(booked), wanted(present)
        # So few people fit into a sketch as they are, which makes the counts exact.
        assert (r.booked_people, r.present_people, r.both_people) == (len(here), len(there), len(here & there))


def test_time_to_fill_equals_counting_people_at_every_booking(spark, odd):
    tables = load_staffing_tables(spark, odd)
    as_of = STANDARD_RUN.as_of
    held = defaultdict(list)
    for b in tables.booking.collect():
        if b.person_id is not None and b.detail_id is not None:
            held[b.detail_id].append((b.person_id, b.booked_at, b.cancelled_at or T(9999, 1, 1)))
    people_at = lambda line, moment: len({who for who, a, b in held[line] if a <= moment < b})
    expected = {}
    for request in tables.staff_requirement.collect():
        for line in request.details or []:
            if request.facility not in STANDARD_RUN.sites or request.created_at > as_of or line.id is None:
                continue
            if line.status not in ("FINALIZED", "APPROVED", "CONFIRMED") or (line.quantity or 0) < 1:
                continue
            moments = {request.created_at} | {a for _, a, _ in held[line.id] if request.created_at < a <= as_of}
            filled = min((m for m in moments if people_at(line.id, m) >= line.quantity), default=None)
            key = (request.requirement_id, line.id, request.facility, line.contract_type, line.quantity, request.created_at)
            expected[key] = (filled, people_at(line.id, as_of))
    rows = report_jobs.time_to_fill(spark, odd).collect()
    assert len(rows) == len(expected)
    assert {tuple(r[:6]): (r.filled_at, r.booked_now) for r in rows} == expected
    for r in rows:
        hours = r.filled_at and (r.filled_at - r.created_at).total_seconds() / 3600
        assert r.hours_to_fill == (None if hours is None else pytest.approx(hours))


def test_cover_places_everyone_it_can(spark):
    # Person 1 fits both sites, line 20 has two places, site C has nobody and site D no place.
    places = [(10, "A", 1), (20, "B", 1), (20, "B", 1), (30, "C", 1), (10, "A", 2)]
    free = [(1, p, s) for p, s in [(1, "A"), (1, "B"), (2, "A"), (3, "B"), (4, "D"), *((p, "B") for p in range(5, 9))]] + [(2, 2, "A")]
    day = lambda n: D(2025, 3, 30) + n * DAY
    made_places = spark.createDataFrame([(line, site, day(n)) for line, site, n in places], "detail_id long, facility_id string, day date")
    made_free = spark.createDataFrame([(day(n), who, site) for n, who, site in free], "day date, person_id long, facility_id string")
    got = filling.cover_short_lines(made_places, made_free).collect()
    assert len({(r.day, r.person_id) for r in got}) == len(got) == 4
    taken = Counter((r.detail_id, r.facility_id, (r.day - day(0)).days) for r in got)
    assert taken == Counter({(10, "A", 1): 1, (20, "B", 1): 2, (10, "A", 2): 1})
    assert all(((r.day - day(0)).days, r.person_id, r.facility_id) in free for r in got)


def test_cover_leaves_no_place_to_a_free_person_who_fits(spark, odd):
    got = report_jobs.cover_short_lines(spark, odd).collect()
    tables, ahead = load_staffing_tables(spark, odd), STANDARD_RUN.with_window(*report_jobs.COVER_WINDOW)
    placed = {(r.day, r.person_id) for r in got}
    assert len(placed) == len(got) > 0
    busy = {(r.day, r.person_id) for r in report_jobs._matches(tables, ahead.all_sites()).collect()}
    assert not placed & busy
    knows = defaultdict(set)
    for card in report_jobs.timecard_assignment_match(spark, odd).collect():
        knows[card.facility_id].add(card.employee_id)
    assert all(r.person_id in knows[r.facility_id] for r in got)
    days = report_jobs.demand.with_workable_count(
        report_jobs.demand.approved_demand(tables.staff_requirement, ahead), report_jobs._calendar(tables, ahead)
    )
    places = Counter((r.day, r.detail_id, r.facility_id) for r in filling.open_places(days, report_jobs._matches(tables, ahead)).collect())
    taken = Counter((r.day, r.detail_id, r.facility_id) for r in got)
    assert all(taken[line] <= places[line] for line in taken)
    for day, _, site in places - taken:
        assert all((day, who) in placed | busy for who in knows[site])


def test_each_date_shows_the_newest_file_saved_by_then(spark, sf0001):
    rows = history_jobs.snapshot_ingest(spark, sf0001)
    sizes = Counter(r.file_name for r in rows.select("file_name").collect())
    dated = sorted(name for name in sizes if name != "report_latest.json")
    expected = Counter()
    for day in (D(2025, 3, 10) + n * DAY for n in range(22)):
        known = [name for name in dated if name <= f"report_{day}.json"]
        if known:
            expected[day, known[-1]] = sizes[known[-1]]
    got = history_jobs.report_known_on(spark, sf0001).collect()
    assert Counter((r.known_on, r.file_name) for r in got) == expected


def test_of_files_saved_on_one_day_the_last_by_name_is_known(spark):
    files = [("b", D(2024, 1, 2)), ("a", D(2024, 1, 2)), ("c", None), ("d", D(2024, 1, 5))]
    made = [(name, saved, saved, name, None, *[1.0] * 7) for name, saved in files]
    columns = "file_name string, snapshot_date date, " + ", ".join(
        f"{c} {'date' if c == 'day' else 'string' if c in history.KEY else 'double'}" for c in history.HISTORY_COLUMNS
    )
    dates = spark.createDataFrame([(D(2024, 1, n),) for n in (1, 2, 4, 9)], "known_on date")
    got = history.known_on(spark.createDataFrame(made, columns), dates).collect()
    assert sorted((r.known_on.day, r.file_name) for r in got) == [(2, "b"), (4, "b"), (9, "d")]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_suggestions_are_the_nearest_known_sites(spark):
    codes = [" fc03", "FC3", "FC1", "", "  ", "LEG12", "fć07", "ß", "FC030", "leg11 ", "FC05", None]
    requests = spark.createDataFrame([(c,) for c in codes + codes[:3]], "facility string")
    cards = spark.createDataFrame([({"facility_id": "XX"},), (None,)], "expected_work_day struct<facility_id:string>")
    aliases = spark.createDataFrame([("LEG11", "FC11"), ("OLD30", "FC30")], "alias_code string, facility_id string")
    known = {s: s for s in sites.KNOWN_SITES} | {"LEG11": "FC11", "OLD30": "FC30"}
    plain = lambda code: "".join(c.upper() if "a" <= c <= "z" else c for c in code.strip(" "))
    expected = {}
    for code in {c for c in [*codes, "XX"] if c is not None and c not in known}:
        near = {k: edits(plain(code), k) for k in known}
        expected[code] = (min(near.values()), sorted({known[k] for k, n in near.items() if n == min(near.values())}))
    got = {r.code: (r.distance, r.suggestions) for r in sites.site_code_suggestions(requests, cards, aliases).collect()}
    assert got == expected
