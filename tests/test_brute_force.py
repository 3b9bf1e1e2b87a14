"""Jobs without a SQL statement, checked against brute-force forms built from the ordinary jobs."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from wayfarer.plans import blend, evaluation, fares, profiles
from wayfarer.sources.tables import read_table


def test_backtest_equals_fifteen_daily_runs(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    searches = read_table(spark, root, "flight_searches")
    orders = read_table(spark, root, "ticket_orders")
    details = read_table(spark, root, "ticket_details")
    got = {r.day: (r.buyers, r.tickets, r.hits) for r in evaluation.backtest_hit_rates(
        searches, orders, details).collect()}
    last = dt.date(2026, 3, 31)
    for back in range(15):
        d = last - dt.timedelta(days=back)
        seen = searches.where(F.col("dt") <= F.lit(d))
        predicted = blend.blend(
            profiles.route_profiles(seen, d).select("userid", "dep", "arr", "depdate", "cabin", "rate",
                                                    F.col("rank").cast("long").alias("pos")),
            blend.route_counts(seen, d))
        tickets = evaluation.eligible_tickets(orders.where(F.col("dt") <= F.lit(d)),
                                              details.where(F.col("dt") <= F.lit(d)), d)
        flags = evaluation.flag_hits(tickets, predicted).collect()
        want = (len({f.userid for f in flags}), len(flags), sum(f.hit for f in flags))
        assert got[d] == want, d


def test_cheapest_fares_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    loaded = fares.load_fares(read_table(spark, root, "fare_quote_lines"))
    cells = {(r.row_key, r.kind, r.hour): r for r in loaded.collect()}
    newest = {}
    for r in cells.values():
        g = (r.dc, r.ac, r.depart_date, r.kind)
        newest[g] = max(newest.get(g, (-10**9, 0)), (-r.lead_days, r.hour))
    prices = defaultdict(list)
    for p in fares.flatten_fare_flights(loaded).collect():
        c = cells[(p.row_key, p.kind, p.hour)]
        g = (c.dc, c.ac, c.depart_date, c.kind)
        if (-c.lead_days, c.hour) == newest[g] and p.price is not None:
            prices[g].append((p.price, p.flight_no))
    want = {}
    for g, ps in prices.items():
        low = min(p for p, _ in ps)
        want[g] = (newest[g][1], low, sorted({n for p, n in ps if p == low}))
    got = {(r.dc, r.ac, r.depart_date, r.kind): (r.hour, r.min_price, list(r.flights))
           for r in fares.cheapest_fares(loaded).collect()}
    assert got == want


def test_fare_lead_curve_brute_force(spark, data_root):
    from wayfarer.plans import monitoring

    root = os.path.join(data_root, "sf0.01")
    loaded = fares.load_fares(read_table(spark, root, "fare_quote_lines"))
    cells = {}
    for r in loaded.collect():
        key = (r.row_key, r.kind)
        if key not in cells or r.hour > cells[key].hour:
            cells[key] = r
    cheapest = {}
    for p in fares.flatten_fare_flights(loaded).collect():
        c = cells[(p.row_key, p.kind)]
        if p.hour == c.hour and p.price is not None:
            cheapest[(p.row_key, p.kind)] = min(p.price, cheapest.get((p.row_key, p.kind), p.price))
    groups = defaultdict(list)
    for key, price in cheapest.items():
        c = cells[key]
        groups[(c.dc, c.ac, c.kind, c.lead_days)].append(price)
    want = {g: (len(v), min(v), sorted(v)[len(v) // 2]) for g, v in groups.items()}
    got = {(r.dc, r.ac, r.kind, r.lead_days): (r.cells, r.min_price, r.typical_price)
           for r in monitoring.fare_lead_curve(loaded).collect()}
    assert got == want


def test_profile_changes_brute_force(spark, data_root):
    from wayfarer.operators.cells import read_wide
    from wayfarer.plans import monitoring

    root = os.path.join(data_root, "sf0.01")
    new = profiles.route_profiles(read_table(spark, root, "flight_searches"))
    cells = read_table(spark, root, "profile_cells")
    stored = defaultdict(set)
    for r in blend.unpack_routes(cells).collect():
        stored[r.userid].add((r.dep, r.arr))
    fresh, new_best = defaultdict(set), {}
    for r in new.collect():
        fresh[r.userid].add((r.dep, r.arr))
        if r.rank == 1:
            new_best[r.userid] = (r.dep, r.arr)
    stored_best = {r.row_key: (r.dep, r.arr) for r in read_wide(cells, "basic", ["dep", "arr"]).collect()}
    users = set(stored) | set(fresh) | set(stored_best) | set(new_best)
    got = {r.userid: r for r in monitoring.profile_changes(new, cells).collect()}
    assert set(got) == users
    for u in users:
        r = got[u]
        assert (r.kept, r.added, r.dropped) == (len(stored[u] & fresh[u]), len(fresh[u] - stored[u]),
                                                len(stored[u] - fresh[u]))
        assert r.best_changed == (stored_best.get(u, (None, None)) != new_best.get(u, (None, None)))


def test_single_pass_responses_equal_the_composition(spark, data_root):
    for scale in ("sf0.01", "sf0.001"):
        root = os.path.join(data_root, scale)
        searches = read_table(spark, root, "flight_searches")
        cells = read_table(spark, root, "profile_cells")
        got = sorted(map(repr, blend.user_responses(searches, cells).collect()))
        want = sorted(map(repr, blend.responses(blend.today_routes(searches), blend.blended_routes(searches, cells))
                          .collect()))
        assert got == want
