"""Sessions, approximate reports, graphs and models against brute force.

Users, pages and clicks below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.operators import events as ev
from tidemark.operators import graph, models
from tidemark.operators import reports as report_ops
from tidemark.plans import reports

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("event_id string, user_id bigint, event_type string, page_url string, "
          "duration_ms bigint, event_time timestamp, created_at timestamp")


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    """Sessions by walking each user's events in time order."""
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    out = set()
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[5], r[0]))
        start = prev = None
        count = 0
        for r in items:
            if prev is None or r[5] - prev > gap:
                if start is not None:
                    out.add((user, start, prev, count))
                start, count = r[5], 0
            prev = r[5]
            count += 1
        out.add((user, start, prev, count))
    return out


@pytest.mark.parametrize("bucket_unit", ["hour", "minute", "day"])
def test_sessions_match_a_sequential_walk(spark, bucket_unit):
    rng = random.Random(5)
    rows = []
    for user in range(6):
        t = T0
        for i in range(300 if user == 0 else 40):
            # User 0 clicks without pause for hours, crossing many hour buckets.
            step = dt.timedelta(seconds=rng.choice([5, 60, 600, 1799, 1800, 1801, 7200])
                                if user else rng.randint(1, 900))
            t = t + step
            rows.append((f"e{user}-{i}", user, "click", f"/p/{rng.randint(1, 5)}", 1, t, T0))
    rows.append(("dup", 1, "click", "/p/1", 1, rows[50][5], T0))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.user_id, r.session_start.replace(tzinfo=dt.timezone.utc),
            r.session_end.replace(tzinfo=dt.timezone.utc), r.events)
           for r in ev.sessions_from_events(ev.assign_sessions(df, bucket_unit=bucket_unit)).collect()}
    expected = {(u, s.replace(tzinfo=dt.timezone.utc), e.replace(tzinfo=dt.timezone.utc), n)
                for u, s, e, n in brute_sessions(rows)}
    assert got == expected


def test_page_moves_sort_events_into_buckets_once(spark):
    minutes = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [("a", 1, "click", "/x", 1, minutes(50), T0), ("b", 1, "click", "/y", 1, minutes(70), T0),
            ("c", 1, "click", "/x", 1, minutes(100), T0), ("d", 1, "click", "/y", 1, minutes(131), T0),  # 31 minutes later
            ("e", 1, "click", None, 1, minutes(132), T0), ("f", 1, "click", "/x", 1, minutes(133), T0),
            ("g", 1, "click", "/y", 1, minutes(600), T0), ("h", 1, "click", "/y", 1, minutes(600), T0),
            ("i", None, "click", "/x", 1, minutes(51), T0), ("j", 1, "click", "/x", 1, None, T0)]
    events = spark.createDataFrame(rows, SCHEMA).repartition("event_id").withColumn("page", F.col("page_url"))
    found = report_ops.page_transitions(ev.assign_sessions(events, carry=["page"]))
    assert {tuple(r) for r in found.collect()} == {("/x", "/y", 1, 1), ("/y", "/x", 1, 1), ("/y", "/y", 1, 1)}
    plans = found._jdf.queryExecution()
    assert plans.optimizedPlan().toString().count("Join Inner") == 1
    assert "ReusedExchange" in plans.executedPlan().toString()  # both sides of the join read one shuffle


def test_exact_rank_matches_sql_rank(spark):
    values = [(i, v) for i, v in enumerate([5, 3, 3, 9, 1, 5, 5, 0, 9, 2] * 30)]
    df = spark.createDataFrame(values, "id long, v long")
    ranked = {r.id: r.rank for r in ev.exact_rank(df, "v").collect()}
    desc = {r.id: r.rank for r in ev.exact_rank(df, "v", descending=True, out="rank").collect()}
    for i, v in values:
        assert ranked[i] == 1 + sum(1 for _, w in values if w < v)
        assert desc[i] == 1 + sum(1 for _, w in values if w > v)


def test_approx_daily_uniques_within_tolerance(spark):
    tables = data_dir("odd")
    exact = {r.activity_date: r.active_users
             for r in reports.daily_active_users(spark, tables).collect()}
    approx = {r.activity_date: r.approx_users
              for r in reports.approx_daily_uniques(spark, tables).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_duration_quantiles_are_near_exact_ranks(spark):
    tables = data_dir("odd")
    deduped = reports.fact_event_dedup(spark, tables)
    t = F.lower(F.trim("event_type"))
    groups = (deduped.where(F.col("duration_ms") >= 0)
              .groupBy(t.alias("event_type")).agg(F.sort_array(F.collect_list("duration_ms")).alias("v"))
              .collect())
    exact = {g.event_type: g.v for g in groups}
    for row in reports.approx_duration_quantiles(spark, tables).collect():
        values = exact[row.event_type]
        n = len(values)
        assert row.events == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            allowed = 0 if n <= 100 else 0.01 * n
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= allowed


def test_heavy_pages_are_found_among_more_pages_than_are_tracked(spark):
    # Page 1 has a tenth of all views, page 2 a fiftieth; 20,000 others share the rest.
    number = F.when(F.col("id") % 10 == 0, 1).when(F.col("id") % 50 == 1, 2).otherwise(3 + F.hash("id") % 10_000)
    views = spark.range(100_000, numPartitions=6).select(
        F.concat(F.lit("/"), number, F.lit("?q="), "id").alias("page_url"), F.lit(" Page_View").alias("event_type"))
    found = {r.page: r.est_views for r in report_ops.heavy_pages(views, tracked=3500).collect()}
    assert set(found) == {"/1", "/2"}
    assert abs(found["/1"] - 10_000) <= 110 and abs(found["/2"] - 2_000) <= 110


def test_heavy_pages_hold_their_share(spark):
    tables = data_dir("odd")
    counts = {r.page: r.views for r in
              report_ops.page_view_counts(reports.fact_event_dedup(spark, tables)).collect()}
    total = sum(counts.values())
    got = {r.page: r.est_views for r in reports.approx_top_pages(spark, tables).collect()}
    assert {p for p, v in counts.items() if v >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.005 * total and abs(v - counts[p]) <= 0.001 * total
               for p, v in got.items())


def test_page_rank_matches_power_iteration(spark):
    rng = random.Random(3)
    pages = [f"/p{i}" for i in range(12)]
    edges = {}
    for _ in range(40):
        a, b = rng.choice(pages[:10]), rng.choice(pages)
        edges[(a, b)] = edges.get((a, b), 0) + rng.randint(1, 4)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()],
                               "from_page string, to_page string, transitions bigint")
    got = {r.page: r.score for r in graph.page_rank(df).collect()}
    nodes = sorted({p for e in edges for p in e})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in edges.items():
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for (a, b), w in edges.items():
            nxt[idx[b]] += r[idx[a]] * w / out[idx[a]]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (nxt + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in nodes:
        assert abs(got[p] - r[idx[p]]) <= 1e-6 * r[idx[p]]


def test_similar_users_match_brute_force(spark):
    rng = random.Random(9)
    base = [f"/p/{i}" for i in range(60)]
    sets = {}
    for u in range(40):
        core = rng.sample(base, 14)
        sets[u] = set(core)
        if u % 4 == 0:  # near copies of the previous user
            prev = sorted(sets.get(u - 1, core))
            sets[u] = set(prev[:12] + rng.sample(base, 2))
    rows = [(u, p, len(s)) for u, s in sets.items() for p in s]
    page_sets = spark.createDataFrame(rows, "user_id bigint, page string, pages bigint")
    got = {(r.user_a, r.user_b): r.jaccard for r in graph.similar_user_pairs(page_sets).collect()}
    truth = {}
    for a in sets:
        for b in sets:
            if a < b:
                j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                truth[(a, b)] = j
    high = [p for p, j in truth.items() if j >= 0.6]
    assert all(truth[p] >= 0.4 and abs(truth[p] - j) < 1e-12 for p, j in got.items())
    assert len([p for p in high if p in got]) >= 0.9 * len(high)


def test_unlike_users_are_dropped_before_pairs_are_written(spark, monkeypatch):
    # Made-up users with 8 common pages and 12 of their own: Jaccard index 0.25 for all 44850 pairs.
    rows = [(u, f"/common/{p}" if p < 8 else f"/own/{u}/{p}", 20) for u in range(300) for p in range(20)]
    written, store = {}, graph.stored

    def counted(df, label):
        found = store(df, label)
        written[label] = found.count()
        return found

    monkeypatch.setattr(graph, "stored", counted)
    page_sets = spark.createDataFrame(rows, "user_id bigint, page string, pages bigint")
    assert graph.similar_user_pairs(page_sets).count() == 0
    assert written["similar-candidates"] < 2000


def test_page_rank_computes_its_transitions_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    moves = spark.createDataFrame([("/a", "/b", 2), ("/b", "/a", 1), ("/b", "/c", 1)],
                                  "from_page string, to_page string, transitions bigint")
    assert graph.page_rank(moves.mapInPandas(counted, moves.schema)).count() == 3
    assert seen.value == 3


def test_identity_groups_match_union_find(spark):
    # Made-up customers sharing e-mails in different letter case and spacing.
    rows = [("10", "A@x.com"), ("11", " a@x.com "), ("12", "b@x.com"), ("12", "c@x.com"),
            ("13", "C@X.COM"), ("14", None), ("15", "d@x.com"), ("16", "e@x.com"), ("9", "e@x.com")]
    customers = spark.createDataFrame(rows, "customer_id string, email string")
    got = {r.customer_id: (r.person_id, r.group_size)
           for r in graph.resolve_identities(customers).collect()}
    assert got == {"10": ("10", 2), "11": ("10", 2), "12": ("12", 2), "13": ("12", 2),
                   "14": ("14", 1), "15": ("15", 1), "16": ("9", 2), "9": ("9", 2)}


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("name, cutoff, label_users, score, least", [
    ("churn_propensity", dt.date(2024, 5, 31), models.churn_labels, "churn_score", 0.65),
    ("purchase_propensity", dt.date(2024, 6, 1), models.purchase_labels, "purchase_score", 0.6)])
def test_propensity_scores_rank_users_the_model_never_saw(spark, name, cutoff, label_users, score, least):
    tables = data_dir("sf0.1")
    labels = label_users(reports.fact_event_dedup(spark, tables), cutoff)
    scored = getattr(reports, name)(spark, tables).join(labels, "user_id", "full")
    rows = scored.select("label", score, models.in_training(F.col("user_id")).alias("seen")).toPandas()
    assert rows["label"].notna().all() and rows[score].between(0, 1).all()
    unseen = rows[~rows["seen"]]
    assert unseen["label"].value_counts().min() >= 20
    found = _auc(unseen[score].to_numpy(), unseen["label"].to_numpy())
    assert found >= least, found
