"""Jobs whose output is ours to define: round trips and brute force on the test tables."""

from __future__ import annotations

import os

from tests.helpers import data_dir
from tidemark.plans import reports


def test_segments_cover_every_customer(spark):
    segments = reports.customer_segments_kmeans(spark, data_dir("sf0.01"))
    customers = spark.read.parquet(os.path.join(data_dir("sf0.01"), "customer_dim.parquet"))
    assert segments.count() == customers.select("customer_id").distinct().count()
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= set(range(5))


def test_identity_groups_on_dirty_customers_match_union_find(spark):
    customers = spark.read.parquet(os.path.join(data_dir("odd"), "customer_dim.parquet"))
    rows = customers.select("customer_id", "email").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(("id", r.customer_id))
        if r.email is not None:
            a, b = find(("id", r.customer_id)), find(("mail", r.email.strip().lower()))
            parent[a] = b
    groups = {}
    for r in rows:
        groups.setdefault(find(("id", r.customer_id)), set()).add(r.customer_id)
    expected = {}
    for members in groups.values():
        person = min(members, key=int)
        for m in members:
            expected[m] = (person, len(members))
    got = {r.customer_id: (r.person_id, r.group_size)
           for r in reports.identity_resolution(spark, data_dir("odd")).collect()}
    assert got == expected
