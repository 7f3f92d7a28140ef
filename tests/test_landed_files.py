"""Landed files are read as lines, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tidemark.plans import load
from tidemark.sources.warehouse import Warehouse

RUN = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
HEADER = "customer_id,first_name,last_name,email,region,signup_date\n"


def put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_load_from_landed_files(spark, scratch):
    # Made-up customers and clicks.
    put(scratch, "customers/dt=1/new.csv", HEADER + '1,Ann,"A, B",a@x.org,East,2024/06/01\n2,Bo,C,b@x.org,West,2024-06-02\n')
    put(scratch, "customers/dt=1/notes.txt", "not data\n")
    put(scratch, "clicks/dt=1/hour=00/c.json",
        '{"event_id": "e1", "timestamp": "2024-07-01T10:00:00Z", "user_id": 1}\n\nbroken\n')
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    load.star_schema_load(wh, RUN, customer_files=os.path.join(scratch, "customers"),
                          click_files=os.path.join(scratch, "clicks"))
    assert {(r.customer_id, r.first_name) for r in wh.read("customer_dim").collect()} == {("1", "Ann"), ("2", "Bo")}
    assert [r.event_id for r in wh.read("click_facts").collect()] == ["e1"]
    assert [(r.line_no, r.reason) for r in wh.read("clickstream_rejects").collect()] == [(3, "json")]
