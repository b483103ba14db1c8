"""Register XML members to rows and rejects: the keep rules, typing and member-level rejection."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest
from firmpanel.sources import members, xml_records
from xml_fixtures import T0, doc, member_body, members_frame

ARCHIVE = "data-10012024-structure-10082018.zip"


def test_records_leave_a_task_before_a_large_batch_is_parsed_whole(monkeypatch):
    bodies = [member_body(*[doc(inn=f"02000000{i:02d}")] * 20) for i in range(10)] + [None]
    names = pa.array([f"m{i}.xml" for i in range(11)])
    batch = pa.record_batch([names, names, pa.array([T0] * 11, pa.timestamp("us")), pa.array(bodies, pa.binary())],
                            names=["archive", "member", "received_at", "body"])
    monkeypatch.setattr(members, "PARSED_BYTES", 2 * len(bodies[0]))
    found = list(members._parse_batches(iter([batch])))
    assert [len(b) for b in found] == [2, 2, 2, 2, 2, 1]
    rows = pa.Table.from_batches(found).to_pylist()
    assert [r["member"] for r in rows] == names.to_pylist() and [r["parsed"] for r in rows] == [True] * 10 + [False]
    assert [{x["inn"] for x in r["records"]} for r in rows[:10]] == [{f"02000000{i:02d}"} for i in range(10)]


def test_a_large_member_is_parsed_in_little_memory():
    body = member_body(*[doc(inn=f"{i:010d}") for i in range(20_000)])
    batch = pa.record_batch([pa.array(["m"]), pa.array(["m"]), pa.array([T0], pa.timestamp("us")), pa.array([body], pa.binary())],
                            names=["archive", "member", "received_at", "body"])
    tracemalloc.start()
    found = list(members._parse_batches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * len(body)
    assert [r["inn"] for r in found[0].column("records")[0].as_py()] == [f"{i:010d}" for i in range(20_000)]


def test_members_reach_the_parser_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([*(batch.column(i).slice(0, 1) for i in range(3)), pa.array([True]), pa.array([str(batch.column(3).nbytes)]),
                                   pa.nulls(1, pa.list_(members._ARROW_RECORD))], names=members.PARSED_MEMBER_SCHEMA.names)

    monkeypatch.setattr(members, "_parse_batches", sizes)
    frame = members_frame(spark.newSession(), [(ARCHIVE, f"m{i}.xml", T0, bytes(1 << 20)) for i in range(20)]).coalesce(1)
    found = [int(r.error) for r in members.parse_members(frame).collect()]
    assert sum(found) >= 20 << 20 and max(found) < 6 << 20


def test_only_elements_below_the_root_are_records():
    # Made up for the test: a root that has the name of a record and holds two.
    root = "<Документ ВидСубМСП='9'><Документ ВидСубМСП='1'/><Документ ВидСубМСП='2'/></Документ>"
    assert [r["kind"] for r in xml_records.read_records(root.encode())[0]] == ["1", "2"]
