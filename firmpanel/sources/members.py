"""Register members to one row per member holding its raw records.

``parse_members`` runs the XML reader of ``xml_records`` over Arrow batches of members inside the
executors (``mapInArrow``). Each member becomes one row: ``parsed`` tells whether its body was
well-formed XML and ``records`` holds every record as raw attribute text. Keeping a member's
records together lets later steps accept or reject a member as a whole with ``exists`` and then
``posexplode`` it, with no shuffle.
"""

from __future__ import annotations

from itertools import accumulate, islice
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from firmpanel.session import in_small_batches
from firmpanel.sources.xml_records import RECORD_FIELDS, read_records

RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RECORD_FIELDS[:8]]
    + [T.StructField("has_license_number", T.BooleanType()),
       T.StructField("region", T.StringType()),
       T.StructField("main_okved", T.StringType()),
       T.StructField("other_okved", T.ArrayType(T.StringType()))]
)

PARSED_MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("parsed", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("records", T.ArrayType(RECORD_SCHEMA)),
])

_ARROW_RECORD = pa.struct(
    [pa.field(name, pa.string()) for name in RECORD_FIELDS[:8]]
    + [pa.field("has_license_number", pa.bool_()),
       pa.field("region", pa.string()),
       pa.field("main_okved", pa.string()),
       pa.field("other_okved", pa.list_(pa.string()))]
)


# Bodies whose records a task holds at a time.
PARSED_BYTES = 4 << 20

# Records held as Python objects, which take several times the memory of their XML, before they become Arrow columns.
RECORDS_AT_ONCE = 1000


def _columns(records: Iterator[dict]) -> pa.ChunkedArray:
    """The records of one member in Arrow's compact form."""
    pieces = [pa.array(piece, _ARROW_RECORD) for piece in iter(lambda: list(islice(records, RECORDS_AT_ONCE)), [])]
    return pa.chunked_array(pieces, _ARROW_RECORD)


def _parsed(members: pa.RecordBatch, found: list[tuple[pa.ChunkedArray | None, str | None]]) -> pa.RecordBatch:
    """The members with what ``read_records`` found in each."""
    ends = list(accumulate((len(records or ()) for records, _ in found), initial=0))
    pieces = [piece for records, _ in found if records is not None for piece in records.chunks]
    values = pa.concat_arrays(pieces) if pieces else pa.array([], _ARROW_RECORD)
    unread = pa.array([records is None for records, _ in found], pa.bool_())
    return pa.RecordBatch.from_arrays(
        [members.column("archive"), members.column("member"), members.column("received_at"),
         pc.invert(unread),
         pa.array([error for _, error in found], pa.string()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, pa.list_(_ARROW_RECORD), mask=unread)],
        names=["archive", "member", "received_at", "parsed", "error", "records"],
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse member by member; records leave once ``PARSED_BYTES`` of bodies are read, however large a batch is."""
    for batch in batches:
        start, size, found = 0, 0, []
        for end, value in enumerate(batch.column("body"), 1):
            body = pa.BufferReader(value.as_buffer() or b"")
            found.append(read_records(body, _columns))
            size += body.size()
            if size >= PARSED_BYTES or end == len(batch):
                yield _parsed(batch.slice(start, end - start), found)
                start, size, found = end, 0, []
                pa.default_memory_pool().release_unused()


def parse_members(members: DataFrame, parse_tasks: int | None = None) -> DataFrame:
    """One row per input member row: origin columns, ``parsed``, ``error`` and raw ``records``.

    Members are parsed where they are read. ``parse_tasks`` first spreads them over that many tasks by
    ``(archive, member)``, which suits tables stored in a few large row groups. By default the session
    setting ``firmpanel.parse.tasks`` applies, if there is one.
    """
    rows = members.select("archive", "member", F.col("received_at").cast("timestamp_ntz"), "body")
    parse_tasks = parse_tasks or int(members.sparkSession.conf.get("firmpanel.parse.tasks", "0"))
    if parse_tasks and not rows.isStreaming:
        rows = rows.repartition(parse_tasks, "archive", "member")
    return in_small_batches(rows).mapInArrow(_parse_batches, PARSED_MEMBER_SCHEMA)
