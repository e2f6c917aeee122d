"""Upload files of any size: one look at their structure, then many tasks for their text.

A file is one JSON object whose string values can hold hundreds of megabytes.
One task runs over the file once, checks it, and finds where each member begins
and ends.  It hands the large texts on as slices of whole lines, still escaped,
each with the number of its first line.  Decoding, splitting and all that follows
then happens slice by slice, wherever there is room, and does not depend on where
the slices were cut.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgerline
from ledgerline.functions import jsonvalue as J

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(ledgerline)

# Bytes of escaped text after which a slice ends with its line.
SLICE_BYTES = 1 << 20

UP_TO_QUOTE = re.compile(rb'[^"]*+"')
STRING = re.compile(rb'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"')
BREAK = re.compile(rb"\\(?:n|u000[aA])")


class Fields(list):
    """The names and values of a JSON object in order."""


def is_utf8(data: memoryview) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for start in range(0, len(data), SLICE_BYTES):
            decoder.decode(data[start:start + SLICE_BYTES])
        decoder.decode(b"", True)
    except UnicodeDecodeError:
        return False
    return True


def outline(data: memoryview) -> dict[str, tuple[str, int, int]] | None:
    """Kind and place of the text of each member, the last one of a name; None if the file is not one JSON object.

    All strings are taken out first, and numbers put in their place.  What is left is small enough for an
    ordinary JSON reader.
    """
    if not is_utf8(data):
        return None
    strings: list[tuple[int, int]] = []
    rest: list[bytes] = []
    at = 0
    while quote := UP_TO_QUOTE.match(data, at):
        string = STRING.match(data, quote.end())
        if not string:
            return None
        rest += [quote[0], b'%d"' % len(strings)]
        strings.append((quote.end(), string.end() - 1))
        at = string.end()
    rest.append(bytes(data[at:]))
    try:
        # Not every number fits an int; only its kind matters.
        found = json.loads(b"".join(rest).decode(), object_pairs_hook=Fields, parse_int=float)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, Fields):
        return None
    members = {}
    for name, value in found:
        start, end = strings[int(name)]
        place = strings[int(value)] if isinstance(value, str) else (0, 0)
        kind = ("string" if isinstance(value, str) else "object" if isinstance(value, Fields)
                else "array" if isinstance(value, list) else "boolean" if isinstance(value, bool)
                else "null" if value is None else "number")
        name = json.loads(b'"%s"' % bytes(data[start:end]))
        members.pop(name, None)
        members[name] = (kind, *place)
    return members


def backslashes(data: memoryview, start: int, end: int) -> int:
    """How many backslashes stand right before `end`."""
    at = end
    while at > start and data[at - 1] == 0x5C:
        at -= 1
    return end - at


def slices(data: memoryview, start: int, end: int, size: int) -> Iterator[tuple[int, bytes]]:
    """(number of the first line, escaped text) of slices of whole lines; an empty text has none."""
    line = 1
    while start < end or line > 1:
        at = BREAK.search(data, min(start + size, end), end)
        # After an odd number of backslashes, the last one belongs to the one before it.
        while at and backslashes(data, start, at.start()) % 2:
            at = BREAK.search(data, at.start() + 1, end)
        text = bytes(data[start:at.start() if at else end])
        yield line, text
        if not at:
            return
        escapes = text.replace(b"\\\\", b"")
        line += 1 + escapes.count(b"\\n") + escapes.count(b"\\u000a") + escapes.count(b"\\u000A")
        start = at.end()


@contextmanager
def one_file_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Python tasks that start meanwhile get their rows one by one, so that they never hold several files."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def member_slices(files: DataFrame, size: int = SLICE_BYTES) -> DataFrame:
    """(path, member, kind, first_line, slice): every string member in slices, one row for any other member.

    A file that is not one JSON object in UTF-8 has a single row of the kind
    'unreadable', whatever its first part looks like.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(*values) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.string(),) * 3 + (pa.int32(), pa.binary()))],
                ["path", "member", "kind", "first_line", "slice"])

        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer() or b"")
                members = outline(data)
                if members is None:
                    yield row(path, None, "unreadable", None, None)
                for name, (kind, start, end) in (members or {}).items():
                    if start == end:
                        yield row(path, name, kind, None, None)
                    for first, text in slices(data, start, end, size) if start < end else ():
                        yield row(path, name, kind, first, text)

    return files.select("path", "content").mapInArrow(
        run, "path string, member string, kind string, first_line int, slice binary")


def slice_lines(sliced: DataFrame) -> DataFrame:
    """(path, member, line_no, line) for every line; the slices of one member are decoded by many tasks."""
    spread = sliced.filter("slice is not null").repartition("path", "member", "first_line")
    text = F.get(F.from_json(F.concat(F.lit('["'), F.col("slice").cast("string"), F.lit('"]')), "array<string>", J.STRICT), 0)
    return (spread.select("path", "member", "first_line", F.posexplode(F.split(text, "\n", -1)).alias("place", "line"))
            .select("path", "member", (F.col("first_line") + F.col("place")).alias("line_no"), "line"))


def whole_members(files: DataFrame, schema: str) -> DataFrame:
    """Files with all their members in one row, for files beyond the size that Spark's own reader takes.

    `schema` is that of (path, modification_time, length, readable, members).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.string()) for n in ("member", "kind", "body")]))
        for batch in batches:
            for i, content in enumerate(batch.column(3)):
                data = memoryview(content.as_buffer() or b"")
                members = outline(data)
                found = [{"member": name, "kind": kind,
                          "body": json.loads(b'"%s"' % bytes(data[a:b])).encode("utf-8", "replace").decode()
                          if kind == "string" else None} for name, (kind, a, b) in (members or {}).items()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns[:3], pa.array([members is not None]), pa.array([found], kind)],
                    ["path", "modification_time", "length", "readable", "members"])

    return files.select("path", "modification_time", "length", "content").mapInArrow(run, schema)
