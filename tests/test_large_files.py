"""Large upload files against a plain JSON reader, cut at every place.

The file contents are made up; several are broken on purpose.
"""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import envelope, largefiles
from ledgerline.plans import queries
from tests.conftest import envelopes

NESTED = {"num.txt": "inner", "x": [1, {"num.txt": None}]}
FILES = [
    ("plain", {"num.txt": "adsh\ttag\r\n\"a\"\tC:\\new\\\n\n\nlast", "readme.htm": "<p>{\"a\": 1}</p>", "n": 3.5, "z": None}),
    ("pretty", json.dumps({"sub.txt": "é\n日本\n😀\n", "o": NESTED, "e": "", "t": True, "l": [1]}, indent=2)),
    ("escaped", '{"a\\u002etxt": "x\\u000ay\\u000A\\\\n\\\\\\n\\ud83d\\ude00", "s": "\\/"}'),
    ("repeated", '{"a": "first\\nvalue", "b": "x", "a": 5, "b": "last\\n"}'),
    ("spaces", ' \r\n\t{"a":"b"} \n'),
    ("truncated", '{"num.txt": "a\\nb'), ("after", '{"a": "b"} {}'), ("array", '["a"]'), ("empty", ""), ("quote", "{'a': 'b'}"),
    ("control", '{"a": "x\ny"}'), ("escape", '{"a": "\\x"}'), ("half", '{"a": "\\u12"}'), ("comma", '{"a": "b",}'),
    ("utf8", b'{"a": "\xff"}'), ("nothing", "{}"), ("end", '{"a": "b", "c": {"d": "e"}'),
]


def plain(content):
    data = json.dumps(content) if isinstance(content, dict) else content
    try:
        found = json.loads(data.decode() if isinstance(data, bytes) else data)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1 << 20])
def test_lines_do_not_depend_on_the_cuts(spark, size):
    sliced = largefiles.member_slices(envelopes(spark, FILES), size).cache()
    expected = {(path, name, i + 1, line) for path, content in FILES for name, body in (plain(content) or {}).items()
                if isinstance(body, str) and body for i, line in enumerate(body.split("\n"))}
    found = [tuple(r) for r in largefiles.slice_lines(sliced).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    unreadable = {r.path for r in sliced.filter("kind = 'unreadable'").collect()}
    assert unreadable == {path for path, content in FILES if plain(content) is None}
    sliced.unpersist()


def test_random_texts_survive_any_cut():
    rng = random.Random(8)
    for _ in range(400):
        body = "".join(rng.choice(["\\", "\n", "n", "u000a", '"', "é", "😀", "\t"]) for _ in range(rng.randrange(30)))
        data = memoryview(json.dumps({"a": body}, ensure_ascii=rng.random() < 0.5).replace("\\n", rng.choice(["\\n", "\\u000A"])).encode())
        # The replacement above may also have changed an escaped backslash before an n.
        body = json.loads(bytes(data))["a"]
        kind, start, end = largefiles.outline(data)["a"]
        lines = []
        for first, text in largefiles.slices(data, start, end, rng.randrange(1, 9)):
            assert first == len(lines) + 1
            lines += json.loads(b'"%s"' % text).split("\n")
        assert lines == (body.split("\n") if body else [])


def test_both_readers_of_whole_files_agree(spark, monkeypatch):
    files = envelopes(spark, FILES)

    def rows():
        return sorted((r.path, r.readable, [tuple(m) for m in r.members]) for r in envelope.parse_envelopes(files).collect())

    native = rows()
    monkeypatch.setattr(envelope, "NATIVE_BYTES", -1)
    assert rows() == native


def test_one_large_member_is_read_by_many_tasks(spark, data_dir):
    lines = queries.large_envelope_lines(spark, f"{data_dir}/sf0.01")
    tasks = lines.filter("member = 'num.txt'").groupBy("path", F.spark_partition_id().alias("task")).count()
    assert tasks.groupBy("path").count().agg(F.max("count")).first()[0] > 1


def test_a_task_holds_one_file_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows])})

    files = envelopes(spark, FILES).coalesce(1)
    with largefiles.one_file_at_a_time(spark):
        assert {r.n for r in files.mapInArrow(sizes, "n long").collect()} == {1}
    assert {r.n for r in files.mapInArrow(sizes, "n long").collect()} == {len(FILES)}
