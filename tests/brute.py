"""Plain-Python readings of the envelope rules, used as brute-force references in tests."""

import json
import math
import re

NUMBER = re.compile(r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$")
DECLARED = {
    "num.txt": ["adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value", "footnote"],
    "pre.txt": ["adsh", "report", "line", "stmt", "inpth", "rfile", "tag", "version", "plabel"],
    "tag.txt": ["tag", "version", "custom", "abstract", "datatype", "iord", "crdr", "tlabel", "doc"],
}
INTS = {"num.txt": {"qtrs"}, "pre.txt": {"report", "line"}, "tag.txt": set()}
FLAGS = {"num.txt": set(), "pre.txt": {"inpth"}, "tag.txt": {"custom", "abstract"}}
DOUBLES = {"num.txt": {"value"}, "pre.txt": set(), "tag.txt": set()}


def members(content: bytes):
    """Members of a readable file as {name: value}, or None if unreadable."""
    try:
        obj = json.loads(content.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def number(text):
    return float(text) if text is not None and NUMBER.match(text) else None


def typed_rows(path, name, body):
    """(typed rows keyed by line_no, quarantined line_nos) of one member."""
    lines = [x for x in body.strip().split("\n") if x.strip() != ""]
    if not lines:
        return {}, set()
    header = [f.strip() for f in lines[0].split("\t")]
    n = len(header)
    cols = DECLARED[name]
    typed, bad = {}, set()
    for i, line in enumerate(lines[1:], start=2):
        fields = line.split("\t")
        row, reject = {}, False
        for j, c in enumerate(cols):
            raw = fields[j].strip() if j < n and j < len(fields) else ""
            v = raw if raw != "" else None
            if c in INTS[name]:
                d = number(v)
                if d is not None and math.isinf(d):
                    reject = True
                elif d is not None and not math.isnan(d) and not (-2147483648 <= math.trunc(d) <= 2147483647):
                    reject = True
                v = math.trunc(d) if d is not None and not math.isnan(d) and not math.isinf(d) else None
            elif c in DOUBLES[name]:
                v = number(v)
            elif c in FLAGS[name]:
                v = None if v is None else v.lower() in ("true", "1", "yes", "t", "y")
            row[c] = v
        if reject:
            bad.add(i)
        else:
            typed[i] = row
    return typed, bad
