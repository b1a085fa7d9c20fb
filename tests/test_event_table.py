"""The event table keeps keys that the fixed schema lacks."""

import json
import re

from ledgerline.functions.schema import EVENT_COLUMNS
from ledgerline.plans import tables
from ledgerline.sources import event_table
from ledgerline.sources.events import parse_event_lines
from tests.helpers import assert_same_rows, bag

# Lines made up for the test: spaces, escapes, repeated keys, numbers in odd forms, text after the object.
ODD = ['{"\\u0061 B": 1.50, "a B": "x\\n y", "n": {"k 1" : [1, 2.0e3 ], "k 1":"a \\" b"}}', '{"Channel":"web","channel":null,"x":true}',
       '{"big":123456789012345678901234567890.10,"e":1E5,"neg":-0.0,"text":"null","number":"1"}', '{"amount":1,"amount":2,"":" "}',
       '{"odd":["a\\\\\\"1", 7, "\\\\", "\\u00011", "\\u0022"],"s":"\\\\1 \\"2\\"","p":1.50,"deep":{"a":[{"b":-1.0}]}}', '{"a":1} {}', '[{"a":1}]', "", "{}", '{"list":[ "\\u0041 \\\\", {} , [ ] ],"é":"é"}']


class Written(str):
    """A number as its line writes it."""


def expected_rows(lines):
    """Brute force over Python's JSON parser; nested values are found in the text by their parser's end."""
    scan = json.JSONDecoder()
    out = []
    for row in lines:
        line = row.line.strip()
        try:
            pairs = json.loads(line, parse_int=Written, parse_float=Written, object_pairs_hook=list) if line.startswith("{") else None
        except ValueError:
            continue
        if pairs is None:
            continue
        held, at = {}, 1
        for _ in pairs:
            at = re.compile(r"[\s,]*").match(line, at).end()
            key, at = scan.raw_decode(line, at)
            at = re.compile(r"\s*:\s*").match(line, at).end()
            value, end = scan.raw_decode(line, at)
            text, at = line[at:end], end
            kind = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}.get(type(value), "number")
            if kind in ("object", "array"):
                text = "".join(part if part.startswith('"') else "".join(part.split()) for part in re.split(r'("(?:[^"\\]|\\.)*")', text))
            held[key] = (kind, None if kind == "null" else value if kind == "string" else text)
        out += [(row.sourceFile, row.lineNo, key, *value) for key, value in held.items() if key not in EVENT_COLUMNS]
    return out


def test_new_keys_equal_brute_force(spark, data_dir, scratch):
    lines = tables.arrivals(spark, str(data_dir / "sf0.001"))
    lines = lines.unionByName(spark.createDataFrame([("zz", i, line) for i, line in enumerate(ODD)], lines.schema)).cache()
    first, rest = lines.where("sourceFile < 'data/arrivals/events-00010'"), lines.where("sourceFile >= 'data/arrivals/events-00010'")
    early = event_table.ingest_with_new_keys(first, scratch)
    files = set(early.inputFiles())
    table = event_table.ingest_with_new_keys(rest, scratch)
    assert files and files < set(table.inputFiles())
    assert_same_rows(event_table.new_key_values(table).collect(), expected_rows(lines.collect()))

    again = event_table.ingest_with_new_keys(lines, scratch)
    assert bag(again.drop("newKeys").collect()) == bag(table.drop("newKeys").collect())
    fields = [*EVENT_COLUMNS, "ts", "date"]
    parsed = parse_event_lines(lines, keep=("sourceFile", "lineNo")).join(table, ["sourceFile", "lineNo"], "left_semi")
    assert bag(table.select(*fields).collect()) == bag(parsed.select(*fields).collect())
    assert table.select(*fields).dtypes == parsed.select(*fields).dtypes
