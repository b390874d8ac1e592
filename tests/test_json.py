"""JSON bodies are classified as one whole value or not, alike in Spark and Python."""

from newsflow.functions.jsonx import with_json, with_kind
from newsflow.functions.summarizers import parse_reply

# Made-up bodies and the kind of their one JSON value, or None.
BODIES = {
    '{"summary_text": "a"}\n': "object", ' \t\r\n{"a": 1} ': "object", '{"a": 1} {"x": 1}': None,
    '12 percent growth': None, 'null and void': None, 'true story': None, '{"a": 1, "a": 2}': "object",
    '': None, ' ': None, '1,2': None, '1],[2': None, '[1, 2]': "array", 'null': "null", '"x"': "string",
    '12': "number", 'false': "boolean", '{"a": 1': None, 'NaN': None, '{}': "object", '\ufeff{}': None,
    '{"a": 1},': None,
}


def test_whole_values(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES] + [(None,)], "body string")
    found = {r.body: r.kind for r in with_kind(with_json(rows, "body", "v"), "v", "kind").collect()}
    assert found == {**BODIES, None: None}


def test_python_agrees():
    for body, kind in BODIES.items():
        assert (parse_reply(body)[0] == "not_json") == (kind is None), body
