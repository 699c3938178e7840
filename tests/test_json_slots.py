"""The name-slot walk against a plain recursive search, on generated documents."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from chatpulse.functions import json_slots as js

KEYS = st.sampled_from(["channel", "name", "team", "streams", "featured", "x"])
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-5, 99), st.text("ab#é", max_size=3))
DOCS = st.recursive(SCALARS, lambda inner: st.one_of(
    st.lists(inner, max_size=3),
    st.lists(st.tuples(KEYS, inner), max_size=4)), max_leaves=25)


def render(node) -> str:
    """JSON text of a generated node; lists of (key, value) tuples are objects (keys may repeat)."""
    if isinstance(node, list) and node and all(isinstance(x, tuple) for x in node):
        return "{" + ",".join(json.dumps(k) + ":" + render(v) for k, v in node) + "}"
    if isinstance(node, list):
        return "[" + ",".join(render(v) for v in node) + "]"
    return json.dumps(node, ensure_ascii=False)


def recursive_names(node, inside=False):
    out = []
    if isinstance(node, list) and node and all(isinstance(x, tuple) for x in node):
        for k, v in node:
            if inside and k == "name":
                out.append(render(v))
            out.extend(recursive_names(v, inside or k == "channel"))
    elif isinstance(node, list):
        for v in node:
            out.extend(recursive_names(v, inside))
    return out


@settings(max_examples=300, deadline=None)
@given(DOCS)
def test_walk_matches_recursive_search(doc):
    text = render(doc)
    got = [j for _, _, j in js.name_slots(js.parse_document(text))]
    # The walk keeps each name's text as written, repeated keys included.
    assert got == recursive_names(doc)


def test_malformed_and_missing_bodies():
    import pandas as pd
    out = js.directory_slots(pd.Series(['{"a": 1} tail', None, "NaN", '{"channel": {"name": "x"}}']))
    assert list(out["status"]) == [js.MALFORMED_BODY, js.MISSING_BODY, js.MALFORMED_BODY, js.OK]
    assert out["slots"][3] == [{"name": "x", "is_string": True, "json": '"x"'}]


def test_repeated_keys_keep_their_text():
    text = '{"channel": {"name": {"channel": null, "channel": null}}}'
    assert js.name_slots(js.parse_document(text)) == [('{"channel":null,"channel":null}', False,
                                                       '{"channel":null,"channel":null}')]


def test_deep_documents():
    import pandas as pd

    from chatpulse.functions.json_slots import directory_slots
    for depth in (1_200, 60_000):
        deep = "[" * depth + "7.50" + "]" * depth
        body = '{"a":' + deep + ',"channel":{"name":' + deep + '}}'
        found = directory_slots(pd.Series([body, body + "x", body[:-1]]))
        assert found["status"].tolist() == ["ok", "malformed_body", "malformed_body"]
        assert found["slots"][0] == [{"name": deep, "is_string": False, "json": deep}]


def test_both_parsers_agree():
    import pytest

    from chatpulse.functions.json_slots import parse_document, parse_nested
    for body in ('{"a": [1, 2.50, -0, 1e3, true, false, null, "x\\u00e9\\n"], "a": {}, "b": [[], {"c": "d"}]}', " 7 ", '""', "[ ]"):
        assert parse_nested(body) == parse_document(body)
    for body in ("", "[1,]", '{"a":1,}', "{1:2}", "[1 2]", "01", "NaN", "[1}", '{"a" 1}', '"x', "[", "1 1", "tru", "-", '"a\nb"'):
        for parse in (parse_nested, parse_document):
            with pytest.raises(ValueError):
                parse(body)
