"""json_to_rows against a plain-Python reading of every response body."""

import json

import pytest

from fareline import jobs


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (dict, list)):
        return value
    return value


def _strict(constant):
    raise ValueError(constant)


def expected_rows(rid, body):
    if body is None:
        return [(rid, None, None)]
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: ("obj", p), parse_constant=_strict)
    except ValueError:
        return [(rid, None, None)]
    if not (isinstance(pairs, tuple) and pairs[0] == "obj") or not pairs[1]:
        return [(rid, None, None)]
    last = {}
    for k, v in pairs[1]:
        last[k] = v
    return [(rid, k, v) for k, v in last.items()]


def _plain(v):
    if isinstance(v, tuple) and v and v[0] == "obj":
        return {k: _plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_rows_match_python(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    bodies = spark.read.parquet(f"{data_dir}/api_responses.parquet").select("response_id", "body").collect()
    want = {}
    for r in bodies:
        for rid, k, v in expected_rows(r.response_id, r.body):
            want[(rid, k)] = _plain(v)
    got = {(r.response_id, r.key): r.value for r in jobs.json_to_rows(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        text = got[key]
        if value is None:
            assert text is None, key
        elif isinstance(value, bool):
            assert text == ("true" if value else "false"), key
        elif isinstance(value, str):
            assert text == value, key
        elif isinstance(value, (dict, list)):
            assert json.loads(text) == value, key
        else:
            assert float(text) == float(value), key
