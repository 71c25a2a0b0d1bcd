"""Parsers against plain-Python versions of the same rules, on generated text."""

import datetime as dt
import random
import re
from decimal import MAX_EMAX, MIN_EMIN, Decimal, InvalidOperation, localcontext

from pyspark.sql import functions as F

from fareline.functions import coerce_timestamp, decimal_number

BLANKS = " \t\r\n"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def python_int(text):
    """('null' | 'error' | int) by the integer rules."""
    if text is None:
        return "null"
    t = text.strip(BLANKS)
    if not NUMBER.fullmatch(t):
        return "null"
    with localcontext() as ctx:
        ctx.prec, ctx.Emax, ctx.Emin = 200, MAX_EMAX, MIN_EMIN
        try:
            d = Decimal(t)
        except InvalidOperation:
            return "null"
        if d != d.to_integral_value():
            return "error"
        if abs(d) >= Decimal(10) ** 20:
            return "null"
        n = int(d)
    return n if -(2**63) <= n < 2**63 else "null"


def python_timestamp(text):
    if text is None:
        return None
    t = text.strip(BLANKS)
    if not STAMP.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def number_texts(rng, n):
    """Number-like texts generated for the test."""
    alphabet = "0123456789" * 3 + "+-.eE .x"
    out = [None, "", " ", "nan", "1e2", "-0.0", "9223372036854775807", "9223372036854775808",
           "0e046", "1e-30", "100e-2", "150e-2", "1.0000000000000000001", "1.5e1", "12e-1", "1e99999",
           "-0.000e-99999", "00000000000000000000000000000000000000012", "1." + "0" * 40]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))))
    return out


def stamp_texts(rng, n):
    """Timestamp-like texts generated for the test, some deliberately damaged."""
    out = [None, "", "2024-02-29 12:00:00", "2023-02-29 12:00:00", " 2024-01-01 00:00:00"]
    for _ in range(n):
        y, mo, d = rng.randint(1999, 2027), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
        if rng.random() < 0.2:
            i = rng.randrange(len(text))
            text = text[:i] + rng.choice("T.:/ 9") + text[i + 1 :]
        out.append(text)
    return out


def test_integer_rules(spark):
    rng = random.Random(7)
    texts = number_texts(rng, 3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, s string")
    n = decimal_number("s")
    def outcome(r):
        if r.d is None:
            return "null"
        if not r.whole:
            return "error"
        return "null" if r.v is None else r.v

    rows = df.select("i", n.alias("d")).select(
        "i", "d", (F.col("d") == F.floor("d")).alias("whole"), F.col("d").try_cast("bigint").alias("v")
    )
    got = {r.i: outcome(r) for r in rows.collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_int(t), t


def test_timestamp_rules(spark):
    rng = random.Random(11)
    texts = stamp_texts(rng, 3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, s string")
    got = {r.i: r.t for r in df.select("i", coerce_timestamp("s").alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_timestamp(t), t


def json_bodies(rng, n):
    """Response bodies generated for the test."""
    keys = ["a", "A", " a", "b", "é", "k\\u00e9", "x y", "n"]
    values = ['1', '-2', '0.25', 'true', 'false', 'null', '"s"', '"caf\\u00e9"', '{"z": [1, {"q": null}]}', '[]', '{}']
    out = []
    for i in range(n):
        pairs = [f'"{rng.choice(keys)}": {rng.choice(values)}' for _ in range(rng.randint(0, 5))]
        body = "{" + ", ".join(pairs) + "}"
        if rng.random() < 0.1:
            body = body[: rng.randint(0, len(body))]
        out.append((i, body))
    return out


def python_entries(body):
    import json

    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return [(None, None)]
    if not isinstance(pairs, tuple) or not pairs[1]:
        return [(None, None)]

    def plain(v):
        if isinstance(v, tuple):
            return {k: plain(x) for k, x in v[1]}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return v

    last = {}
    for k, v in pairs[1]:
        last[k] = plain(v)
    return list(last.items())


def test_json_rows_rules(spark):
    import json

    from fareline.operators.responses import json_to_rows

    rng = random.Random(5)
    bodies = json_bodies(rng, 1500)
    df = spark.createDataFrame(bodies, "response_id long, body string")
    got = {}
    for r in json_to_rows(df).collect():
        got.setdefault(r.response_id, {})[r.key] = r.value
    for rid, body in bodies:
        want = python_entries(body)
        assert set(got[rid]) == {k for k, _ in want}, body
        for k, v in want:
            text = got[rid][k]
            if v is None:
                assert text is None, body
            elif isinstance(v, bool):
                assert text == str(v).lower(), body
            elif isinstance(v, str):
                assert text == v, body
            elif isinstance(v, (dict, list)):
                assert json.loads(text) == v, body
            else:
                assert float(text) == v, body
