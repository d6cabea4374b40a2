"""Property test: body decoding agrees with a strict JSON parser."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tests.envelopes import envelope
from tidewire.functions.json import decode_objects

scalars = st.one_of(st.none(), st.booleans(), st.integers(min_value=-2**70, max_value=2**70),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)), max_leaves=6)
documents = st.one_of(
    st.fixed_dictionaries({}, optional={"a": values, "n": values}),
    values)


@st.composite
def bodies(draw):
    text = json.dumps(draw(documents), ensure_ascii=draw(st.booleans()))
    damage = draw(st.sampled_from(["none", "none", "truncate", "prefix", "suffix", "spaces"]))
    if damage == "truncate" and len(text) > 1:
        text = text[:draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif damage == "prefix":
        text = draw(st.text(alphabet="abc :", min_size=1, max_size=3)) + text
    elif damage == "suffix":
        text = text + draw(st.text(alphabet="abc ,", min_size=1, max_size=3))
    elif damage == "spaces":
        text = " \n" + text + "\t "
    return text


def expected(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType())])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bodies(), min_size=40, max_size=40))
def test_objects_decode_like_a_strict_parser(spark, batch):
    rows = decode_objects(envelope(spark, batch), SCHEMA, keep=("offset",)).collect()
    got = {r["offset"]: r for r in rows}
    for i, body in enumerate(batch):
        doc = expected(body)
        assert (i in got) == (doc is not None), body
        if doc is None:
            continue
        a = doc.get("a")
        assert got[i]["a"] == (a if isinstance(a, str) else None), body
        n = doc.get("n")
        want_n = n if isinstance(n, int) and not isinstance(n, bool) and -2**63 <= n < 2**63 else None
        if isinstance(n, str) and n.isascii() and n.isdigit() and int(n) < 2**63:
            want_n = int(n)
        assert got[i]["n"] == want_n, body
