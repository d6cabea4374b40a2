"""Decoding rules for message bodies, integers and local times."""

from pyspark.sql import types as T

from tests.envelopes import envelope
from tidewire.functions.json import decode_objects, shape_reasons, string_fields
from tidewire.functions.times import integer_mean, local_text_to_epoch

# Bodies made up for the test: valid, odd and broken JSON.
BODIES = [
    '{"a": "x", "n": 5}',          # object
    '  {"a": "y"}  ',              # object with white space around it
    '{}',                          # empty object still decodes
    '{"a": "z"',                   # truncated
    '{"a": "x"} trailing',         # trailing text
    "{'a': 'x'}",                  # single quotes
    '{"n": NaN}',                  # not a JSON number
    '[{"a": "x"}]',                # array, not an object
    '"text"',                      # scalar
    '',                            # empty body
    b'{"a": "\xff\xfe"}',          # bytes that are not UTF-8
    'not json: {"a": 1}',          # plain text
    '{"a": "x"} {"a": "y"}',       # two values
    '{"a": "x"} junk}',            # trailing text that ends like an object
    '{"a": "x"},{"a": "y"}',       # two values with a comma
    'null',                        # JSON null
]


def test_only_json_objects_decode(spark):
    rows = decode_objects(envelope(spark, BODIES), string_fields("a"), keep=("offset",)).collect()
    assert sorted(r["offset"] for r in rows) == [0, 1, 2]


def test_shape_reasons(spark):
    got = {r["offset"]: r["reason"] for r in shape_reasons(envelope(spark, BODIES), "object", ("offset",)).collect()}
    assert got == {0: None, 1: None, 2: None, 3: "not_json", 4: "not_json", 5: "not_json", 6: "not_json",
                   7: "wrong_shape", 8: "wrong_shape", 9: "empty", 10: "not_utf8", 11: "not_json",
                   12: "not_json", 13: "not_json", 14: "not_json", 15: "wrong_shape"}


def test_array_shape_reasons(spark):
    bodies = ['[]', '[{"id": "1"}]', '{"id": "1"}', '[1,', '', '[] []']
    df = shape_reasons(envelope(spark, bodies), "array", ("offset",)).orderBy("offset")
    assert [r["reason"] for r in df.collect()] == [None, None, "wrong_shape", "not_json", "empty", "not_json"]


def test_integers_from_numbers_and_digit_strings(spark):
    bodies = ['{"n": 1772409786}', '{"n": "1772409786"}', '{"n": "N/A"}', '{"n": 1.5}', '{"n": "12a"}',
              '{"n": 99999999999999999999}', '{"n": null}', '{}', '{"n": -7}', '{"n": "-7"}',
              '{"n": "7\\n"}', '{"n": true}', '{"n": 7.0}', '{"n": [7]}']
    df = decode_objects(envelope(spark, bodies), T.StructType([T.StructField("n", T.LongType())]), keep=("offset",))
    got = [r["n"] for r in df.orderBy("offset").collect()]
    assert got == [1772409786, 1772409786, None, None, None, None, None, None, -7, None, None, None, None, None]


def test_text_comes_from_strings_only_and_odd_nested_members_keep_the_record(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("data", string_fields("b"))])
    bodies = ['{"a": 5, "data": {"b": "x"}}', '{"a": "5", "data": "x"}', '{"a": null, "data": [1]}',
              '{"a": {"b": 1}, "data": {"b": false}}', '{"a": "p", "a": "q", "data": {"b": "x", "b": "y"}}']
    df = decode_objects(envelope(spark, bodies), schema, keep=("offset",)).orderBy("offset")
    assert [(r.a, r.data.b) for r in df.collect()] == [(None, "x"), ("5", None), (None, None), (None, None), ("q", "y")]


def test_local_text_parses_strictly_at_the_offset(spark):
    df = spark.createDataFrame([("2026-03-05 15:20:44",), ("2026-02-30 25:61:00",), ("2026-3-2 7:48:30",),
                                ("unknown",), ("",), (None,), ("2026-03-02T08:03:49",)], "t string")
    got = [r[0] for r in df.select(local_text_to_epoch("t")).collect()]
    assert got == [1772695244, None, None, None, None, None, None]


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, -3), (1, -4), (2, None), (3, 7), (3, 8)], "g int, v bigint")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(integer_mean("v").alias("m")).collect()}
    assert got == {1: -3, 2: None, 3: 7}
