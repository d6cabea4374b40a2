"""Decoding of message bodies that are meant to be UTF-8 JSON.

Bodies arrive as bytes.  A body decodes only when its bytes are valid UTF-8 and
the whole text, less surrounding white space, is one JSON value of the expected
shape.  Each body is parsed once, followed by a closing element that no body can
know; a second value or other text behind the first one so never goes unnoticed.
Members keep their JSON type while they are parsed, which tells ``5`` from ``"5"``.
All checks are JVM expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space that JSON allows around a value.
JSON_WHITESPACE = " \t\r\n"

# Parser options that make Spark's JSON reader follow the JSON grammar.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# The name of the closing element, new in every process.
_END = f"end_{uuid.uuid4().hex}"

DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value: Column | str) -> Column:
    """The body's bytes taken as text, without validation."""
    return _col(value).cast("string")


def is_utf8(text: Column) -> Column:
    """True when the text's bytes are valid UTF-8."""
    return F.is_valid_utf8(text)


def _followed_by(text: Column, end: str, element: T.DataType) -> Column:
    """The text's value and the closing element as an array; NULL when malformed."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{end}]")), T.ArrayType(element), STRICT_JSON_OPTIONS)


def _object_pair(text: Column, schema: T.StructType) -> Column:
    closed = T.StructType([*schema.fields, T.StructField(_END, T.BooleanType())])
    return _followed_by(text, f'{{"{_END}":true}}', closed)


def _is_object(pair: Column) -> Column:
    return F.coalesce((F.size(pair) == 2) & F.get(pair, F.lit(0)).isNotNull() & F.get(pair, F.lit(1))[_END], F.lit(False))


def _array_pair(text: Column) -> Column:
    return _followed_by(text, f'["{_END}"]', T.ArrayType(T.VariantType()))


def _is_array(pair: Column) -> Column:
    end = F.try_variant_get(F.get(F.get(pair, F.lit(1)), F.lit(0)), "$", "string")
    return F.coalesce((F.size(pair) == 2) & F.get(pair, F.lit(0)).isNotNull() & (end == _END), F.lit(False))


def _parsed_type(declared: T.DataType) -> T.DataType:
    """Leaves are parsed as VARIANT, which keeps their JSON type."""
    if isinstance(declared, T.StructType):
        return T.StructType([T.StructField(f.name, _parsed_type(f.dataType)) for f in declared.fields])
    return declared if isinstance(declared, T.ArrayType) else T.VariantType()


def typed(member: Column, declared: T.DataType) -> Column:
    """A parsed member as ``declared``, NULL when it is missing or of another type.

    Text comes from JSON strings only.  Integers come from JSON integers and
    from strings of decimal digits, when they fit the type.
    """
    if isinstance(declared, T.StructType):
        return F.struct(*[typed(member[f.name], f.dataType).alias(f.name) for f in declared.fields])
    if isinstance(declared, T.ArrayType | T.VariantType):
        return member
    kind, text = F.schema_of_variant(member), F.try_variant_get(member, "$", "string")
    if isinstance(declared, T.StringType):
        return F.when(kind == "STRING", text)
    is_integer = (kind == "BIGINT") | ((kind == "STRING") & text.rlike(DIGITS))
    return F.when(is_integer, text.try_cast(declared))


def element_member(element: Column | str, name: str, declared: T.DataType) -> Column:
    """Member ``name`` of an array element, as :func:`typed`; NULL when the element is not an object."""
    return typed(F.try_variant_get(_col(element), f"$.{name}", "variant"), declared)


def is_object_element(element: Column | str) -> Column:
    """True for an array element that is a JSON object."""
    return F.startswith(F.schema_of_variant(_col(element)), F.lit("OBJECT"))


def keep_repeated_names(df: DataFrame) -> None:
    """Makes the session read a nested object that repeats a name, taking the last of its values.

    Otherwise Spark refuses the member or array that holds such an object.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_objects(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = (), value: str = "value") -> DataFrame:
    """One row per body that is a JSON object: ``keep`` columns plus the declared fields, as :func:`typed`.

    Extra fields are ignored, and of a repeated name the last counts.  A field
    declared as a struct is a struct of NULLs when the member is no object; one
    declared as an array of VARIANT is NULL when the member is no array.

    The body is parsed once, in its own projection; a generator then drops the
    bodies that are not objects.  (A plain filter would let the optimizer copy
    the parse into the pushed-down condition and parse twice.)
    """
    keep_repeated_names(df)
    parsed = (df.select(*keep, body_text(value).alias("__text"))
              .select(*keep, "__text", _object_pair(F.col("__text"), _parsed_type(schema)).alias("__pair")))
    pair = F.col("__pair")
    return parsed.select(*keep, F.inline(F.when(is_utf8(F.col("__text")) & _is_object(pair),
                                                F.array(typed(F.get(pair, F.lit(0)), schema)))))


def decode_elements(df: DataFrame, keep: tuple[str, ...] = (), value: str = "value") -> DataFrame:
    """One row per element of each body that is a JSON array: ``keep`` columns, ``pos`` from 0 and the VARIANT ``e``.

    Of a repeated name in an object the last counts.
    """
    keep_repeated_names(df)
    parsed = (df.select(*keep, body_text(value).alias("__text"))
              .select(*keep, "__text", _array_pair(F.col("__text")).alias("__pair")))
    pair = F.col("__pair")
    return parsed.select(*keep, F.posexplode(F.when(is_utf8(F.col("__text")) & _is_array(pair),
                                                    F.get(pair, F.lit(0)))).alias("pos", "e"))


def string_fields(*names: str) -> T.StructType:
    """A schema whose named fields are all text."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def checked_objects(df: DataFrame, names: tuple[str, ...], keep: tuple[str, ...], value: str = "value") -> DataFrame:
    """One row per record: ``keep`` columns, ``ok`` (the body is a UTF-8 JSON object) and the named members as VARIANT.

    The generator keeps the optimizer from copying the parse.
    """
    keep_repeated_names(df)
    schema = T.StructType([T.StructField(n, T.VariantType()) for n in names])
    parsed = (df.select(*keep, body_text(value).alias("__text"))
              .select(*keep, "__text", _object_pair(F.col("__text"), schema).alias("__pair")))
    ok, body = is_utf8(F.col("__text")) & _is_object(F.col("__pair")), F.get("__pair", F.lit(0))
    return parsed.select(*keep, F.inline(F.array(F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"), *[body[n].alias(n) for n in names]))))


def misfit(member: Column, read: Column) -> Column:
    """True when a VARIANT member is neither missing nor null, and still could not be read."""
    return F.coalesce(F.schema_of_variant(member) != "VOID", F.lit(False)) & read.isNull()


def shape_reasons(df: DataFrame, shape: str, keep: tuple[str, ...], value: str = "value") -> DataFrame:
    """``keep`` columns plus ``reason``: why a body does not decode to ``shape`` ('object' or 'array'), or NULL.

    Reasons, first match wins: ``empty`` (no bytes), ``not_utf8``, ``not_json``
    (the trimmed text is not one JSON value) and ``wrong_shape`` (valid JSON of
    another shape).  The parse sits in its own projection; only bodies that
    fail it are parsed a second time, to tell the last two apart.
    """
    if shape not in ("object", "array"):
        raise ValueError(f"unknown shape {shape!r}")
    keep_repeated_names(df)
    t, pair = F.col("__text"), F.col("__pair")
    parse, fits = ((_object_pair(t, T.StructType([])), _is_object(pair)) if shape == "object"
                   else (_array_pair(t), _is_array(pair)))
    staged = (df.select(*keep, F.col(value).alias("__raw"), body_text(value).alias("__text"))
              .select(*keep, "__raw", "__text", parse.alias("__pair")))
    reason = (F.when(is_utf8(t) & fits, F.lit(None).cast("string"))
              .when(F.octet_length("__raw") == 0, F.lit("empty"))
              .when(~is_utf8(t), F.lit("not_utf8"))
              .when(_is_json_value(t), F.lit("wrong_shape"))
              .otherwise(F.lit("not_json")))
    return staged.select(*keep, reason.alias("reason"))


def _is_json_value(text: Column) -> Column:
    pair = _followed_by(text, f'"{_END}"', T.StringType())
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == _END), F.lit(False))
