"""Parsing delivered JSON file bodies inside the JVM.

A delivered body is well formed when, ignoring surrounding white space, it is
exactly one JSON array whose elements are all objects.  Spark's ``from_json``
stops after the first JSON value and ignores the rest, so on its own it would
accept ``[..] [..]`` or a JSON-lines file.  The body is therefore wrapped as
``[<body>,[<end mark>]]`` and parsed as an array of record arrays.  The end mark is
an object with a random text that no body can hold.  Whatever stands after
the body's array, be it another value, a bracket that closes the wrapper or
plain garbage, keeps the mark from being the second and last element.  An
element that is not an object fails the record schema.  Bare ``NaN`` / ``Infinity`` tokens are numbers;
single quotes, ``INF`` and leading plus signs are not JSON.

Fields are typed strictly by the record schema.  Each field is first read
as a VARIANT, which keeps the JSON type of the value (bare ``NaN`` included),
and then converted: a string field takes only JSON strings, an integer field
only JSON integers that fit, a double field any JSON number.  A missing key,
JSON ``null`` or a value of another JSON type (a quoted number, a number in a
string field, a boolean) becomes NULL in that field only.

The functions come in pairs: ``*_parse`` produces the raw parse (put it in
a column of its own), and ``*_ok`` / ``*_records`` read that column, so each
body is parsed once however many values are derived from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_STRINGS = r'"(?:[^"\\]++|\\.)*+"'
_ODD_NUMBERS = r"INF|(?<![eE])\+"
#: Field and text of the object that has to follow a body.
_END_FIELD, _END_TEXT = "_end_of_body", uuid.uuid4().hex
_END = f'{{"{_END_FIELD}":"{_END_TEXT}"}}'
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_KINDS = [*_INTEGER_KINDS, "FLOAT", "DOUBLE"]


def _wire(record: T.StructType) -> T.StructType:
    """The record schema with every field read as a VARIANT, and the end mark's field."""
    fields = [T.StructField(f.name, T.VariantType()) for f in record.fields]
    return T.StructType([*fields, T.StructField(_END_FIELD, T.StringType())])


def _standard(text: Column) -> Column:
    """``text``, or NULL if it has number tokens outside strings that only Spark's parser takes.

    Those are ``INF`` and numbers with a leading plus sign.  The strings are
    only taken out of texts that have such characters anywhere.
    """
    suspicious = text.contains("INF") | text.contains("+")
    odd = suspicious & F.regexp_replace(text, _STRINGS, '""').rlike(_ODD_NUMBERS)
    return F.when(~odd, text)


def _typed_field(value: Column, data_type: T.DataType) -> Column:
    kind = F.schema_of_variant(value)
    if isinstance(data_type, T.StringType):
        accepted = kind == "STRING"
    elif isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        accepted = kind.isin(*_INTEGER_KINDS)
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        accepted = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    else:
        accepted = F.lit(True)
    return F.when(accepted, F.try_variant_get(value, "$", data_type.simpleString()))


def typed_records(records: Column, record: T.StructType) -> Column:
    """Convert parsed records (fields as VARIANT) to ``record`` with the strict type rule."""
    return F.transform(records, lambda r: F.when(r.isNotNull(), F.struct(*[
        _typed_field(r[f.name], f.dataType).alias(f.name) for f in record.fields
    ])))


def array_parse(body: Column, record: T.StructType) -> Column:
    """Raw parse of a body expected to be one JSON array of ``record`` objects."""
    wrapped = F.concat(F.lit("["), _standard(body), F.lit(f",[{_END}]]"))
    return F.from_json(wrapped, T.ArrayType(T.ArrayType(_wire(record))), _JSON_OPTIONS)


def array_ok(parsed: Column) -> Column:
    """Whether an :func:`array_parse` result is exactly one array of objects."""
    first = F.element_at(parsed, 1)
    return F.coalesce(
        parsed.isNotNull()
        & (F.size(parsed) == 2)
        & (F.get(F.get(parsed, F.lit(1)), F.lit(0))[_END_FIELD] == _END_TEXT)
        & first.isNotNull()
        & F.forall(first, lambda r: r.isNotNull()),
        F.lit(False),
    )


def array_records(parsed: Column, ok: Column, record: T.StructType) -> Column:
    """The typed records of an :func:`array_parse` result, NULL when not well formed."""
    return F.when(ok, typed_records(F.element_at(parsed, 1), record))


def lines_parse(body: Column, record: T.StructType) -> Column:
    """Raw parse of a JSON-lines body: one parse per non-blank line."""
    lines = F.filter(F.split(body, r"\r?\n"), lambda line: ~line.rlike(r"^\s*$"))
    return F.transform(
        lines,
        lambda line: F.from_json(
            F.concat(F.lit("["), _standard(line), F.lit(f",{_END}]")), T.ArrayType(_wire(record)), _JSON_OPTIONS
        ),
    )


def lines_ok(parsed: Column) -> Column:
    """Whether every non-blank line is exactly one JSON object (and there is one at least)."""
    return F.coalesce(
        (F.size(parsed) > 0)
        & F.forall(
            parsed,
            lambda p: p.isNotNull() & (F.size(p) == 2) & F.element_at(p, 1).isNotNull() & (F.get(p, F.lit(1))[_END_FIELD] == _END_TEXT),
        ),
        F.lit(False),
    )


def lines_records(parsed: Column, ok: Column, record: T.StructType) -> Column:
    """The typed objects of a :func:`lines_parse` result, NULL when not well formed."""
    return F.when(ok, typed_records(F.transform(parsed, lambda p: F.element_at(p, 1)), record))
