"""Decoding of captured response bodies: a JSON array of play objects per body.

Bodies are parsed once into Spark's ``VARIANT`` type, which keeps each JSON value's own type, so
every field can be checked strictly against the play schema: an integer field takes a JSON
integer in range, ``ppa`` any number, ``scoring`` true/false, a text field a JSON string and
``clock`` an object of integers. A value of the wrong JSON type is null in that field only, and is
reported as a type mismatch by the record splitter. Each element is first cast to a struct of
per-field variants (field names matched exactly), so every field is located once; all of it runs
as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructType

from downfield.schema import SOURCE_FIELDS

# Each source field as a variant, so one cast splits an element into its fields.
ELEMENT_FIELDS_TYPE = "struct<" + ",".join(f"`{name}`:variant" for name, _ in SOURCE_FIELDS) + ">"


BODY_END = "end-of-body"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_elements(body: Column | str) -> Column:
    """The body as ``array<variant>``; null unless the whole text is one valid JSON array."""
    # The parser accepts trailing text after a value. Read as the first of two elements, a body can
    # have nothing after it: whatever follows its array makes more elements, or leaves out the mark.
    wrapped = F.concat(F.lit("["), _col(body), F.lit(f',"{BODY_END}"]'))
    parts = F.try_parse_json(wrapped).try_cast("array<variant>")
    ends_well = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, F.lit(1)), "$", "string") == BODY_END)
    is_array = F.schema_of_variant(F.get(parts, F.lit(0))).startswith("ARRAY")
    return F.when(ends_well & is_array, F.get(parts, F.lit(0)).try_cast("array<variant>"))


def element_fields(element: Column | str) -> Column:
    """An element split into its 27 source fields, each still a variant; null unless the element
    is a JSON object. Unknown fields are dropped."""
    return F.try_variant_get(_col(element), "$", ELEMENT_FIELDS_TYPE)


def _kind(v: Column) -> Column:
    """JSON kind of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<..>,
    ARRAY<..>, VOID for JSON null; SQL null when the value is absent."""
    return F.schema_of_variant(v)


def _typed(v: Column, sql_type: str) -> Column:
    return F.try_variant_get(v, "$", sql_type)


def _is_present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != F.lit("VOID"))


def _scalar(v: Column, dtype) -> tuple[Column, Column]:
    """(decoded value, wrong-type flag) of one scalar variant value."""
    kind = _kind(v)
    if isinstance(dtype, IntegerType):
        value = F.when(kind == "BIGINT", _typed(v, "int"))
    elif isinstance(dtype, LongType):
        value = F.when(kind == "BIGINT", _typed(v, "bigint"))
    elif isinstance(dtype, DoubleType):
        numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        value = F.when(numeric, _typed(v, "double"))
    elif isinstance(dtype, BooleanType):
        value = F.when(kind == "BOOLEAN", _typed(v, "boolean"))
    elif isinstance(dtype, StringType):
        value = F.when(kind == "STRING", _typed(v, "string"))
    else:
        raise TypeError(f"no decoder for {dtype}")
    mismatch = _is_present(kind) & value.isNull()
    return value, F.coalesce(mismatch, F.lit(False))


def typed_value(v: Column, dtype) -> tuple[Column, Column]:
    """(value decoded as ``dtype``, wrong-type flag) of one variant value."""
    if isinstance(dtype, StructType):
        kind = _kind(v)
        is_object = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
        inner_type = "struct<" + ",".join(f"`{f.name}`:variant" for f in dtype.fields) + ">"
        inner = _typed(v, inner_type)
        parts = [(f.name, _scalar(inner.getField(f.name), f.dataType)) for f in dtype.fields]
        value = F.when(is_object, F.struct(*[val.alias(n) for n, (val, _) in parts]))
        nested_bad = F.lit(False)
        for _, (_, bad) in parts:
            nested_bad = nested_bad | bad
        mismatch = _is_present(kind) & (~is_object | nested_bad)
        return value.cast(dtype), F.coalesce(mismatch, F.lit(False))
    return _scalar(v, dtype)


def decode_fields(fields: Column | str) -> dict[str, Column]:
    """The 27 typed source fields, by name, from an ``element_fields`` struct."""
    f = _col(fields)
    return {name: typed_value(f.getField(name), dtype)[0].alias(name) for name, dtype in SOURCE_FIELDS}


def fields_type_mismatch(fields: Column | str) -> Column:
    """True when a present, non-null field of the play schema has the wrong JSON type."""
    f = _col(fields)
    flag = F.lit(False)
    for name, dtype in SOURCE_FIELDS:
        flag = flag | typed_value(f.getField(name), dtype)[1]
    return flag


def json_type(v: Column) -> Column:
    """The JSON type of a variant value: array, boolean, integer (no fraction or exponent), number, object
    or string; null for JSON null."""
    kind = _kind(v)
    # Integers beyond 64 bits are kept as decimals without a fraction.
    integral = (kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    number = kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (
        F.when(integral, "integer").when(number, "number").when(kind == "BOOLEAN", "boolean")
        .when(kind == "STRING", "string").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
    )


def wrong_type(name: Column | str, v: Column) -> Column:
    """Whether a variant value has another type than the source field ``name`` should; false for others."""
    names: dict = {}
    for field, dtype in SOURCE_FIELDS:
        names.setdefault(dtype, []).append(field)
    flag = F.lit(False)
    for dtype, fields in names.items():
        flag = F.when(_col(name).isin(fields), typed_value(v, dtype)[1]).otherwise(flag)
    return flag
