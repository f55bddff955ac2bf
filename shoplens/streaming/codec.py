"""Decoding and validation of live topic messages, and encoding rows as messages.

A message is parsed once into Spark's VARIANT type. Its JSON structure is then
checked field by field on the JVM: presence of every declared field, the key,
each value's JSON type (so the text "5" is not an integer), 32-bit range,
text length and the ISO time layout. The first failed rule names the reason;
valid messages yield typed columns. The values themselves come from one typed
read of the text, since taking each out of the VARIANT costs far more. Extra fields are ignored, but an object that
names any field twice has no single value for it and counts as invalid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.scalars import ISO_T_PATTERN, parse_event_time
from shoplens.schemas import Field, LiveSpec

MESSAGE_COLUMNS = ["topic", "partition", "offset", "broker_timestamp", "value"]


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


# What the typed read takes each kind of field for. Integers are read as 64 bits, so that the 32-bit range can be checked.
_READ_AS = {"string": "string", "timestamp": "string", "int": "bigint", "number": "double", "boolean": "boolean"}


def _type_ok(f: Field, value: Column, kind: Column) -> Column:
    """True when a present, non-null ``value`` of JSON type ``kind`` has the field's type."""
    if f.kind in ("string", "timestamp"):
        return kind == "STRING"
    if f.kind == "int":
        return (kind == "BIGINT") & value.between(-2**31, 2**31 - 1)
    if f.kind == "number":
        return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    if f.kind == "boolean":
        return kind == "BOOLEAN"
    raise ValueError(f"unknown field kind {f.kind}")


def _typed(f: Field, value: Column) -> Column:
    if f.kind == "int":
        return value.cast("int")
    if f.kind == "number":
        return value + F.lit(0.0)  # stores -0.0 as 0.0
    return parse_event_time(value, ISO_T_PATTERN) if f.kind == "timestamp" else value


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is computed once per row.

    A filter takes the whole expression of each plain column it names below that column,
    once for every mention, and would parse a message dozens of times. It stays above what
    ``explode`` yields.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def validate(messages: DataFrame, spec: LiveSpec) -> DataFrame:
    """Check each message against the topic's rules.

    Input columns: topic, partition, offset, timestamp (broker time), value
    (bytes). Output: topic, partition, offset, broker_timestamp, value (text),
    reason (NULL for a valid message) and one typed column per payload field,
    NULL for invalid messages.
    """
    doc = F.col("_doc")
    base = _once(messages.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("broker_timestamp"),
        F.col("value").cast("string").alias("value"),
        F.is_valid_utf8(F.col("value")).alias("_utf8"),
    ), "_doc", F.when(F.col("_utf8"), F.try_parse_json(F.col("value"))))

    kinds = F.struct(*[_json_type(_field(doc, f.name)).alias(f.name) for f in spec.fields])
    base = _once(base, "_types", kinds)
    types = {f.name: F.col("_types")[f.name] for f in spec.fields}
    read = F.from_json(F.col("value"), ", ".join(f"`{f.name}` {_READ_AS[f.kind]}" for f in spec.fields))
    base = _once(base, "_values", F.when(doc.isNotNull(), read))
    values = {f.name: F.col("_values")[f.name] for f in spec.fields}
    rules: list[tuple[Column, str]] = [
        (F.coalesce(~F.col("_utf8"), F.lit(True)), "invalid utf-8"),
        (doc.isNull(), "invalid json"),
        (types[spec.key].isNull() & ~_json_type(doc).startswith("OBJECT"), "not a json object"),
    ]
    rules += [(types[f.name].isNull(), f"missing field {f.name}") for f in spec.fields]
    rules.append((types[spec.key] == "VOID", f"null key {spec.key}"))
    for f in spec.fields:
        if f.kind != "timestamp":
            right = _type_ok(f, values[f.name], types[f.name])
            rules.append(((types[f.name] != "VOID") & ~right, f"wrong type {f.name}"))
    for f in spec.fields:
        if f.kind == "string" and f.max_len is not None:
            rules.append((F.coalesce(F.length(values[f.name]) > f.max_len, F.lit(False)), f"too long {f.name}"))
    for f in spec.fields:
        if f.kind == "timestamp":
            rules.append(((types[f.name] != "STRING") | _typed(f, values[f.name]).isNull(), f"bad timestamp {f.name}"))

    reason = F.coalesce(*[F.when(cond, F.lit(text)) for cond, text in rules])
    checked = _once(base, "reason", reason)
    typed = [F.when(F.col("reason").isNull(), _typed(f, values[f.name])).alias(f.name) for f in spec.fields]
    return checked.select(*MESSAGE_COLUMNS, "reason", *typed)


def encode(df: DataFrame, topic: str, fields: list[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Rows as unkeyed JSON messages: (topic, value).

    Every field is written, NULL as an explicit null; NaN and infinite numbers
    become null, since JSON has no literal for them. ``renames`` maps a payload
    field to the column holding it.
    """
    renames = renames or {}
    dtypes = dict(df.dtypes)
    parts = []
    for name in fields:
        source = renames.get(name, name)
        c = F.col(source)
        if dtypes[source] in ("double", "float"):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        parts.append(c.alias(name))
    value = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return df.select(F.lit(topic).alias("topic"), value.alias("value"))
