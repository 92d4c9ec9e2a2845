"""Parse forecast responses: JSON with an array of hours and a parallel array per variable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    map_entries,
    octet_length,
    posexplode,
    replace,
    schema_of_variant,
    sha2,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from spindrift.functions.time import parse_iso_minute, pull_stamp
from spindrift.functions.values import all_of, evaluate_once
from spindrift.operators.ranges import apply_range_partitioned, move_to_front
from spindrift.schemas import (
    DOUBLE,
    OTHER_FIELDS_TYPE,
    POINT_PULL_KEY,
    STRING,
    VARIABLES,
    struct_type,
)

DOCUMENT_SCHEMA = struct_type(
    hourly=struct_type(
        time=ArrayType(STRING), **dict.fromkeys(VARIABLES, ArrayType(DOUBLE))
    )
)

_ENVELOPE_SCHEMA = struct_type(document=DOCUMENT_SCHEMA, seal=STRING, mismatch=STRING)
_SENTINEL_ONLY_SCHEMA = struct_type(seal=STRING)
_TIMES_ONLY_SCHEMA = struct_type(
    document=struct_type(hourly=struct_type(time=ArrayType(STRING)))
)
_ALL_VARIABLES_SCHEMA = struct_type(
    document=struct_type(hourly=MapType(STRING, VariantType()))
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Return one row per pull with the response, `verdict`, `hours` and an array per variable.

    `verdict` is the first matching status: `http_error`, `bad_json`, `no_time` (missing time
    array), `bad_array` (a non-numeric or wrong-length variable array), `bad_time` or `ok`.
    The arrays are only valid for `ok` rows. Variables missing from the response are null.
    The output is range-partitioned by `pulled_at`.
    """
    hourly = col("_parsed.document.hourly")
    key = move_to_front("pulled_at", POINT_PULL_KEY)
    parsed = (
        apply_range_partitioned(
            documents, key, lambda df: df.dropDuplicates(key), text="body"
        )
        .withColumn("_parsed", evaluate_once(_parse_envelope(_ENVELOPE_SCHEMA)))
        .withColumn("hours", evaluate_once(transform(hourly["time"], parse_iso_minute)))
    )
    return parsed.select(
        *documents.columns,
        _validation_status(hourly).alias("verdict"),
        "hours",
        *(hourly[name].alias(name) for name in VARIABLES),
    )


def with_other_variables(parsed: DataFrame) -> DataFrame:
    """Add `others`, with an array of hourly field structs per unknown variable in a valid document."""
    # Only reparse bodies that have more opening brackets than known arrays.
    bracket_count = octet_length("body") - octet_length(replace("body", lit("[")))
    known_array_count = 1 + sum(isnotnull(name).cast("int") for name in VARIABLES)
    needs_reparse = (col("verdict") == "ok") & (bracket_count > known_array_count)
    hourly = when(
        needs_reparse, _parse_envelope(_ALL_VARIABLES_SCHEMA)["document"]["hourly"]
    )
    unknown_entries = F.filter(
        map_entries(hourly), lambda entry: ~entry["key"].isin("time", *VARIABLES)
    )

    def parse_entry(entry: Column) -> Column:
        values = try_variant_get(entry["value"], "$", "array<variant>")
        return transform(values, lambda value: _to_field_struct(entry["key"], value))

    others = F.filter(
        transform(unknown_entries, parse_entry),
        lambda fields: size(fields) == size("hours"),
    )
    empty_array = array().cast(ArrayType(OTHER_FIELDS_TYPE))
    return parsed.withColumn("others", coalesce(others, empty_array))


def explode_forecast_hours(parsed: DataFrame) -> DataFrame:
    """Explode valid documents into one snapshot row per array position, numbered by `row_no`.

    If `with_other_variables` has been applied, each row also includes `other_fields`.
    """
    valid_documents = parsed.filter(col("verdict") == "ok")
    hourly_rows = valid_documents.withColumn(
        "pull_stamp", pull_stamp(col("pulled_at"))
    ).select("*", posexplode("hours").alias("_index", "timestamp"))
    other_fields = transform("others", lambda fields: get(fields, "_index"))
    return hourly_rows.select(
        *POINT_PULL_KEY,
        (col("_index") + 1).cast("long").alias("row_no"),
        "timestamp",
        *(get(name, "_index").alias(name) for name in VARIABLES),
        "pull_stamp",
        *([other_fields.alias("other_fields")] if "others" in parsed.columns else []),
    )


def get_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the key and snapshot `row_count` of each valid pull."""
    valid_documents = parsed.filter(col("verdict") == "ok")
    return valid_documents.select(
        *POINT_PULL_KEY, size("hours").cast("long").alias("row_count")
    )


def get_rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses, with `verdict` renamed to `reason`."""
    rejected = parsed.filter(col("verdict") != "ok")
    return rejected.drop("hours", "others", *VARIABLES).withColumnRenamed(
        "verdict", "reason"
    )


def _body_sentinel() -> Column:
    """Return the body's SHA-256 digest, a sentinel that cannot occur in the body itself."""
    return sha2("body", 256)


def _parse_envelope(schema: StructType) -> Column:
    """Parse the body as an envelope's `document`; malformed JSON leaves the trailing `seal` unread."""
    envelope_json = concat(
        lit('{"document":'), "body", lit(',"seal":"'), _body_sentinel(), lit('"}')
    )
    return from_json(envelope_json, schema, _STRICT_JSON_OPTIONS)


def _validation_status(hourly: Column) -> Column:
    # Spark's JSON parsers ignore anything after the first value. The sentinel is the second
    # element of this array only if the body is exactly one JSON value.
    array_json = concat(lit("["), "body", lit(',"'), _body_sentinel(), lit('"]'))
    is_single_value = get_json_object(array_json, "$[1]") == _body_sentinel()
    is_http_ok = col("http_status").eqNullSafe(200)
    has_valid_arrays = isnull("_parsed.mismatch") & all_of(
        hourly[name].isNull() | (size(hourly[name]) == size("hours"))
        for name in VARIABLES
    )
    has_valid_times = ~exists("hours", isnull)
    is_ok = (
        is_http_ok
        & (col("_parsed.seal") == _body_sentinel())
        & has_valid_arrays
        & has_valid_times
        & is_single_value
    )

    # Invalid bodies are rare, so reparse them with narrower schemas to classify the error.
    is_json = (
        is_single_value
        & (_parse_envelope(_SENTINEL_ONLY_SCHEMA)["seal"] == _body_sentinel())
    ).eqNullSafe(True)
    error_reason = (
        when(~is_http_ok, "http_error")
        .when(~is_json, "bad_json")
        .when(
            _parse_envelope(_TIMES_ONLY_SCHEMA)["document"]["hourly"]["time"].isNull(),
            "no_time",
        )
        .when(~has_valid_arrays, "bad_array")
        .otherwise("bad_time")
    )
    return when(is_ok, "ok").otherwise(error_reason)


def _to_field_struct(name: Column, value: Column) -> Column:
    value_type = schema_of_variant(value)
    is_number = value_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    text = when(value_type == "STRING", value.cast("string")).when(
        value_type != "VOID", to_json(value)
    )
    return struct(
        name.alias("field_name"),
        when(is_number, value.cast("double")).alias("number_value"),
        when(~is_number, text).alias("text_value"),
    )
