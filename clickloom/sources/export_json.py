"""Parser for JSON Lines export files, with one event per line.

The exporter quotes most integers, which Spark's JSON reader rejects for numeric fields. Each
scalar field is therefore read as a variant, then cast to its declared type if compatible. Array
elements are parsed individually so that a malformed element doesn't invalidate the whole array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from clickloom.sources.schemas import BIGINT, DOUBLE, EVENT_FIELDS, nullable_struct

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted format for each numeric type, whether quoted or unquoted.
NUMBER_PATTERNS = {BIGINT: r"^-?\d+\z", DOUBLE: r"^-?\d+(\.\d+)?([eE][-+]?\d+)?\z"}
DATE_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)\z"

# The parser tolerates malformed JSON inside requested fields, so no event may contain this field.
SENTINEL_FIELD = "_clickloom_end_of_line"


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text`, adding the nested event columns and a validation `status`.

    The status is the first failed check among `malformed`, `bad_date`, `bad_timestamp` and
    `no_name`, or `ok` if all pass. Unknown fields are ignored. Any other field or array element
    that doesn't match its declared type becomes null.
    """
    event_schema = nullable_struct(**EVENT_FIELDS)
    raw = col("raw")
    fields = {
        field.name: _cast_variant(raw[field.name], field.dataType)
        for field in event_schema
    }
    # Accept unquoted dates and names, since they still identify the event.
    fields |= {
        name: _scalar_to_string(raw[name]) for name in ("event_date", "event_name")
    }

    event_date = col("event_date")
    is_valid_date = (
        regexp_replace(event_date, DATE_PATTERN, "$1-$2-$3")
        .try_cast("date")
        .isNotNull()
    )
    status = (
        when(~_is_single_json_object(col("line_text")), "malformed")
        .when(~(is_valid_date & event_date.rlike(DATE_PATTERN)), "bad_date")
        .when(col("event_timestamp").isNull(), "bad_timestamp")
        .when(coalesce("event_name", lit("")) == "", "no_name")
        .otherwise("ok")
    )
    return (
        lines_df.withColumn(
            "raw",
            from_json(
                "line_text", _to_variant_schema(event_schema), STRICT_JSON_OPTIONS
            ),
        )
        .withColumns(fields)
        .withColumn("status", status)
        .drop("raw")
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that the text is exactly one complete JSON object.

    The parser stops after the first value. To detect trailing content, wrap the text in an array
    ending in a sentinel element. The sentinel holds the text's hash so the input can't spoof it.
    """
    text_hash = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), text, lit(f',{{"{SENTINEL_FIELD}":'), text_hash, lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{SENTINEL_FIELD}:string>>", STRICT_JSON_OPTIONS
    )
    has_sentinel = get(parsed, 1)[SENTINEL_FIELD] == text_hash
    return coalesce(text.rlike(r"^\s*\{") & has_sentinel, lit(False))


def _scalar_to_string(value: Column) -> Column:
    return when(
        ~schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), value.cast("string")
    )


def _parse_object(text: Column, data_type: DataType) -> Column:
    return when(
        text.startswith("{"),
        from_json(text, _to_variant_schema(data_type), STRICT_JSON_OPTIONS),
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return nullable_struct(
            **{field.name: _to_variant_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    return VariantType()


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_variant(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        elements = transform(
            value, lambda text: _parse_object(text, data_type.elementType)
        )
        return transform(
            elements, lambda element: _cast_variant(element, data_type.elementType)
        )
    text = value.cast("string")
    if data_type in NUMBER_PATTERNS:
        return when(text.rlike(NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
    return when(schema_of_variant(value) == "STRING", text)
