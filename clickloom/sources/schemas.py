"""Schema definitions and schema validation for the input tables."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a StructType in which every field is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARAMS_TYPE = ArrayType(
    nullable_struct(
        key=STRING,
        value=nullable_struct(
            string_value=STRING, int_value=BIGINT, double_value=DOUBLE
        ),
    )
)

ITEM_SCHEMA = nullable_struct(
    item_id=STRING,
    item_name=STRING,
    item_category=STRING,
    item_variant=STRING,
    quantity=BIGINT,
    price=DOUBLE,
    item_params=PARAMS_TYPE,
)

EVENT_FIELDS = {
    "event_date": STRING,
    "event_timestamp": BIGINT,
    "event_name": STRING,
    "user_pseudo_id": STRING,
    "user_id": STRING,
    "event_params": PARAMS_TYPE,
    "device": nullable_struct(web_info=nullable_struct(hostname=STRING)),
    "ecommerce": nullable_struct(transaction_id=STRING, purchase_revenue=DOUBLE),
    "items": ArrayType(ITEM_SCHEMA),
}

INPUT_SCHEMAS = {
    "web_events": nullable_struct(table_suffix=STRING, **EVENT_FIELDS),
    "late_events": nullable_struct(
        delivery_id=BIGINT, delivered_at=TIMESTAMP, **EVENT_FIELDS
    ),
    "export_lines": nullable_struct(line_id=BIGINT, file_name=STRING, line_text=STRING),
    "item_interactions": nullable_struct(
        date=DATE, session_id=STRING, link_classes=STRING
    ),
    "item_durations": nullable_struct(
        session_id=STRING,
        item_name=STRING,
        item_category=STRING,
        date=DATE,
        duration_seconds=BIGINT,
    ),
    "item_sessions_market": nullable_struct(
        date=DATE,
        market_id=STRING,
        item_category=STRING,
        item_name=STRING,
        view_item_sessions=BIGINT,
        sessions_purchase=BIGINT,
        item_revenue=DOUBLE,
    ),
    "brand_rules": nullable_struct(rule_order=BIGINT, url_token=STRING, brand=STRING),
    "category_rules": nullable_struct(
        slug=STRING, category_lookup=STRING, master_category=STRING
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing any missing or mistyped fields. Extra fields are allowed."""
    errors = list(_diff_schemas("", INPUT_SCHEMAS[table_name], actual_schema))
    if errors:
        raise SchemaError(
            f"{table_name} does not have the declared schema: {'; '.join(errors)}"
        )


def _diff_schemas(path: str, expected: DataType, actual: DataType) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from _diff_schemas(
                    field_path, field.dataType, actual[field.name].dataType
                )
            else:
                yield f"column {field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _diff_schemas(f"{path}[]", expected.elementType, actual.elementType)
    elif expected != actual:
        yield f"column {path} is {actual.simpleString()}, not {expected.simpleString()}"
