"""Declared schemas and schema validation for the source tables.

Only these primary keys are assumed: `inv_id` in `invoice` and `invoice_ext`, `fb_id` in
`freight_bill`, `owner_key` in `owners` and `change_id` in `status_change`. Any other column may be
null, any other table may contain duplicates, and referential integrity is not guaranteed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_add, unix_micros
from pyspark.sql.types import (
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from duewatch.functions.times import start_of_day

_STRING = StringType()
_ID = LongType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(19, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "invoice": _build_schema(
        inv_id=_STRING,
        status=_STRING,
        due_ts=_TIMESTAMP,
        vendor=_STRING,
        inv_key=_STRING,
        amount=_AMOUNT,
        currency=_STRING,
    ),
    "payment_request": _build_schema(
        msg_id=_ID,
        inv_id=_STRING,
        file_name=_STRING,
        file_ts=_TIMESTAMP,
        isa=_STRING,
        request_key=_STRING,
        request_currency=_STRING,
    ),
    "post_confirmation": _build_schema(
        msg_id=_ID,
        inv_id=_STRING,
        result_type=_STRING,
        file_name=_STRING,
        file_ts=_TIMESTAMP,
        isa=_STRING,
        error_message=_STRING,
    ),
    "close_confirmation": _build_schema(
        msg_id=_ID,
        inv_id=_STRING,
        check_num=_STRING,
        file_name=_STRING,
        file_ts=_TIMESTAMP,
        isa=_STRING,
        paid_amount=_AMOUNT,
        paid_currency=_STRING,
    ),
    "task_error": _build_schema(
        inv_id=_STRING, file_name=_STRING, error_message=_STRING
    ),
    "overrides": _build_schema(
        inv_id=_STRING,
        issue_category=_STRING,
        owner_override=_STRING,
        review_remarks=_STRING,
        reviewed_by=_STRING,
        reviewed_on=_TIMESTAMP,
    ),
    "invoice_ext": _build_schema(inv_id=_STRING, inv_nid=_ID),
    "invoice_master": _build_schema(master_nid=_ID, inv_nid=_ID, env_type=_STRING),
    "payer_detail": _build_schema(inv_id=_STRING, fb_id=_STRING, booking_tag=_STRING),
    "freight_bill": _build_schema(
        fb_id=_STRING,
        business_unit=_STRING,
        account_number=_STRING,
        vendor_number=_STRING,
    ),
    "cost_element": _build_schema(fb_id=_STRING, company_code=_STRING),
    "owners": _build_schema(owner_key=_STRING, owner_name=_STRING),
    "status_change": _build_schema(
        change_id=_ID, inv_id=_STRING, status=_STRING, changed_ts=_TIMESTAMP
    ),
}

# Tables included in every delivery. Only month-end and archiving jobs need the status log.
DAILY_TABLES = tuple(table for table in SCHEMAS if table != "status_change")

# The message feeds in invoice lifecycle order: EDI 810, 824A and 824B.
FEEDS = ("payment_request", "post_confirmation", "close_confirmation")

# Maps each parent key to the foreign keys that reference it, all as "table.column".
FOREIGN_KEYS = {
    "invoice.inv_id": [
        f"{table}.inv_id" for table in (*FEEDS, "task_error", "overrides")
    ],
    "invoice_ext.inv_id": ["invoice.inv_id", "payer_detail.inv_id"],
    "invoice_ext.inv_nid": ["invoice_master.master_nid", "invoice_master.inv_nid"],
    "freight_bill.fb_id": ["payer_detail.fb_id", "cost_element.fb_id"],
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or cannot be cast losslessly."""


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select exactly the table's declared columns, cast to their declared types.

    Undeclared columns are dropped, and column names are matched case-insensitively.

    Raises:
        SchemaError: If a column is missing or has an incompatible type. The message names the
            table and the first such column.
    """
    if df.schema == SCHEMAS[table]:
        return df
    actual_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for expected in SCHEMAS[table]:
        field = actual_fields.get(expected.name)
        if field is None:
            raise SchemaError(f"{table}.{expected.name} is missing")
        if not _is_lossless_cast(field.dataType, expected.dataType):
            raise SchemaError(
                f"{table}.{expected.name} has type {field.dataType.simpleString()}, "
                f"which cannot be read as {expected.dataType.simpleString()} without loss"
            )
        columns.append(_cast_field(field, expected.dataType).alias(expected.name))
    return df.select(*columns)


def _is_lossless_cast(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, NullType):
        return True
    if isinstance(source_type, DecimalType):
        integer_digits = source_type.precision - source_type.scale
        if target_type == _ID:
            return source_type.scale == 0 and integer_digits <= 18
        return (
            target_type == _AMOUNT and source_type.scale <= 4 and integer_digits <= 15
        )
    compatible_types = {
        _STRING: (StringType, VarcharType, CharType),
        _ID: (IntegralType,),
        _TIMESTAMP: (TimestampNTZType, TimestampType, DateType),
        _AMOUNT: (ByteType, ShortType, IntegerType),
    }
    return isinstance(source_type, compatible_types[target_type])


def _cast_field(field: StructField, target_type: DataType) -> Column:
    if isinstance(field.dataType, TimestampType):
        # Convert to TIMESTAMP_NTZ in UTC; a plain cast would use the session time zone.
        return timestamp_add(
            "MICROSECOND", unix_micros(field.name), start_of_day(date(1970, 1, 1))
        )
    return col(field.name).cast(target_type)
