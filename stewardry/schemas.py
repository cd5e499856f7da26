"""Declared schemas for the platform's tables, and input schema validation."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stewardry.errors import SchemaMismatch
from stewardry.functions.dates import to_utc_ntz

# DataFrames keyed by declared table name.
TableSet = Mapping[str, DataFrame]

TEXT = StringType()
ID = LongType()
NUMBER = IntegerType()
FLAG = BooleanType()
TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct type whose fields are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLES = {
    "app_roles": record(role_id=ID, role_name=TEXT),
    "credentials": record(
        unique_identifier=TEXT,
        email=TEXT,
        phone_sms=TEXT,
        status=TEXT,
        is_email_verified=FLAG,
        created_by=TEXT,
        created=TIME,
        modified_by=TEXT,
    ),
    "identity_roles": record(unique_identifier=TEXT, role_id=ID),
    "login_activity": record(unique_identifier=TEXT, last_login=TIME),
    "content_objects": record(
        object_id=ID,
        kind=TEXT,
        name=TEXT,
        parent_id=ID,
        created_by=TEXT,
        created_date=TIME,
        modified_by=TEXT,
        modified_date=TIME,
        last_sent=TIME,
        report_type=TEXT,
        style_id=ID,
        in_use=FLAG,
        is_editable=FLAG,
        deleted=FLAG,
        deleted_date=TIME,
    ),
    "identity_links": record(kind=TEXT, object_id=ID, identifier=TEXT, detail=TEXT),
    "responses": record(
        response_id=ID,
        survey_id=ID,
        unique_identifier=TEXT,
        started=TIME,
        last_edit=TIME,
        deleted=FLAG,
        deleted_date=TIME,
    ),
    "response_answers": record(
        answer_id=ID,
        response_id=ID,
        survey_id=ID,
        question=TEXT,
        answer=TEXT,
        deleted=FLAG,
    ),
    "device_captures": record(
        capture_id=ID, response_id=ID, question=TEXT, captured=TEXT, captured_at=TIME
    ),
    "survey_exports": record(
        export_id=ID, survey_id=ID, language_code=TEXT, exported_at=TIME, content=TEXT
    ),
    "campaigns": record(
        campaign_key=ID,
        survey_id=ID,
        name=TEXT,
        created_by=TEXT,
        allow_opt_out=FLAG,
        allow_auto_login=FLAG,
        invitation_link_expiration_in_hours=NUMBER,
        company_profile_id=ID,
        message_source_invitation_id=ID,
        message=record(from_email=TEXT, from_name=TEXT, subject=TEXT, body=TEXT),
        recipients=ArrayType(TEXT),
    ),
    "api_replies": record(
        reply_id=ID,
        resource=TEXT,
        listing_id=ID,
        page_num=NUMBER,
        survey_id=ID,
        campaign_key=ID,
        contact_id=TEXT,
        http_status=NUMBER,
        received_at=TIME,
        body=TEXT,
    ),
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table_name`` and cast it to the declared types.

    Integers of a different width and timezone-aware timestamps are converted, and undeclared
    columns pass through. Any other mismatch raises :class:`SchemaMismatch`: reading a missing
    ``deleted`` column as null, for example, would make every row look active.
    """
    expected, actual = TABLES[table_name], df.schema
    mismatches = list(_find_schema_mismatches(table_name, expected, actual))
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
    casts = {
        field.name: _cast_to_declared_type(field, actual[field.name].dataType)
        for field in expected
        if isinstance(actual[field.name].dataType, (AtomicType, NullType))
        and actual[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _find_schema_mismatches(
    name: str, expected: DataType, actual: DataType
) -> Iterator[str]:
    match expected, actual:
        case StructType(), StructType():
            for field in expected:
                path = f"{name}.{field.name}"
                if field.name in actual.names:
                    yield from _find_schema_mismatches(
                        path, field.dataType, actual[field.name].dataType
                    )
                else:
                    yield f"{path} is missing"
        case ArrayType(), ArrayType():
            yield from _find_schema_mismatches(
                f"{name}[]", expected.elementType, actual.elementType
            )
        case _ if not _is_convertible(expected, actual):
            yield f"{name} is {actual.simpleString()}, not {expected.simpleString()}"


def _is_convertible(expected: DataType, actual: DataType) -> bool:
    if isinstance(expected, IntegralType) and isinstance(actual, IntegralType):
        return True
    return actual in (expected, NullType()) or (expected, actual) == (
        TIME,
        TimestampType(),
    )


def _cast_to_declared_type(field: StructField, actual: DataType) -> Column:
    if actual == TimestampType():
        return to_utc_ntz(field.name)
    return F.col(field.name).cast(field.dataType)
