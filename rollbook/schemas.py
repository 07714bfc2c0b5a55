"""Data model: code values, input table schemas and report output schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Roles in which a contact is linked to an activity (record_type_id).
ASSIGNEE, SOURCE, TARGET = 1, 2, 3
ROLES = (ASSIGNEE, SOURCE, TARGET)

# Activity statuses (status_id).
SCHEDULED = 1
COMPLETED = 2
CANCELLED = 3
LEFT_MESSAGE = 4
UNREACHABLE = 5
NOT_NEEDED = 6

# The change_kind that deletes a record; any other kind is an upsert.
DELETE = "delete"

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_ATTRIBUTE_TYPES = {
    "source_record_id": LONG,
    "activity_type_id": INT,
    "subject": TEXT,
    "activity_date_time": TIME,
    "status_id": INT,
    "details": TEXT,
}
_FLAG_TYPES = {"is_test": INT, "is_deleted": INT, "is_current_revision": INT}
_ADDRESS_FIELD_TYPES = {
    "street_name": TEXT,
    "street_number": INT,
    "street_address": TEXT,
    "city": TEXT,
    "postal_code": TEXT,
}
_CHANGE_FIELD_TYPES = {"change_kind": TEXT, "changed_at": TIME, "received_at": TIME}

ACTIVITY_ATTRIBUTES = tuple(_ATTRIBUTE_TYPES)
ADDRESS_FIELDS = tuple(_ADDRESS_FIELD_TYPES)

# One row per activity: seven contact list columns, followed by the activity's own columns.
REPORT_SCHEMA = layout(
    assignee_name=TEXT,
    target_name=TEXT,
    source_id=TEXT,
    assignee_id=TEXT,
    target_id=TEXT,
    source_email=TEXT,
    target_email=TEXT,
    activity_id=LONG,
    **_ATTRIBUTE_TYPES,
)

# Maps report columns to the nine columns that the downstream system reads.
DOWNSTREAM_COLUMN_MAP = {
    "assignee_name": "Assignee_Name_act",
    "target_name": "Target_Name_act",
    "source_email": "Source_Email_act",
    "target_email": "Target_Email_act",
    "activity_type_id": "Activity_Type_act",
    "subject": "Subject_act",
    "activity_date_time": "Activity_Date_act",
    "status_id": "Activity_Status_act",
    "details": "Activity_Details_act",
}
DOWNSTREAM_SCHEMA = layout(
    **{
        name: REPORT_SCHEMA[column].dataType
        for column, name in DOWNSTREAM_COLUMN_MAP.items()
    }
)
MAX_SUBJECT_LENGTH = 255

# Export file header for each column, without the source system prefix.
HEADER_PREFIX = "crm_"
HEADERS = {
    "assignee_name": "contact_contact_assignee",
    "target_name": "contact_contact_target",
    "source_id": "contact_contact_source_id",
    "assignee_id": "contact_contact_assignee_id",
    "target_id": "contact_contact_target_id",
    "source_email": "email_contact_source_email",
    "target_email": "email_contact_target_email",
    "activity_id": "activity_id",
    "source_record_id": "activity_source_record_id",
    "activity_type_id": "activity_activity_type_id",
    "subject": "activity_activity_subject",
    "activity_date_time": "activity_activity_date_time",
    "status_id": "activity_status_id",
    "details": "activity_details",
    **{field: f"address_{field}" for field in ADDRESS_FIELDS},
}

# Schemas of the five source database tables.
SOURCE_TABLE_SCHEMAS = {
    "activity": layout(id=LONG, **_ATTRIBUTE_TYPES, **_FLAG_TYPES),
    "activity_contact": layout(activity_id=LONG, contact_id=LONG, record_type_id=INT),
    "contact": layout(id=LONG, sort_name=TEXT),
    "email": layout(contact_id=LONG, email=TEXT, is_primary=INT),
    "address": layout(contact_id=LONG, **_ADDRESS_FIELD_TYPES, is_primary=INT),
}

# The contact ID column of each table that contains personal data.
CONTACT_ID_COLUMNS = {
    "contact": "id",
    "email": "contact_id",
    "address": "contact_id",
    "activity_contact": "contact_id",
}

# Schemas of all tables that a job can read.
TABLE_SCHEMAS = {
    **SOURCE_TABLE_SCHEMAS,
    "report_target": layout(
        **{field.name.lower(): field.dataType for field in DOWNSTREAM_SCHEMA}
    ),
    "export_file": layout(
        file_id=LONG, office=TEXT, file_name=TEXT, received_at=TIME, csv_text=TEXT
    ),
    "run_request": layout(
        request_id=LONG, requested_at=TIME, start_text=TEXT, end_text=TEXT, dry_run=INT
    ),
    "activity_change": layout(
        change_id=LONG,
        activity_id=LONG,
        **_CHANGE_FIELD_TYPES,
        changed_by=LONG,
        **_ATTRIBUTE_TYPES,
        **_FLAG_TYPES,
    ),
    "contact_change": layout(
        change_id=LONG, contact_id=LONG, **_CHANGE_FIELD_TYPES, sort_name=TEXT
    ),
}
