"""Declared schemas of every input table.

Tables are read with these schemas instead of inferring them, so that a file
with an unexpected layout fails fast and text columns (identity numbers with
leading zeros, for instance) stay text.
"""

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
B = T.BooleanType()
L = T.LongType()
TEXT_MAP = T.MapType(T.StringType(), T.StringType(), True)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORGANIZATIONS = _struct(("id", S), ("name", S), ("created_at", TS))

AUTH_ACCOUNTS = _struct(("id", S), ("email", S), ("raw_user_meta_data", S), ("created_at", TS))

USERS = _struct(
    ("id", S), ("email", S), ("full_name", S), ("role", S), ("organization_id", S),
    ("created_at", TS), ("updated_at", TS),
)

REG_EVENTS = _struct(
    ("id", S), ("organization_id", S), ("created_by", S), ("name", S),
    ("event_date", T.DateType()), ("description", S), ("is_deleted", B),
    ("created_at", TS), ("updated_at", TS),
)

PARTICIPANTS = _struct(
    ("id", S), ("event_id", S), ("registered_by", S), ("participant_type", S),
    ("full_name", S), ("email", S), ("dni", S), ("area", S),
    ("registered_at", TS), ("updated_at", TS),
)

ROSTER = _struct(
    ("id", S), ("event_id", S), ("identifier_type", S), ("identifier_value", S),
    ("full_name", S), ("email", S), ("dni", S), ("area", S), ("raw_data", TEXT_MAP),
    ("is_registered", B), ("registered_participant_id", S), ("uploaded_at", TS),
    ("file_id", S), ("row_no", L),
)

UPLOAD_FILES = _struct(
    ("file_id", S), ("path", S), ("event_id", S), ("actor_id", S), ("uploaded_at", TS),
    ("size_bytes", L), ("override_mapping", TEXT_MAP),
)

SHEET_ROWS = _struct(
    ("file_id", S), ("row_no", L), ("header", T.ArrayType(S, True)), ("cells", TEXT_MAP),
)

CHECKIN_REQUESTS = _struct(
    ("request_id", S), ("kind", S), ("roster_id", S), ("event_id", S), ("actor_id", S),
    ("full_name", S), ("email", S), ("area", S), ("requested_at", TS),
)

EVENT_EDITS = _struct(
    ("request_id", S), ("action", S), ("event_id", S), ("actor_id", S), ("name", S),
    ("event_date", S), ("description", S), ("requested_at", TS),
)

SEARCH_TERMS = _struct(
    ("term_id", L), ("event_id", S), ("actor_id", S), ("scope", S), ("term", S),
    ("requested_at", TS),
)

DOOR_ARRIVALS = _struct(
    ("arrival_id", S), ("event_id", S), ("actor_id", S), ("identifier", S), ("arrived_at", TS),
)

STAFF_EDITS = _struct(
    ("request_id", S), ("kind", S), ("action", S), ("target_id", S), ("actor_id", S), ("name", S),
    ("role", S), ("organization_id", S), ("requested_at", TS),
)

# Row images carried by change messages; they mirror the tables without the
# roster's lineage columns and raw sheet row.
EVENT_IMAGE = REG_EVENTS
PARTICIPANT_IMAGE = PARTICIPANTS
ROSTER_IMAGE = _struct(
    ("id", S), ("event_id", S), ("identifier_type", S), ("identifier_value", S),
    ("full_name", S), ("email", S), ("dni", S), ("area", S), ("is_registered", B),
    ("registered_participant_id", S), ("uploaded_at", TS),
)

CHANGE_LOG = _struct(
    ("seq", L), ("commit_ts", TS), ("table_name", S), ("op", S), ("id", S), ("event_id", S),
    ("new_event", EVENT_IMAGE), ("new_participant", PARTICIPANT_IMAGE),
    ("new_roster", ROSTER_IMAGE),
)

TABLES = {
    "organizations": ORGANIZATIONS,
    "auth_accounts": AUTH_ACCOUNTS,
    "users": USERS,
    "reg_events": REG_EVENTS,
    "participants": PARTICIPANTS,
    "roster": ROSTER,
    "upload_files": UPLOAD_FILES,
    "sheet_rows": SHEET_ROWS,
    "checkin_requests": CHECKIN_REQUESTS,
    "event_edits": EVENT_EDITS,
    "search_terms": SEARCH_TERMS,
    "change_log": CHANGE_LOG,
    "door_arrivals": DOOR_ARRIVALS,
    "staff_edits": STAFF_EDITS,
}

# Domains of the three enumerated columns.
USER_ROLES = ("admin", "assistant")
PARTICIPANT_TYPES = ("lead", "participant", "attendee")
IDENTIFIER_TYPES = ("dni", "email", "name")

DEFAULT_ORGANIZATION_NAME = "Default Organization"
