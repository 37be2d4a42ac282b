"""Athlete table names and schemas, and constants shared across jobs."""

BIO = "athlete_bio"
RESULTS = "athlete_event_results"
BIO_CHANGES = "athlete_bio_changes"
BIO_LINES = "bio_csv_lines"
RESULT_LINES = "result_csv_lines"
RESULT_TOPIC = "result_messages"
SUMMARY_TOPIC = "summary_messages"

# Column names and their Spark SQL types, in table order.
Fields = dict[str, str]

BIO_FIELDS: Fields = {
    "athlete_id": "bigint",
    "full_name": "string",
    "sex": "string",
    "born": "string",
    "height": "string",
    "weight": "string",
    "country_noc": "string",
    "description": "string",
}
BIO_EXPORT_FIELDS: Fields = BIO_FIELDS | {"height": "double"}
RESULT_FIELDS: Fields = {
    "result_id": "bigint",
    "athlete_id": "bigint",
    "sport": "string",
    "medal": "string",
    "country_noc": "string",
    "edition_year": "int",
    "event_name": "string",
    "entry_name": "string",
    "pos": "string",
    "is_team": "boolean",
}
CHANGE_FIELDS: Fields = {
    "change_id": "bigint",
    "athlete_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp",
    "sex": "string",
    "height": "string",
    "weight": "string",
    "country_noc": "string",
}
LINE_FIELDS: Fields = {
    "line_id": "bigint",
    "file_name": "string",
    "landed_on": "date",
    "line_text": "string",
}
RESULT_PAYLOAD_FIELDS: Fields = RESULT_FIELDS | {"timestamp": "string"}

# Map each table of raw CSV lines to its source table and to the schema of the exported files.
EXPORT_TABLE_NAMES = {BIO_LINES: BIO, RESULT_LINES: RESULTS}
EXPORT_FIELDS = {BIO_LINES: BIO_EXPORT_FIELDS, RESULT_LINES: RESULT_FIELDS}

GROUP_COLUMNS = ("sport", "medal", "sex", "country_noc")
MEASURE_COLUMNS = ("height", "weight")
MEDALS = ("gold", "silver", "bronze")

# Composite key of an event entrant. Includes the name because some share the placeholder id.
ENTRANT_KEY = ("result_id", "athlete_id", "entry_name")

# Athlete bio columns that the change log updates.
EDITABLE_COLUMNS = ("sex", "height", "weight", "country_noc")

# The id under which unidentified entrants are recorded.
PLACEHOLDER_ATHLETE_ID = 1

# Inclusive bounds for plausible heights in centimetres and weights in kilograms.
PLAUSIBLE_RANGES = {"height": (120, 230), "weight": (25, 220)}


def select_result_payload_fields(*names: str) -> Fields:
    """Prune the result payload schema to the named fields, so a job parses only what it uses."""
    return {name: RESULT_PAYLOAD_FIELDS[name] for name in names}
