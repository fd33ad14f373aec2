"""Column names and types shared across the library."""

READING_COLUMNS = {
    "timestamp": "string",
    "turbine_id": "bigint",
    "wind_speed": "double",
    "wind_direction": "double",
    "power_output": "double",
}
LOADED_READING_COLUMNS = READING_COLUMNS | {"load_date": "date"}
DATED_READING_COLUMNS = LOADED_READING_COLUMNS | {"date": "date"}
CORRECTION_COLUMNS = {"correction_id": "bigint"} | LOADED_READING_COLUMNS
FACT_COLUMNS = {
    "record_sid": "bigint",
    "turbine_id": "bigint",
    "wind_speed": "double",
    "wind_direction": "double",
    "power_output": "double",
    "timestamp": "string",
    "date_key": "string",
}
ATTRIBUTE_COLUMNS = {
    "location": "string",
    "manufacturer": "string",
    "capacity": "string",
}
REGISTER_COLUMNS = {"turbine_id": "bigint"} | ATTRIBUTE_COLUMNS
REGISTER_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "turbine_id": "bigint",
    "changed_at": "timestamp_ntz",
} | ATTRIBUTE_COLUMNS
DELIVERY_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "load_date": "date",
    "content": "string",
}
STATUS_EVENT_COLUMNS = {
    "event_id": "bigint",
    "turbine_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "cause": "string",
    "alarm_code": "int",
}

READING = tuple(READING_COLUMNS)
WIND = ("wind_speed", "wind_direction")
MEASURES = (*WIND, "power_output")
CRITICAL_FIELDS = ("timestamp", "turbine_id", "power_output")
ATTRIBUTES = tuple(ATTRIBUTE_COLUMNS)
TURBINE = ("turbine_id",)
TURBINE_DAY = ("turbine_id", "date_key")

UNKNOWN = "unknown"
