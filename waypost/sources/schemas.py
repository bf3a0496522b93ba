"""Schemas and column mappings for the input files and the tables in a data directory."""

from pyspark.sql.types import StructType

# Public airline on-time CSV headers, in file order, mapped to internal column names.
FLIGHT_HEADERS = {
    "Year": "flight_year",
    "Month": "flight_month",
    "DayofMonth": "day_of_month",
    "DayOfWeek": "day_of_week",
    "DepTime": "dep_time",
    "CRSDepTime": "crs_dep_time",
    "ArrTime": "arr_time",
    "CRSArrTime": "crs_arr_time",
    "UniqueCarrier": "unique_carrier",
    "FlightNum": "flight_num",
    "TailNum": "tail_num",
    "ActualElapsedTime": "actual_elapsed_time",
    "CRSElapsedTime": "crs_elapsed_time",
    "AirTime": "air_time",
    "ArrDelay": "arr_delay",
    "DepDelay": "dep_delay",
    "Origin": "origin",
    "Dest": "dest",
    "Distance": "distance",
    "TaxiIn": "taxi_in",
    "TaxiOut": "taxi_out",
    "Cancelled": "cancelled",
    "CancellationCode": "cancellation_code",
    "Diverted": "diverted",
    "CarrierDelay": "carrier_delay",
    "WeatherDelay": "weather_delay",
    "NASDelay": "nas_delay",
    "SecurityDelay": "security_delay",
    "LateAircraftDelay": "late_aircraft_delay",
}
FLIGHT_COLUMNS = tuple(FLIGHT_HEADERS.values())

# Only known after a flight has landed, so they would leak the target (arrival delay).
LEAKAGE_COLUMNS = (
    "arr_time",
    "actual_elapsed_time",
    "air_time",
    "taxi_in",
    "cancellation_code",
    "diverted",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
STUDY_COLUMNS = tuple(name for name in FLIGHT_COLUMNS if name not in LEAKAGE_COLUMNS)

# Post export columns that identify or describe a person (PII).
PROFILE_COLUMNS = (
    "post_id",
    "user_name",
    "nickname",
    "bio",
    "favs",
    "reposts",
    "country",
    "bio_place",
    "picture_url",
    "followers",
    "friends",
    "listed",
    "post_url",
)

# Normalized export workbook headers, in sheet order, mapped to internal column names.
EXPORT_HEADERS = {
    "tweet_id": "post_id",
    "date": "post_date",
    "hour": "post_hour",
    "tweet_content": "post_text",
    "rts": "reposts",
    "place_as_appears_on_bio": "bio_place",
    "profile_picture": "picture_url",
    "following": "friends",
    "tweet_language_iso_639_1": "lang",
    "tweet_url": "post_url",
}

FEED_SCHEMA = "seq_no bigint, received_at timestamp, payload string"

# ``geo`` is [lat, lon]; ``coordinates`` and bounding box corners are [lon, lat].
POST_FIELDS = {
    "id": "bigint",
    "created_at": "string",
    "timestamp_ms": "string",
    "text": "string",
    "lang": "string",
    "possibly_sensitive": "boolean",
    "user": "struct<id bigint, screen_name string, followers_count bigint, friends_count bigint>",
    "geo": "struct<type string, coordinates array<double>>",
    "coordinates": "struct<type string, coordinates array<double>>",
    "place": (
        "struct<name string, place_type string, country_code string,"
        " bounding_box struct<type string, coordinates array<array<array<double>>>>>"
    ),
    "entities": "struct<hashtags array<struct<text string, indices array<int>>>>",
}


def _build_string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in " ".join(names).split())


def _build_post_columns_ddl(*names: str) -> str:
    return ", ".join(f"`{name}` {POST_FIELDS[name]}" for name in names)


TABLE_SCHEMAS = {
    "flights": _build_string_columns_ddl(*FLIGHT_COLUMNS),
    "airports": _build_string_columns_ddl(
        "iata airport city state_code country lat lon"
    ),
    "planes": _build_string_columns_ddl(
        "tail_num owner_type manufacturer issue_date reg_status engine_type built_year"
    ),
    "post_export": _build_string_columns_ddl(
        "post_id post_date post_hour user_name nickname bio post_text favs reposts latitude",
        "longitude country bio_place picture_url followers friends listed lang post_url",
    ),
    "post_docs": (
        f"post_id bigint, post_text string, author {POST_FIELDS['user']}, "
        + _build_post_columns_ddl(
            *(name for name in POST_FIELDS if name not in ("id", "text", "user"))
        )
    ),
    "post_feed": FEED_SCHEMA,
    "stop_words": "lang string, word string",
    "lexicon": "word string, category string",
    "stems": "term string, stem string",
    "prices": (
        "symbol string, trade_date date, open_price double, high_price double, low_price double,"
        " close_price double, volume bigint, adjusted_price double"
    ),
    "price_index": "index_month date, cpi double",
    "counties": (
        "county_id bigint, county_name string, total_pop bigint,"
        " white double, black double, hispanic double, asian double"
    ),
}


def build_post_schema(*fields: str) -> StructType:
    """Return the JSON post schema with ``id`` and the given fields, or all fields by default.

    An explicit schema keeps rare fields that inference could miss, and selecting only a few lets
    the parser skip the rest.
    """
    names = dict.fromkeys(("id", *(fields or POST_FIELDS)))
    return StructType.fromDDL(_build_post_columns_ddl(*names))
