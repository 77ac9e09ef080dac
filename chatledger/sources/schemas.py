"""Schema definitions for the raw tables and the JSON records."""

_PROFILE_SCHEMA = "struct<gender: string, income: string, profession: string>"

# JSON records, using the source API's field names.
USER_RECORD_SCHEMA = f"""
    id bigint, createdAt string, updatedAt string, firstName string, lastName string,
    address string, city string, country string, zipCode string, email string, birthDate string,
    profile {_PROFILE_SCHEMA},
    subscription array<struct<startDate: string, endDate: string, status: string, amount: string>>
"""
MESSAGE_RECORD_SCHEMA = (
    "id bigint, createdAt string, senderId bigint, receiverId bigint, message string"
)

# Parquet tables. Timestamp strings are stored unparsed; timestamp_ntz values are in UTC.
RAW_USERS_SCHEMA = f"""
    id bigint, created_at string, updated_at string, first_name string, last_name string,
    address string, city string, country string, zip_code string, email string, birth_date string,
    profile {_PROFILE_SCHEMA},
    subscription
        array<struct<start_date: string, end_date: string, status: string, amount: string>>,
    pull_date date
"""
RAW_MESSAGES_SCHEMA = """
    id bigint, created_at string, sender_id bigint, receiver_id bigint, message string,
    pull_date date
"""
API_RESPONSES_SCHEMA = """
    response_id bigint, endpoint string, pulled_at timestamp_ntz, status_code int, body string
"""
USER_LINES_SCHEMA = "line_id bigint, json_text string"
SEALED_MESSAGES_SCHEMA = """
    msg_id bigint, created_at timestamp_ntz, sender_id bigint, receiver_id bigint, message_en string
"""
SEALED_USERS_SCHEMA = """
    user_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, birth_date timestamp_ntz,
    city string, country string, zip_code string, email string,
    first_name_en string, last_name_en string, address_en string
"""
PRIVACY_REQUESTS_SCHEMA = (
    "request_id bigint, user_id bigint, kind string, requested_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "raw_users": RAW_USERS_SCHEMA,
    "raw_messages": RAW_MESSAGES_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "user_lines": USER_LINES_SCHEMA,
    "sealed_messages": SEALED_MESSAGES_SCHEMA,
    "sealed_users": SEALED_USERS_SCHEMA,
    "privacy_requests": PRIVACY_REQUESTS_SCHEMA,
}
