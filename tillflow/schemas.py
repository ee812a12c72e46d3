"""Payload schemas of the four broker topics and names shared across jobs.

Every field is nullable: a field that is missing, null, of the wrong JSON type
or out of range parses to null, and an unparseable payload parses to all nulls.
Ids are parsed as 64-bit integers because they exceed the 32-bit range.
"""

from pyspark.sql import types as T

# Payload times are zone-less text 'YYYY-MM-DD HH:MM:SS[.ffffff]' in UTC;
# image dates are 'YYYY-MM-DD'.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
}

# Topic names as they appear in the control table, and their source tables.
TOPIC_TABLES = {
    "sales": "sales_messages",
    "expenses": "expense_messages",
    "employees": "employee_messages",
    "regions": "region_messages",
}

# Envelope columns of a broker record; (topic, partition, offset) identifies it.
RECORD_KEY = ["topic", "partition", "offset"]

SALE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("sales_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sales_amount", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

EXPENSE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("expense_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("expense_type", T.StringType()),
    T.StructField("expense_amount", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

REGION = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

EMPLOYEE_IMAGE = T.StructType([
    T.StructField("employee_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("joining_date", T.DateType()),
    T.StructField("salary", T.LongType()),
])

IMAGE_FIELDS = [f.name for f in EMPLOYEE_IMAGE.fields]

EMPLOYEE_CHANGE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("before", EMPLOYEE_IMAGE),
    T.StructField("after", EMPLOYEE_IMAGE),
    T.StructField("operation", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

# Only the payload time, for statistics over any topic.
INGESTION_ONLY = T.StructType([T.StructField("ingestion_time", T.TimestampType())])

PROFILE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("hobbies", T.ArrayType(T.StringType())),
])

# Broker envelope as read from a topic table (key and value are bytes).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CONTROL = T.StructType([
    T.StructField("topic_name", T.StringType()),
    T.StructField("last_ingestion_time", T.TimestampType()),
    T.StructField("last_version", T.LongType()),
])
