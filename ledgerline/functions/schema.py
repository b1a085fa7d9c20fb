"""The fixed event schema and the balance-series schema.

Schemas are always given explicitly, never inferred. Every field is nullable:
landed data can lack any key.
"""

from pyspark.sql import types as T

# The seven fields of one ledger event, in their canonical order.
EVENT_SCHEMA = T.StructType([
    T.StructField("eventType", T.StringType(), True),
    T.StructField("eventId", T.StringType(), True),
    T.StructField("occurredAt", T.StringType(), True),
    T.StructField("accountId", T.StringType(), True),
    T.StructField("initialBalance", T.DecimalType(18, 2), True),
    T.StructField("amount", T.DecimalType(18, 2), True),
    T.StructField("ingestedAt", T.StringType(), True),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The published balance series: one row per movement of an account.
BALANCE_SCHEMA = T.StructType([
    T.StructField("accountId", T.StringType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("eventType", T.StringType(), True),
    T.StructField("delta", T.DecimalType(20, 2), True),
    T.StructField("runningBalance", T.DecimalType(30, 2), True),
])
BALANCE_COLUMNS = [f.name for f in BALANCE_SCHEMA.fields]
