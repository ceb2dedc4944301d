"""Fixed schemas and names shared by every job.

The person record is bound at read time to a fixed set of fields; nothing is
inferred from the data and no field is added or renamed downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a person record, in declaration order (this is also the order of
# the encoded output).
PERSON_FIELDS = ("uid", "name", "address", "dob", "age")

# Text fields of the record; ``age`` is the only integer.
TEXT_FIELDS = ("uid", "name", "address", "dob")

# Columns of a raw topic record, as a Kafka source returns them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TOPIC_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TOPIC_SCHEMA.fields)

# Defaults of the two streaming jobs.
INPUT_TOPIC = "Test"
WINDOW_LENGTH = "1 minute"
