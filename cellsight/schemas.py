"""Shared schemas and column names."""

from pyspark.sql import types as T

#: A parsed record, in the column order every job returns.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("cgi", T.StringType(), True),
        T.StructField("lastTime", T.LongType(), True),
        T.StructField("phone", T.StringType(), True),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

#: A raw probe line together with the file that delivered it.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), False),
    ]
)

#: Files of the cell-partitioned store hold these columns; ``cgi`` is the
#: directory key. It is declared here so that a read never infers its type.
STORE_READ_SCHEMA = T.StructType(
    [
        T.StructField("lastTime", T.LongType(), True),
        T.StructField("phone", T.StringType(), True),
        T.StructField("cgi", T.StringType(), True),
    ]
)

#: One origin counter of a cell report.
ORIGIN_COUNTER = T.StructType(
    [
        T.StructField("origin_type", T.IntegerType(), True),
        T.StructField("origin_name", T.StringType(), True),
        T.StructField("users", T.LongType(), True),
        T.StructField("nonresidents", T.LongType(), True),
    ]
)

#: Reject reasons of the line parser.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
KEPT = "kept"
