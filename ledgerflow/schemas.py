"""Record schemas and the log envelope.

Every record field is a required string or double. The envelope adds what
the log itself knows about a record: its key, record time, partition and
offset; changelogs add a delete flag.
"""

from pyspark.sql import types as T

S, D, L, I, TS, B, BIN = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                          T.TimestampType(), T.BooleanType(), T.BinaryType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Value records, fields in their declared order.
BANK_TRANSFER = _struct(("amount", D), ("debtor", S), ("credit", S),
                        ("date", S), ("location", S))
USER = _struct(("name", S), ("city", S))
BANK_TRANSFER_WITH_USER = _struct(
    ("banktransfer_amount", D), ("banktransfer_debtor", S),
    ("banktransfer_credit", S), ("banktransfer_date", S),
    ("banktransfer_location", S), ("user_name", S), ("user_city", S))
USER_OPERATION = _struct(("client", S), ("amount", D))
USER_BALANCE = _struct(("client", S), ("amount", D))

# Decoded topics as stored tables: envelope plus value fields.
TRANSFER_LOG = _struct(("seq", L), ("part", I), ("key", S), ("ts", TS),
                       *[(f.name, f.dataType) for f in BANK_TRANSFER.fields])
USER_LOG = _struct(("seq", L), ("part", I), ("key", S), ("ts", TS),
                   ("name", S), ("city", S), ("deleted", B))
RAW_LINES = _struct(("line_id", L), ("path", S), ("line_no", L), ("line", S))
RAW_RECORDS = _struct(("log_pos", L), ("topic", S), ("part", I), ("ts", TS),
                      ("key", T.BinaryType()), ("value", T.BinaryType()))
SCHEMA_REGISTRY = _struct(("schema_id", I), ("subject", S), ("version", I),
                          ("schema_text", S))
BALANCE_REQUESTS = _struct(("request_id", L), ("client", S), ("asked_at", TS))

TABLE_SCHEMAS = {
    "transfer_log": TRANSFER_LOG,
    "instant_log": TRANSFER_LOG,
    "user_log": USER_LOG,
    "user_lines": RAW_LINES,
    "transfer_lines": RAW_LINES,
    "raw_records": RAW_RECORDS,
    "bank_feed": RAW_RECORDS,
    "schema_registry": SCHEMA_REGISTRY,
    "balance_requests": BALANCE_REQUESTS,
}

TRANSFER_VALUE_COLUMNS = [f.name for f in BANK_TRANSFER.fields]
