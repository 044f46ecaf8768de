"""Fixed schemas of the feeds and of every stored table."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType(), T.DoubleType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


BOOKING_FIELDS = ("booking_id", "booking_date", "arrival_date", "departure_date", "source", "destination")
CANCELLATION_FIELDS = ("bookingid", "cancellation_type", "enddate")

# Delivered CSV layouts, bound by position.
RAW_BOOKINGS = struct(*[(n, S) for n in BOOKING_FIELDS])
RAW_CANCELLATIONS = struct(("bookingid", S), ("cancellation_type", I), ("enddate", S))

CLEAN_BOOKINGS = struct(
    ("booking_id", L), ("booking_date", TS), ("arrival_date", TS), ("departure_date", TS),
    ("source", S), ("destination", S), ("rowKey", L), ("extraction_date", S),
)
CLEAN_CANCELLATIONS = struct(
    ("booking_id", L), ("cancellation_code", I), ("end_date", TS), ("rowKey", L), ("extraction_date", S),
)
ERRORS = struct(
    ("rowKey", S), ("stage", S), ("fieldName", S), ("fieldValue", S), ("error", S), ("extraction_date", S),
)
FLAT_BOOKINGS = struct(
    ("booking_id", L), ("booking_date", TS), ("arrival_date", TS), ("departure_date", TS),
    ("source", S), ("destination", S), ("cancellation_end_date", TS), ("cancellation_type", S),
    ("extraction_date", S),
)
BOOKINGS_PER_DAY = struct(("date", S), ("num_bookings", L))
CANCELLABLE_BOOKINGS = struct(("booking_id", L), ("cancellation_type", S), ("cancellation_end_date", TS))


def without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])
