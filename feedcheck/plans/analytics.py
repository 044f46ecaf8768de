"""Reports on current bookings and the flat tables: volumes, rankings, shares, lead times.

Rankings use ``row_number`` filtered to the top k; Spark plans that as a per-partition group
limit before the shuffle, so a large group never travels whole. Global orderings are over small
aggregated tables (days, months, destinations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcheck.functions.codes import CANCELLABLE_LABELS
from feedcheck.functions.timestamps import parse_timestamp_text, utc_date, utc_day_text, utc_month_text
from feedcheck.plans import cleansing, flat, history
from feedcheck.sources import feeds

LABEL_COLUMNS = {"free": "free", "cheap": "cheap", "not-cancellable": "not_cancellable"}


def _count() -> F.Column:
    return F.count(F.lit(1))


def top_k(df: DataFrame, group: list[str], order: list[F.Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (no gaps, no shared ranks)."""
    window = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def lead_days(df: DataFrame) -> F.Column:
    return F.datediff(utc_date(F.col("departure_date")), utc_date(F.col("booking_date")))


def nights(df: DataFrame) -> F.Column:
    return F.datediff(utc_date(F.col("arrival_date")), utc_date(F.col("departure_date")))


def cancellable_counts_frame(flat_current: DataFrame) -> DataFrame:
    counts = flat_current.groupBy("cancellation_type").agg(_count().alias("bookings"))
    return counts.withColumn("share", F.col("bookings") / F.sum("bookings").over(Window.partitionBy()))


def popular_destinations_frame(current: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("bookings").desc(), F.col("destination").asc()]
    counts = current.groupBy("destination").agg(_count().alias("bookings"))
    ranked = counts.orderBy(*order).limit(k)  # top-k per map task, then the k best: no full sort
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "destination", "bookings")


def peak_travel_season_frame(current: DataFrame) -> DataFrame:
    counts = current.groupBy(utc_month_text(F.col("departure_date")).alias("month")).agg(_count().alias("bookings"))
    everything = Window.partitionBy()
    return (counts.withColumn("share", F.col("bookings") / F.sum("bookings").over(everything))
            .withColumn("rank", F.row_number().over(Window.orderBy(F.col("bookings").desc(), F.col("month").asc())).cast("int")))


def top_destinations_per_source_frame(current: DataFrame, k: int = 3) -> DataFrame:
    counts = current.groupBy("source", "destination").agg(_count().alias("bookings"))
    return top_k(counts, ["source"], [F.col("bookings").desc(), F.col("destination").asc()], k).select(
        "source", F.col("rank").cast("int"), "destination", "bookings")


def bookings_per_route_frame(current: DataFrame) -> DataFrame:
    return current.groupBy("source", "destination").agg(
        _count().alias("bookings"),
        F.min("booking_date").alias("first_booking"),
        F.max("booking_date").alias("last_booking"),
        F.avg(nights(current)).alias("avg_nights"),
    )


def route_seasonality_frame(current: DataFrame) -> DataFrame:
    """Bookings per route and departure month against the route's monthly mean over that calendar year."""
    months = current.groupBy("source", "destination", utc_month_text(F.col("departure_date")).alias("month")).agg(_count().alias("bookings"))
    year = Window.partitionBy("source", "destination", F.substr("month", F.lit(1), F.lit(4)))
    rows = months.withColumn("yearly_mean", F.sum("bookings").over(year) / 12)
    return rows.withColumn("seasonal_index", F.col("bookings") / F.col("yearly_mean"))


def bookings_by_destination_country_frame(current: DataFrame, airport_list: DataFrame) -> DataFrame:
    """Bookings per destination country; unmatched destinations form the row 'unmatched'.

    The airport list is broadcast: codes are unique three-letter strings, so it can never hold
    more than 26^3 rows whatever the size of the bookings.
    """
    codes = F.broadcast(airport_list.select(F.col("code").alias("destination"), "country", F.lit(True).alias("matched")))
    joined = current.select("destination").join(codes, "destination", "left")
    matched = (joined.where(F.col("matched")).groupBy("country")
               .agg(_count().alias("bookings"), F.countDistinct("destination").alias("airports")))
    unmatched = (joined.where(F.col("matched").isNull())
                 .agg(_count().alias("bookings"))
                 .where(F.col("bookings") > 0)
                 .select(F.lit("unmatched").alias("country"), "bookings", F.lit(0).cast("long").alias("airports")))
    return matched.unionByName(unmatched)


def booking_lead_time_stats_frame(current: DataFrame) -> DataFrame:
    lead = lead_days(current)
    return current.groupBy("destination").agg(
        _count().alias("bookings"),
        F.min(lead).cast("int").alias("min_lead_days"),
        F.max(lead).cast("int").alias("max_lead_days"),
        F.avg(lead).alias("avg_lead_days"),
    )


def trip_length_distribution_frame(current: DataFrame) -> DataFrame:
    return current.groupBy(nights(current).cast("int").alias("nights")).agg(_count().alias("bookings"))


def bookings_per_day_by_type_frame(flat_rows: DataFrame) -> DataFrame:
    """Daily flat-row counts with one column per label (a pivot with fixed values: no extra pass)."""
    day = utc_day_text(F.col("booking_date")).alias("date")
    pivoted = flat_rows.groupBy(day).pivot("cancellation_type", list(LABEL_COLUMNS)).agg(_count())
    labels = [F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("long").alias(name) for label, name in LABEL_COLUMNS.items()]
    out = pivoted.select("date", *labels)
    return out.withColumn("total", sum((F.col(n) for n in LABEL_COLUMNS.values()), F.lit(0)).cast("long"))


def running_bookings_total_frame(per_day: DataFrame) -> DataFrame:
    """Running total and trailing seven calendar days (missing days add 0) over a per-day table."""
    day_number = F.datediff(F.to_date("date"), F.lit("1970-01-01"))
    ordered = Window.orderBy("day_number")
    return (per_day.withColumn("day_number", day_number)
            .withColumn("running_total", F.sum("bookings").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("last_7_days", F.sum("bookings").over(ordered.rangeBetween(-6, 0)))
            .select("date", "bookings", "running_total", "last_7_days"))


def destination_monthly_share_frame(current: DataFrame) -> DataFrame:
    month = utc_month_text(F.col("booking_date")).alias("month")
    counts = current.groupBy(month, "destination").agg(_count().alias("bookings"))
    in_month = Window.partitionBy("month")
    return (counts.withColumn("share", F.col("bookings") / F.sum("bookings").over(in_month))
            .withColumn("rank", F.row_number().over(in_month.orderBy(F.col("bookings").desc(), F.col("destination").asc())).cast("int")))


OPEN_ON_DEFAULT = "2024-04-01 00:00:00"


def cancellable_open_on_frame(flat_current: DataFrame, instant_utc: str = OPEN_ON_DEFAULT) -> DataFrame:
    """Free or cheap bookings whose deadline is at or after T and whose departure is after T."""
    at = parse_timestamp_text(F.lit(instant_utc))
    seconds_left = F.unix_seconds(F.col("cancellation_end_date")) - F.unix_seconds(at)
    return (flat_current.where(F.col("cancellation_type").isin(*CANCELLABLE_LABELS)
                               & (F.col("cancellation_end_date") >= at) & (F.col("departure_date") > at))
            .select("booking_id", "cancellation_type", "cancellation_end_date",
                    F.floor(seconds_left / 86400).cast("int").alias("days_left")))


def enriched_bookings_frame(current: DataFrame, airport_list: DataFrame) -> DataFrame:
    """Current bookings with origin and destination city and country (airports broadcast: <= 26^3 codes)."""
    def side(role: str) -> DataFrame:
        return F.broadcast(airport_list.select(F.col("code").alias(role), F.col("city").alias(f"{role}_city"),
                                               F.col("country").alias(f"{role}_country")))
    return (current.select("booking_id", "source", "destination")
            .join(side("source"), "source", "left").join(side("destination"), "destination", "left")
            .select("booking_id", "source", "destination", "source_city", "source_country",
                    "destination_city", "destination_country"))


def terms_delivery_lag_frame(current: DataFrame, clean_terms: DataFrame) -> DataFrame:
    firsts = current.select("booking_id", "first_extraction_date")
    lag = F.datediff(F.to_date("extraction_date"), F.to_date("first_extraction_date"))
    return (clean_terms.select("booking_id", "extraction_date").join(firsts, "booking_id")
            .groupBy(lag.cast("int").alias("lag_days")).agg(_count().alias("terms_rows")))


def terms_after_departure_audit_frame(flat_current: DataFrame) -> DataFrame:
    end, dep, booked = F.col("cancellation_end_date"), F.col("departure_date"), F.col("booking_date")
    issue = F.when(end > dep, "after_departure").when(end < booked, "before_booking")
    return (flat_current.where(F.col("cancellation_type").isin(*CANCELLABLE_LABELS))
            .withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("booking_id", "cancellation_type", "cancellation_end_date", "departure_date", "issue"))


def known_airport_check_frame(clean: DataFrame, airport_list: DataFrame) -> DataFrame:
    """Well-formed codes of clean bookings missing from the airport list (anti join on a broadcast list)."""
    roles = (clean.select(F.lit("source").alias("role"), F.col("source").alias("code"), "extraction_date")
             .unionByName(clean.select(F.lit("destination").alias("role"), F.col("destination").alias("code"), "extraction_date")))
    known = F.broadcast(airport_list.select("code"))
    return (roles.join(known, "code", "left_anti").groupBy("role", "code")
            .agg(_count().alias("rows"), F.min("extraction_date").alias("first_extraction_date")))


# ---------------------------------------------------------------- jobs

def cancellable_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellable_counts_frame(history.flat_current_frame(spark, tables_dir))


def popular_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popular_destinations_frame(history.current_frame(spark, tables_dir))


def peak_travel_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_travel_season_frame(history.current_frame(spark, tables_dir))


def top_destinations_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_destinations_per_source_frame(history.current_frame(spark, tables_dir))


def route_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_seasonality_frame(history.current_frame(spark, tables_dir))


def bookings_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_per_route_frame(history.current_frame(spark, tables_dir))


def bookings_by_destination_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_by_destination_country_frame(history.current_frame(spark, tables_dir),
                                                 feeds.airports(spark, tables_dir))


def booking_lead_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_lead_time_stats_frame(history.current_frame(spark, tables_dir))


def trip_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_length_distribution_frame(history.current_frame(spark, tables_dir))


def bookings_per_day_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_per_day_by_type_frame(flat.flat_frame(spark, tables_dir))


def running_bookings_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_bookings_total_frame(history.distinct_bookings_per_day(spark, tables_dir))


def destination_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return destination_monthly_share_frame(history.current_frame(spark, tables_dir))


def cancellable_open_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellable_open_on_frame(history.flat_current_frame(spark, tables_dir))


def enriched_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_bookings_frame(history.current_frame(spark, tables_dir), feeds.airports(spark, tables_dir))


def terms_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms_delivery_lag_frame(history.current_frame(spark, tables_dir),
                                    history._clean_terms(spark, tables_dir))


def terms_after_departure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms_after_departure_audit_frame(history.flat_current_frame(spark, tables_dir))


def known_airport_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known_airport_check_frame(history._clean(spark, tables_dir), feeds.airports(spark, tables_dir))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_CURRENT = f"({history.CURRENT_BOOKINGS_SQL})"
_FLAT_CURRENT = f"({history.FLAT_BOOKINGS_CURRENT_SQL})"
_DAYS = "date_diff('day', CAST({a} AS DATE), CAST({b} AS DATE))"

CANCELLABLE_COUNTS_SQL = f"""
SELECT cancellation_type, count(*) AS bookings, count(*) / sum(count(*)) OVER () AS share
FROM {_FLAT_CURRENT} GROUP BY 1
"""

POPULAR_DESTINATIONS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, destination, bookings FROM (
  SELECT destination, count(*) AS bookings, row_number() OVER (ORDER BY count(*) DESC, destination) AS rank
  FROM {_CURRENT} GROUP BY 1) WHERE rank <= 10
"""

PEAK_TRAVEL_SEASON_SQL = f"""
SELECT strftime(departure_date, '%Y-%m') AS month, count(*) AS bookings,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, strftime(departure_date, '%Y-%m')) AS INTEGER) AS rank
FROM {_CURRENT} GROUP BY 1
"""

TOP_DESTINATIONS_PER_SOURCE_SQL = f"""
SELECT source, CAST(rank AS INTEGER) AS rank, destination, bookings FROM (
  SELECT source, destination, count(*) AS bookings,
         row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, destination) AS rank
  FROM {_CURRENT} GROUP BY 1, 2) WHERE rank <= 3
"""

BOOKINGS_PER_ROUTE_SQL = f"""
SELECT source, destination, count(*) AS bookings, min(booking_date) AS first_booking,
       max(booking_date) AS last_booking, avg({_DAYS.format(a='departure_date', b='arrival_date')}) AS avg_nights
FROM {_CURRENT} GROUP BY 1, 2
"""

ROUTE_SEASONALITY_SQL = f"""
SELECT a.source, a.destination, a.month, a.bookings, sum(b.bookings) / 12 AS yearly_mean, a.bookings / (sum(b.bookings) / 12) AS seasonal_index
FROM (SELECT source, destination, strftime(departure_date, '%Y-%m') AS month, count(*) AS bookings FROM {_CURRENT} GROUP BY 1, 2, 3) a
JOIN (SELECT source, destination, strftime(departure_date, '%Y') AS year, count(*) AS bookings FROM {_CURRENT} GROUP BY 1, 2, 3) b
  ON a.source = b.source AND a.destination = b.destination AND starts_with(a.month, b.year)
GROUP BY 1, 2, 3, 4
"""

BOOKING_LEAD_TIME_STATS_SQL = f"""
SELECT destination, count(*) AS bookings, CAST(min(d) AS INTEGER) AS min_lead_days,
       CAST(max(d) AS INTEGER) AS max_lead_days, avg(d) AS avg_lead_days
FROM (SELECT destination, {_DAYS.format(a='booking_date', b='departure_date')} AS d FROM {_CURRENT}) GROUP BY 1
"""

TRIP_LENGTH_DISTRIBUTION_SQL = f"""
SELECT CAST({_DAYS.format(a='departure_date', b='arrival_date')} AS INTEGER) AS nights, count(*) AS bookings
FROM {_CURRENT} GROUP BY 1
"""

BOOKINGS_PER_DAY_BY_TYPE_SQL = f"""
SELECT strftime(booking_date, '%Y-%m-%d') AS date,
       count(*) FILTER (WHERE cancellation_type = 'free') AS free,
       count(*) FILTER (WHERE cancellation_type = 'cheap') AS cheap,
       count(*) FILTER (WHERE cancellation_type = 'not-cancellable') AS not_cancellable,
       count(*) AS total
FROM ({flat.FLAT_BOOKINGS_SQL}) GROUP BY 1
"""

RUNNING_BOOKINGS_TOTAL_SQL = f"""
SELECT date, bookings,
       sum(bookings) OVER (ORDER BY CAST(date AS DATE) ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       sum(bookings) OVER (ORDER BY CAST(date AS DATE) RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS last_7_days
FROM ({history.DISTINCT_BOOKINGS_PER_DAY_SQL})
"""

DESTINATION_MONTHLY_SHARE_SQL = f"""
SELECT strftime(booking_date, '%Y-%m') AS month, destination, count(*) AS bookings,
       count(*) / sum(count(*)) OVER (PARTITION BY strftime(booking_date, '%Y-%m')) AS share,
       CAST(row_number() OVER (PARTITION BY strftime(booking_date, '%Y-%m') ORDER BY count(*) DESC, destination) AS INTEGER) AS rank
FROM {_CURRENT} GROUP BY 1, 2
"""

CANCELLABLE_OPEN_ON_SQL = f"""
SELECT booking_id, cancellation_type, cancellation_end_date,
       CAST(floor(epoch(cancellation_end_date - TIMESTAMP '{OPEN_ON_DEFAULT}') / 86400) AS INTEGER) AS days_left
FROM {_FLAT_CURRENT}
WHERE cancellation_type IN ('free', 'cheap') AND cancellation_end_date >= TIMESTAMP '{OPEN_ON_DEFAULT}'
  AND departure_date > TIMESTAMP '{OPEN_ON_DEFAULT}'
"""

ENRICHED_BOOKINGS_SQL = f"""
SELECT b.booking_id, b.source, b.destination, s.city AS source_city, s.country AS source_country,
       d.city AS destination_city, d.country AS destination_country
FROM {_CURRENT} b LEFT JOIN airports s ON s.code = b.source LEFT JOIN airports d ON d.code = b.destination
"""

BOOKINGS_BY_DESTINATION_COUNTRY_SQL = f"""
SELECT country, count(*) AS bookings, count(DISTINCT destination) AS airports
FROM {_CURRENT} b JOIN airports a ON a.code = b.destination GROUP BY 1
UNION ALL
SELECT 'unmatched', count(*), 0 FROM {_CURRENT} b
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.code = b.destination) HAVING count(*) > 0
"""

KNOWN_AIRPORT_CHECK_SQL = f"""
SELECT role, code, count(*) AS rows, min(extraction_date) AS first_extraction_date FROM (
  SELECT 'source' AS role, source AS code, extraction_date FROM ({cleansing.CLEAN_BOOKING_ROWS_SQL})
  UNION ALL
  SELECT 'destination', destination, extraction_date FROM ({cleansing.CLEAN_BOOKING_ROWS_SQL})
) r WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.code = r.code) GROUP BY 1, 2
"""

TERMS_DELIVERY_LAG_SQL = f"""
SELECT CAST({_DAYS.format(a='b.first_extraction_date', b='c.extraction_date')} AS INTEGER) AS lag_days, count(*) AS terms_rows
FROM ({cleansing.CLEAN_CANCELLATION_ROWS_SQL}) c JOIN {_CURRENT} b USING (booking_id) GROUP BY 1
"""

TERMS_AFTER_DEPARTURE_AUDIT_SQL = f"""
SELECT booking_id, cancellation_type, cancellation_end_date, departure_date,
       CASE WHEN cancellation_end_date > departure_date THEN 'after_departure' ELSE 'before_booking' END AS issue
FROM {_FLAT_CURRENT}
WHERE cancellation_type IN ('free', 'cheap')
  AND (cancellation_end_date > departure_date OR cancellation_end_date < booking_date)
"""
