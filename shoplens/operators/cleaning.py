"""Clickstream cleaning: completeness filter, exact de-duplication, time parsing.

The cleaned event table is the input of every behaviour, session and
segment job.  Cleaning is one lazy plan with a single shuffle, the one that
de-duplicates rows on all nine raw columns.  Hashing the whole row spreads
even the hottest session over all reducers, so the shuffle does not skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import RAW_EVENT_COLUMNS
from shoplens.sources.tables import require_columns


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing a value in any of ``columns``: NULL, or '' for text."""
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    keep = None
    for name in columns:
        c = F.col(name)
        ok = c.isNotNull()
        if types[name] == "string":
            ok = ok & (c != F.lit(""))
        keep = ok if keep is None else keep & ok
    return df.filter(keep) if keep is not None else df


def drop_duplicate_events(df: DataFrame, columns: Sequence[str] = RAW_EVENT_COLUMNS) -> DataFrame:
    """Keep one copy of rows equal in all raw columns, compared as stored."""
    return df.dropDuplicates(list(columns))


def parse_event_time(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Remove the literal 'UTC', trim, and read the rest as a timestamp without zone."""
    text = F.trim(F.replace(F.col(column), F.lit("UTC"), F.lit("")))
    return df.withColumn(column, text.try_cast("timestamp_ntz"))


def event_time_features(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Day of month, hour, weekday (Monday 0) and weekend, night and daytime flags."""
    t = F.col(column)
    hour = F.hour(t)
    weekday = F.weekday(t)
    return df.select(
        "*",
        F.dayofmonth(t).alias("day"),
        hour.alias("hour"),
        weekday.alias("weekday"),
        (weekday >= 5).alias("is_weekend"),
        ((hour <= 6) | (hour >= 17)).alias("at_night"),
        ((hour >= 7) & (hour <= 16)).alias("during_the_day"),
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw clickstream to cleaned events: complete rows, one copy each, parsed time, flags."""
    require_columns(raw, RAW_EVENT_COLUMNS, "clean_events")
    rows = raw.select(*RAW_EVENT_COLUMNS)
    return event_time_features(parse_event_time(drop_duplicate_events(drop_incomplete(rows))))


def categorized(df: DataFrame, column: str = "category_code") -> DataFrame:
    """Rows whose category is neither NULL nor empty."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != F.lit("")))


def purchase_records(events: DataFrame) -> DataFrame:
    """Cleaned purchases as (user, product, category, session), ordered by session."""
    return (
        events.filter(F.col("event_type") == F.lit("purchase"))
        .select("user_id", "product_id", "category_code", "user_session")
        .orderBy("user_session")
    )
