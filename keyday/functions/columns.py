"""Column expressions shared by the loads and the analyses.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Casts that must never silently turn bad data into NULL are written
with ``try_cast`` plus ``raise_error`` so they fail the job whatever the
session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, decimal digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"

# Creation times are ISO 8601 UTC text such as 2026-03-05T14:02:11.250Z; the
# first 19 characters hold the wall time up to whole seconds.
SECONDS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_tokens(c) -> Column:
    """Distinct lower-case tokens of a text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0))


def exact_long(c) -> Column:
    """Decimal text to a signed 64-bit integer; NULL for anything else, white space included."""
    c = _col(c)
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("long"))


def strict_long(c, what: str = "id") -> Column:
    """Decimal text to a signed 64-bit integer; fails on anything else."""
    c = _col(c)
    parsed = exact_long(c)
    return (F.when(c.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"not a 64-bit {what}: "), c)))
            .otherwise(parsed))


def strict_int(c, what: str = "counter") -> Column:
    """A value to a 32-bit integer; out of range or non-numeric fails."""
    c = _col(c)
    parsed = c.cast("string").try_cast("int")
    return (F.when(c.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"not a 32-bit {what}: "),
                                          c.cast("string"))))
            .otherwise(parsed))


def id_cast(c) -> Column:
    return strict_long(c)


def sensitive_cast(c) -> Column:
    return _col(c).cast("boolean")


def verified_flag(c) -> Column:
    """False only for an explicit false (boolean, or staged as 'f'/'false')."""
    text = F.lower(_col(c).cast("string"))
    return F.when(text.isin("f", "false"), F.lit(False)).otherwise(F.lit(True))


def timestamp_parse(c) -> Column:
    """ISO 8601 UTC text to a zone-less timestamp, fraction dropped."""
    return F.to_timestamp_ntz(F.substring(_col(c), 1, 19), F.lit(SECONDS_PATTERN))


def day_of(created_at) -> Column:
    """UTC calendar day of an ISO 8601 creation time."""
    return F.to_date(timestamp_parse(created_at))


def day_format(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd")


def keyword_date_key(keyword, day) -> Column:
    """keyword + '_' + yyyy-MM-dd; NULL when either part is NULL."""
    return F.concat(_col(keyword), F.lit("_"), F.date_format(_col(day), "yyyy-MM-dd"))


def place_id_extract(geo) -> Column:
    """place_id of a geo struct (NULL-safe)."""
    return _col(geo).getField("place_id")


def place_id_from_json(geo_text) -> Column:
    return F.get_json_object(_col(geo_text), "$.place_id")


def edited_flag(history) -> Column:
    """True when the edit history has a non-empty second element."""
    return F.coalesce(F.length(F.get(_col(history), 1)) > 0, F.lit(False))


def edited_flag_from_json(history_text) -> Column:
    return F.coalesce(
        F.length(F.get_json_object(_col(history_text), "$[1]")) > 0, F.lit(False))


METRIC_FIELDS = [
    ("retweet_count", "retweet_cnt"),
    ("reply_count", "reply_cnt"),
    ("like_count", "like_cnt"),
    ("quote_count", "quote_cnt"),
    ("impression_count", "impression_cnt"),
]


def metric_columns(metrics) -> list[Column]:
    """The five counters of a metrics struct as checked 32-bit integers."""
    m = _col(metrics)
    return [strict_int(m.getField(src), src).alias(dst) for src, dst in METRIC_FIELDS]


def metric_columns_from_json(metrics_text) -> list[Column]:
    """The five counters of metrics JSON text, parsed once."""
    schema = "struct<" + ",".join(f"{src}:string" for src, _ in METRIC_FIELDS) + ">"
    parsed = F.from_json(_col(metrics_text), schema)
    return [strict_int(parsed.getField(src), src).alias(dst) for src, dst in METRIC_FIELDS]


def text_length(c) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))
