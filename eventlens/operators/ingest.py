"""Parsers that turn raw lines and JSON messages into typed rows.

Each ``parse_*`` keeps every input row and adds an ``error`` column: null for a good row,
else a short reason. :func:`good_rows` and :func:`bad_rows` split the result, so one scan
feeds both the typed table and its quarantine. All parsing is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import field, split_all, strict_double, strict_long, trim_controls
from eventlens.functions.time import from_epoch, parse_in_zone

ERROR = "error"

ACCESS_LOG_TIME = "d/M/yyyy:H:m:s"
SENSOR_DT_TIME = "yyyy-MM-dd HH:mm:ss"


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col(ERROR).isNull()).drop(ERROR)


def bad_rows(parsed: DataFrame, id_col: str) -> DataFrame:
    return parsed.filter(F.col(ERROR).isNotNull()).select(id_col, ERROR)


def set_aside(parsed: DataFrame, id_col: str, path: str, mode: str = "errorifexists") -> None:
    """Write the bad rows' ids and reasons to the folder ``path``.

    A stream passes ``mode="overwrite"``, so that a replayed batch replaces its own folder.
    """
    bad_rows(parsed, id_col).write.mode(mode).parquet(path)


def _first_error(*checks: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def parse_access_log(lines: DataFrame, zone: str = "UTC", id_col: str = "arrival_id") -> DataFrame:
    """Access-log lines ``ip user - time zone method url``, split on single spaces.

    Fields 0, 1, 3, 5 and 6 are kept and trimmed; the time ``d/M/yyyy:H:m:s`` is read in
    ``zone`` and field 4 is ignored. Fewer than seven fields or an unreadable time is bad.
    """
    parts = split_all(F.col("value"), " ")
    df = lines.select(id_col, "value", parts.alias("_p"))
    time_text = trim_controls(field(F.col("_p"), 3))
    df = df.select(
        id_col,
        trim_controls(field(F.col("_p"), 0)).alias("ip"),
        trim_controls(field(F.col("_p"), 1)).alias("user_id"),
        parse_in_zone(time_text, ACCESS_LOG_TIME, zone).alias("event_time"),
        trim_controls(field(F.col("_p"), 5)).alias("method"),
        trim_controls(field(F.col("_p"), 6)).alias("url"),
        F.size("_p").alias("_n"),
        F.col("value").isNull().alias("_null"),
    )
    error = _first_error(
        (F.col("_null"), "null line"),
        (F.col("_n") < 7, "too few fields"),
        (F.col("event_time").isNull(), "bad time"),
    )
    return df.withColumn(ERROR, error).drop("_n", "_null")


def parse_ad_clicks(lines: DataFrame, id_col: str = "arrival_id", keep_value: bool = False) -> DataFrame:
    """Ad-click lines ``user_id,ad_id,province,city,epoch_seconds``; extra fields are ignored.

    With ``keep_value`` the raw line stays beside the parsed fields, for a quarantine.
    """
    parts = split_all(F.col("value"), ",")
    raw = ["value"] if keep_value else []
    df = lines.select(id_col, *raw, F.col("value").isNull().alias("_null"), parts.alias("_p"))
    f = [trim_controls(field(F.col("_p"), i)) for i in range(5)]
    df = df.select(
        id_col,
        *raw,
        strict_long(f[0]).alias("user_id"),
        strict_long(f[1]).alias("ad_id"),
        f[2].alias("province"),
        f[3].alias("city"),
        from_epoch(strict_long(f[4])).alias("event_time"),
        F.size("_p").alias("_n"),
        "_null",
    )
    error = _first_error(
        (F.col("_null"), "null line"),
        (F.col("_n") < 5, "too few fields"),
        (F.col("user_id").isNull(), "bad user_id"),
        (F.col("ad_id").isNull(), "bad ad_id"),
        (F.col("event_time").isNull(), "bad time"),
    )
    return df.withColumn(ERROR, error).drop("_n", "_null")


def parse_user_behavior(lines: DataFrame, id_col: str = "arrival_id") -> DataFrame:
    """User-behaviour lines ``user_id,product_id,category_id,behavior,epoch_seconds,session_id``."""
    parts = split_all(F.col("value"), ",")
    df = lines.select(id_col, F.col("value").isNull().alias("_null"), parts.alias("_p"))
    f = [trim_controls(field(F.col("_p"), i)) for i in range(6)]
    df = df.select(
        id_col,
        strict_long(f[0]).alias("user_id"),
        strict_long(f[1]).alias("product_id"),
        strict_long(f[2]).alias("category_id"),
        f[3].alias("behavior"),
        from_epoch(strict_long(f[4])).alias("event_time"),
        f[5].alias("session_id"),
        F.size("_p").alias("_n"),
        "_null",
    )
    error = _first_error(
        (F.col("_null"), "null line"),
        (F.col("_n") < 6, "too few fields"),
        (F.col("user_id").isNull(), "bad user_id"),
        (F.col("product_id").isNull(), "bad product_id"),
        (F.col("category_id").isNull(), "bad category_id"),
        (F.col("event_time").isNull(), "bad time"),
    )
    return df.withColumn(ERROR, error).drop("_n", "_null")


def _json(value: Column) -> Column:
    """The text as a Variant if it is one JSON object and nothing else, else null; to be selected as a column.

    The parser stops after the first value, so the text is read as the only element of an array:
    anything that follows the object then makes the array invalid or longer. The result is generated as a row of its own,
    because Spark would repeat the parse in every filter on a field of a plain column.
    """
    text = F.btrim(value, F.lit(" \t\n\r"))
    wrapped = F.when(text.startswith("{") & text.endswith("}"), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    return F.explode(F.transform(F.array(wrapped), lambda w: F.when(_get(w, "$[1]", "variant").isNull(), _get(w, "$[0]", "variant"))))


def _number(v: Column, path: str) -> Column:
    """A JSON number or quoted decimal as a double; other types and texts are null."""
    return strict_double(_get(v, path, "string"))


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def parse_sensor_datetime(messages: DataFrame, zone: str = "UTC", id_col: str = "record_id") -> DataFrame:
    """JSON readings ``{"dt": "yyyy-MM-dd HH:mm:ss", "countryCode": .., "temperature": ..}``.

    The temperature may be a number or a quoted decimal or ``NaN``. Values arrive quoted or
    not, so fields are read from a Variant and cast, never through a typed JSON schema that
    would turn quoted numbers into nulls.
    """
    v = _json(F.col("value"))
    df = messages.select(id_col, v.alias("_v"))
    dt_text = _get(F.col("_v"), "$.dt", "string")
    df = df.select(
        id_col,
        parse_in_zone(dt_text, SENSOR_DT_TIME, zone).alias("event_time"),
        trim_controls(_get(F.col("_v"), "$.countryCode", "string")).alias("country"),
        _number(F.col("_v"), "$.temperature").alias("temperature"),
        F.col("_v").isNull().alias("_bad_json"),
    )
    error = _first_error(
        (F.col("_bad_json"), "not json"),
        (F.col("event_time").isNull(), "bad dt"),
        (F.col("country").isNull(), "missing countryCode"),
        (F.col("temperature").isNull(), "bad temperature"),
    )
    return df.withColumn(ERROR, error).drop("_bad_json")


def parse_site_signs(messages: DataFrame) -> DataFrame:
    """``site, published_at`` of each message; the site is empty unless the message is a JSON object that names one as text."""
    site = _get(F.col("_v"), "$.site", "variant")
    text = F.when(F.schema_of_variant(site) == "STRING", _get(F.col("_v"), "$.site", "string"))
    return messages.select("published_at", _json(F.col("value")).alias("_v")).select(F.coalesce(text, F.lit("")).alias("site"), "published_at")


def parse_sensor_epoch(messages: DataFrame, local_offset: str = "+08:00", id_col: str = "record_id") -> DataFrame:
    """JSON readings with every value quoted: ``timestamp`` (epoch ms), ``countryCode``, ``temperature``.

    ``local_time`` is the wall clock of the instant at the fixed ``local_offset``.
    """
    v = _json(F.col("value"))
    df = messages.select(id_col, v.alias("_v"))
    millis = strict_long(_get(F.col("_v"), "$.timestamp", "string"))
    df = df.select(
        id_col,
        from_epoch(millis, 1000).alias("event_time"),
        trim_controls(_get(F.col("_v"), "$.countryCode", "string")).alias("country"),
        _number(F.col("_v"), "$.temperature").alias("temperature"),
        F.col("_v").isNull().alias("_bad_json"),
    )
    local = F.convert_timezone(F.lit("UTC"), F.lit(local_offset), F.col("event_time").cast("timestamp_ntz"))
    df = df.select(
        id_col, "event_time", local.alias("local_time"), "country", "temperature", "_bad_json"
    )
    error = _first_error(
        (F.col("_bad_json"), "not json"),
        (F.col("event_time").isNull(), "bad timestamp"),
        (F.col("country").isNull(), "missing countryCode"),
        (F.col("temperature").isNull(), "bad temperature"),
    )
    return df.withColumn(ERROR, error).drop("_bad_json")


def parse_envelopes(messages: DataFrame, id_col: str = "record_id", keep: tuple[str, ...] = ("published_at",)) -> DataFrame:
    """Score envelopes ``{"dt": .., "countryCode": .., "data": [ {..}, .. ]}`` at message level.

    Adds ``dt``, ``country_code`` (text or null), ``elements`` (the ``data`` array as Variants)
    and ``error``: null values, invalid JSON and missing, null or non-array ``data`` are bad.
    """
    v = _json(F.col("value"))
    cols = [c for c in keep if c in messages.columns]
    df = messages.select(id_col, *cols, v.alias("_v"))
    df = df.select(
        id_col,
        *cols,
        _get(F.col("_v"), "$.dt", "string").alias("dt"),
        _get(F.col("_v"), "$.countryCode", "string").alias("country_code"),
        _get(F.col("_v"), "$.data", "array<variant>").alias("elements"),
        F.col("_v").isNull().alias("_bad_json"),
    )
    error = _first_error((F.col("_bad_json"), "not json"), (F.col("elements").isNull(), "data is not an array"))
    return df.withColumn(ERROR, error).drop("_bad_json")


def explode_elements(envelopes: DataFrame) -> DataFrame:
    """One row per element of good envelopes, with ``pos`` (0-based) and the element Variant."""
    cols = [c for c in envelopes.columns if c not in ("elements", ERROR)]
    good = good_rows(envelopes) if ERROR in envelopes.columns else envelopes
    return good.select(*cols, F.posexplode("elements").alias("pos", "element"))


def typed_elements(rows: DataFrame, id_col: str = "record_id", extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Element rows as ``record_id, pos, dt, country_code, type, score, level`` plus ``extra``.

    ``score`` may arrive as a JSON number or a quoted number; unreadable fields are null.
    """
    e = F.col("element")
    return rows.select(
        id_col,
        F.col("pos").cast("int").alias("pos"),
        "dt",
        "country_code",
        _get(e, "$.type", "string").alias("type"),
        _number(e, "$.score").alias("score"),
        _get(e, "$.level", "string").alias("level"),
        *extra,
    )


def flatten_envelopes(messages: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Typed element rows: ``record_id, pos, dt, country_code, type, score, level``."""
    return typed_elements(explode_elements(parse_envelopes(messages, id_col)), id_col)
