"""Lookup enrichment: inverting list-valued lookups, picking the snapshot current at a time,
joining facts to a lookup, and merging looked-up fields into JSON elements.

A lookup snapshot is a ``(key, value)`` table. Joins carry no hints: Spark broadcasts a lookup
when its measured size allows, and shuffles it otherwise. Picking a snapshot version per fact is an equi-join on the UTC day of the fact's
time against each version's validity days, then a range filter, so no fact is compared with
every version and nothing runs on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import split_tokens
from eventlens.operators.prefix import running_aggregate

_DAY_US = 86_400 * 1_000_000


def invert_lists(snapshots: DataFrame, sep: str = ",", keys: Sequence[str] = ("snapshot_id", "snapshot_at")) -> DataFrame:
    """Turn ``field -> "a,b,c"`` entries into one ``country -> area`` row per member and snapshot.

    Members are split as tokens (trailing empty pieces dropped, inner ones kept), not trimmed.
    When two fields of one snapshot list the same member, the greatest field name wins.
    """
    keys = list(keys)
    rows = snapshots.filter(F.col("field").isNotNull() & F.col("value").isNotNull())
    members = rows.select(*keys, "field", F.explode(split_tokens(F.col("value"), sep)).alias("country"))
    return members.groupBy(*keys, "country").agg(F.max("field").alias("area"))


def non_empty_versions(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot with at least one non-null field: ``snapshot_id, snapshot_at``."""
    return snapshots.filter(F.col("field").isNotNull()).groupBy("snapshot_id").agg(F.max("snapshot_at").alias("snapshot_at"))


def latest_version(snapshots: DataFrame, as_of: str | None = None) -> DataFrame:
    """The one-row table of the greatest non-empty snapshot id (at or before ``as_of``)."""
    versions = non_empty_versions(snapshots)
    if as_of is not None:
        versions = versions.filter(F.col("snapshot_at") <= F.to_timestamp(F.lit(as_of)))
    return versions.agg(F.max("snapshot_id").alias("snapshot_id")).filter(F.col("snapshot_id").isNotNull())


def version_days(snapshots: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Validity of each non-empty snapshot as ``snapshot_id, valid_from_us, valid_to_us, day``.

    A version is valid from its load time until the next one's; the first is also valid
    before it and the last after it. Each version gets one row per UTC day it covers, within
    ``first_day`` to ``last_day`` (days since the epoch) for the open ends. Versions are
    ordered by load time, then id, so of two loaded at the same instant the later id wins.
    """
    versions = non_empty_versions(snapshots).withColumn("_at", F.unix_micros("snapshot_at"))
    order = Window.orderBy("_at", "snapshot_id")
    # The version list is a lookup's history (a few rows per day), so one ordered pass is small.
    bounded = versions.select(
        "snapshot_id",
        F.when(F.lag("_at").over(order).isNull(), F.lit(first_day) * _DAY_US).otherwise(F.col("_at")).alias("valid_from_us"),
        F.coalesce(F.lead("_at").over(order), (F.lit(last_day) + 1) * _DAY_US).alias("valid_to_us"),
    ).filter(F.col("valid_from_us") < F.col("valid_to_us"))
    days = F.sequence(F.floor(F.col("valid_from_us") / _DAY_US), F.floor((F.col("valid_to_us") - 1) / _DAY_US))
    return bounded.select("*", F.explode(days).alias("_day"))


def pick_version(facts: DataFrame, snapshots: DataFrame, time_col: str, out: str = "snapshot_id") -> DataFrame:
    """Add ``out``: the non-empty snapshot current at ``time_col`` (the latest loaded at or
    before it, else the first one), or null when there is no non-empty snapshot."""
    versions = non_empty_versions(snapshots)
    bounds = versions.agg(F.unix_micros(F.min("snapshot_at")).alias("lo"), F.unix_micros(F.max("snapshot_at")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return facts.withColumn(out, F.lit(None).cast("bigint"))
    first_day, last_day = bounds["lo"] // _DAY_US, bounds["hi"] // _DAY_US
    table = version_days(snapshots, first_day, last_day).select(
        F.col("snapshot_id").alias(out), "valid_from_us", "valid_to_us", F.col("_day").alias("_vday"))
    # Fact times outside the snapshots' span are clamped into it, where the open-ended first
    # and last versions are valid.
    t = F.least(F.greatest(F.unix_micros(time_col), F.lit(first_day * _DAY_US)), F.lit((last_day + 1) * _DAY_US - 1))
    keyed = facts.withColumn("_t_us", t).withColumn("_fday", F.floor(F.col("_t_us") / _DAY_US))
    cond = (keyed["_fday"] == table["_vday"]) & (keyed["_t_us"] >= table["valid_from_us"]) & (keyed["_t_us"] < table["valid_to_us"])
    joined = keyed.join(table, cond, "left")
    return joined.drop("_t_us", "_fday", "_vday", "valid_from_us", "valid_to_us")


def latest_before(facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, value: Column, out: str,
                  bucket_us: int = 60_000_000) -> DataFrame:
    """Add ``out``: the greatest ``value`` of ``versions`` with the same keys and a time ``at`` not after the fact's.

    ``at`` counts microseconds. A ``value`` that starts with it gives the latest version. Rows of one key are
    spread by time, so neither side is compared pair by pair and no task holds a frequent key whole.
    """
    keys = list(keys)
    rows = facts.withColumn("_fact", F.lit(True)).unionByName(
        versions.select(*keys, at, value.alias("_version"), F.lit(False).alias("_fact")), allowMissingColumns=True)
    # Of equal times, versions come before facts.
    found = running_aggregate(rows, keys, at, F.col("_version"), out, "max", width=bucket_us, then=["_fact"])
    return found.filter("_fact").drop("_fact", "_version")


def still_current(versions: DataFrame, keys: Sequence[str], at: str, since: int) -> DataFrame:
    """The versions that hold for some time from ``since`` on: each key's latest before it, all of its time, and later ones."""
    last = versions.filter(F.col(at) <= since).groupBy(*keys).agg(F.max(at).alias("_last"))
    if not keys:
        return versions.join(last, F.col("_last").isNull() | (F.col(at) >= F.col("_last"))).drop("_last")
    return versions.join(last, list(keys), "left").filter(F.col("_last").isNull() | (F.col(at) >= F.col("_last"))).drop("_last")


def lookup_join(facts: DataFrame, lookup: DataFrame, on: Sequence[tuple[str, str]], how: str = "left") -> DataFrame:
    """Join facts to a lookup on pairs ``(fact column, lookup column)``, exact equality.

    The lookup must hold at most one row per key so that the join never multiplies facts;
    its key columns are dropped from the result.
    """
    cond = [facts[f] == lookup[k] for f, k in on]
    out = facts.join(lookup, cond, how)
    return out.drop(*[lookup[k] for _, k in on])


def merge_fields(element: Column, fields: dict[str, Column]) -> Column:
    """JSON text of a Variant object with ``fields`` set on it.

    The element keeps every field it arrived with and its JSON value as received; ``fields``
    replace fields of those names. Fields whose value is null (SQL or JSON null) are left out.
    A non-object element gives null.
    """
    own = F.try_variant_get(element, "$", "map<string,variant>")
    names = F.array(*[F.lit(n) for n in fields])
    kept = F.map_filter(own, lambda k, v: v.isNotNull() & ~F.is_variant_null(v) & ~F.array_contains(names, k))
    added = F.map_filter(
        F.map_from_arrays(names, F.array(*[c.cast("string").cast("variant") for c in fields.values()])),
        lambda k, v: v.isNotNull(),
    )
    return F.to_json(F.map_concat(kept, added))
