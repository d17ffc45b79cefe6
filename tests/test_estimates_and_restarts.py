"""Jobs without a single exact answer, checked against brute force: approximate distinct counts
within their stated error, the wall-clock click cap, snapshot polling, and streams that stop
and restart from their checkpoints."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from eventlens.plans import behavior, clicks, envelopes
from tests.compare import spark_rows


def _within_bounds(approx, exact):
    """The stated error: within max(5%, 2) for 95% of windows, within max(15%, 5) for all."""
    assert set(approx) == set(exact), "window sets differ"
    close = sum(abs(approx[w] - u) <= max(0.05 * u, 2) for w, u in exact.items())
    assert close >= 0.95 * len(exact)
    for w, u in exact.items():
        assert abs(approx[w] - u) <= max(0.15 * u, 5), (w, approx[w], u)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_uv_approx_within_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(spark_rows(behavior.hourly_uv_report(spark, data_dir)))
    approx = dict(spark_rows(behavior.hourly_uv_approx(spark, data_dir)))
    _within_bounds(approx, exact)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_uv_sliding_approx_within_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(spark_rows(behavior.daily_uv_sliding(spark, data_dir)))
    approx = dict(spark_rows(behavior.daily_uv_sliding_approx(spark, data_dir)))
    assert exact
    _within_bounds(approx, exact)


def test_daily_uv_sliding_stream_within_error(spark, small_dir):
    exact = dict(spark_rows(behavior.daily_uv_sliding(spark, small_dir)))
    # With so long a delay no view comes too late.
    _within_bounds(dict(spark_rows(behavior.daily_uv_sliding_stream(spark, small_dir, delay="3650 days"))), exact)


def test_daily_uv_sliding_approx_ignores_input_split(spark, small_dir):
    one = sorted(spark_rows(behavior.daily_uv_sliding_approx(spark, small_dir)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(spark_rows(behavior.daily_uv_sliding_approx(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == other


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_click_cap_by_arrival_day_counts_all_days_as_one(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    typed = clicks.ingest_ad_clicks(spark, data_dir).toPandas().sort_values("arrival_id")
    typed["n"] = typed.groupby(["user_id", "ad_id"]).cumcount() + 1
    want = sorted(typed.loc[typed["n"] <= 100, "arrival_id"].tolist())
    got = clicks.click_cap_by_arrival_day(spark, data_dir).toPandas()
    assert sorted(got["arrival_id"].tolist()) == want
    assert got["ingest_day"].nunique() == 1


def test_area_lookup_polling_tags_every_element_from_its_loaded_snapshot(spark, small_dir):
    tagged = envelopes.area_lookup_polling(spark, small_dir).toPandas()
    flat = envelopes.flatten_score_envelopes(spark, small_dir).toPandas()
    assert sorted(zip(tagged["record_id"], tagged["pos"])) == sorted(zip(flat["record_id"], flat["pos"]))
    areas = envelopes.invert_area_lists(spark, small_dir).toPandas()
    lookup = {(int(r.snapshot_id), r.country): r.area for r in areas.itertuples()}
    for r in tagged.itertuples():
        want = lookup.get((int(r.snapshot_id), r.country_code)) if pd.notna(r.snapshot_id) else None
        assert (None if pd.isna(r.area) else r.area) == want


def _split_table(src: str, folder: str, parts: int, order: str) -> list[str]:
    """Write ``src`` sorted by ``order`` as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_click_fraud_stream_survives_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="fraud-stream-")
    landing = os.path.join(work, "landing")
    staged = os.path.join(work, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    paths = _split_table(os.path.join(small_dir, "ad_click_lines.parquet"), staged, 4, "arrival_id")
    root = os.path.join(work, "job")
    for path in paths[:2]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    clicks.ad_click_fraud_stream(spark, small_dir, root=root, source=landing, max_files_per_trigger=1)
    for path in paths[2:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    passed = clicks.ad_click_fraud_stream(spark, small_dir, root=root, source=landing, max_files_per_trigger=1)
    assert sorted(spark_rows(passed)) == sorted(spark_rows(clicks.ad_click_fraud_guard(spark, small_dir)))
    warned = clicks.fraud_stream_warnings(spark, root)
    assert sorted(spark_rows(warned)) == sorted(spark_rows(clicks.click_blacklist(spark, small_dir).select(*warned.columns)))
