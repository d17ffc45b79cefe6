"""Two live streams give the result of the whole tables, however each is split and whichever runs ahead."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from eventlens.plans import live
from tests.compare import assert_same_rows, duck_for

ENVELOPES = ("score_envelopes", "record_id")
JOBS = [
    (live.score_reading_live_join, "readings", ("sensor_dt_json", "record_id")),
    (live.area_enrich_live, "lookups", ("area_snapshots", "snapshot_id")),
]


def pieces(data_dir, table, order, seed):
    """A table in order of arrival, cut anywhere, also inside a snapshot."""
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).sort_by(order)
    cuts = sorted(random.Random(seed).sample(range(1, rows.num_rows), 4))
    return [rows.slice(low, high - low) for low, high in zip([0, *cuts], [*cuts, rows.num_rows])]


def land(folder, parts):
    os.makedirs(folder, exist_ok=True)
    for part in parts:
        number = len(os.listdir(folder))
        path = os.path.join(folder, f"part-{number}.parquet")
        pq.write_table(part, path)
        # Files are taken by age.
        os.utime(path, (1_700_000_000 + number,) * 2)


@pytest.mark.parametrize("ahead", ["messages", "others"])
@pytest.mark.parametrize("job,option,other", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_any_split_and_order_gives_the_same(spark, small_dir, job, option, other, ahead):
    work = tempfile.mkdtemp(prefix="live-")
    folders = {"messages": f"{work}/messages", option: f"{work}/others"}
    messages, others = pieces(small_dir, *ENVELOPES, seed=1), pieces(small_dir, *other, seed=2)
    first, second = (4, 1) if ahead == "messages" else (1, 4)
    land(folders["messages"], messages[:first])
    land(folders[option], others[:second])
    job(spark, small_dir, root=f"{work}/job", max_files_per_trigger=1, **folders)
    land(folders["messages"], messages[first:])
    land(folders[option], others[second:])
    found = job(spark, small_dir, root=f"{work}/job", max_files_per_trigger=1, **folders)
    assert_same_rows(found, duck_for(small_dir), getattr(live, f"{job.__name__.upper()}_SQL"))
    # What is kept between micro-batches does not grow with what was read.
    assert len(os.listdir(f"{work}/job/state")) <= 4
