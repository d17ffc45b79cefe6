"""Tables read in key ranges and lists pushed by streams. All rows are made up for the test."""

import random
import tempfile
from eventlens.sinks.kv import FileKeyValueStore, push_list


def test_replayed_pushes_reach_a_list_once(spark):
    store = FileKeyValueStore(tempfile.mkdtemp(prefix="list-"))
    for batch, values in [(0, [1, 2]), (1, [3]), (1, [3, 4]), (2, [5])]:
        push_list(spark.createDataFrame([(f"m{v}", v) for v in values], "value string, version long"), store, "f", batch_id=batch)
    found = store.read_list(spark, "f").orderBy("position").collect()
    assert [(r.position, r.value) for r in found] == [(i, f"m{5 - i}") for i in range(5)]
