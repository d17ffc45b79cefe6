"""Operators on small rows built here, compared with brute-force Python.

Every line and reading below is made up for the test.
"""

import datetime as dt
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import split_tokens, strict_long, trim_controls
from eventlens.operators import fraud, ingest, ranking, together, windows
from eventlens.operators.prefix import running_aggregate, row_number_by
from eventlens.operators.visitors import sliding_distinct, sliding_distinct_approx
from eventlens.streaming.late_updates import corrected_lists


def test_text_helpers(spark):
    rows = [("\t 42\r",), ("+7",), ("-3",), ("1.5",), ("",), (None,), ("99999999999999999999",), ("a,,b,,",), (",,",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(trim_controls(F.col("s")).alias("t"), strict_long(trim_controls(F.col("s"))).alias("n"),
                    split_tokens(F.col("s")).alias("tok")).collect()
    assert [r.t for r in got] == ["42", "+7", "-3", "1.5", "", None, "99999999999999999999", "a,,b,,", ",,"]
    assert [r.n for r in got] == [42, 7, -3, None, None, None, None, None, None]
    assert got[7].tok == ["a", "", "b"]
    assert got[8].tok == []
    assert got[4].tok == [""]


def test_parse_ad_clicks_sets_bad_lines_aside(spark):
    lines = [(1, "10,20,north,city,1709510414"), (2, " 11 ,21,north,city,1709510415,extra"), (3, "x,20,a,b,1"),
             (4, "10,20,a,b"), (5, None), (6, "10,20,a,b,1.5"), (7, "10,20,,,0")]
    parsed = ingest.parse_ad_clicks(spark.createDataFrame(lines, "arrival_id long, value string"))
    by_id = {r.arrival_id: r for r in parsed.collect()}
    assert by_id[1].error is None and by_id[1].user_id == 10
    assert by_id[1].event_time == dt.datetime(2024, 3, 4, 0, 0, 14)
    assert by_id[2].error is None and by_id[2].user_id == 11
    assert by_id[3].error == "bad user_id"
    assert by_id[4].error == "too few fields"
    assert by_id[5].error == "null line"
    assert by_id[6].error == "bad time"
    assert by_id[7].error is None and by_id[7].province == ""


@pytest.mark.parametrize("kind", ["sum", "max", "min"])
def test_running_aggregate_with_hot_key_matches_brute_force(spark, kind):
    rnd = random.Random(7)
    # Key "hot" holds about half of the rows; a small bucket width makes it span many buckets.
    rows = [(i, "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", None]),
             None if rnd.random() < 0.1 else rnd.randint(-50, 50)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    for inclusive in (True, False):
        got = {r.seq: r.out for r in running_aggregate(df, ["k"], "seq", F.col("v"), "out", kind, inclusive, width=16).collect()}
        seen = {}
        for seq, k, v in rows:
            prior = seen.get(k, [])
            vals = [x for x in (prior + [v] if inclusive else prior) if x is not None]
            want = None if not vals else {"sum": sum, "max": max, "min": min}[kind](vals)
            assert got[seq] == want, (kind, inclusive, seq)
            seen[k] = prior + [v]


def test_click_numbering_and_warnings(spark):
    base = dt.datetime(2024, 1, 1, 23, 59, 0)
    rows = [(i, 1, 9, "p", "c", base + dt.timedelta(seconds=i)) for i in range(1, 106)]
    rows += [(1000, 2, 9, "p", "c", base)]
    df = spark.createDataFrame(rows, "arrival_id long, user_id long, ad_id long, province string, city string, "
                                     "event_time timestamp")
    numbered = fraud.number_clicks(df)
    passed = {r.arrival_id for r in fraud.passing(numbered, 3).collect()}
    # Arrivals 1..59 of user 1 fall before midnight UTC (base is 23:59:00); day two starts at 60.
    assert passed == {1, 2, 3, 60, 61, 62, 1000}
    warns = sorted(fraud.warnings(numbered, 3).collect(), key=lambda r: r.arrival_id)
    assert sorted(r.arrival_id for r in warns) == [4, 63]
    assert warns[0].message == "用户1 对广告：9 点击超过 3 次"


def _brute_sliding(times_users, size_s, slide_s):
    windows = {}
    for t, u in times_users:
        m = t // slide_s
        for end in range(m + 1, m + size_s // slide_s + 1):
            windows.setdefault(end * slide_s, set()).add(u)
    return {end: len(users) for end, users in windows.items()}


def test_sliding_distinct_matches_brute_force(spark):
    rnd = random.Random(3)
    # Bursts with gaps longer than the window, a repeated user and a null user.
    times = [rnd.randint(0, 600) for _ in range(150)] + [rnd.randint(5000, 5300) for _ in range(50)]
    pairs = [(t, rnd.choice(["u1", "u2", "u3", "u4", "u5", "u6", None])) for t in times] + [(10, "u1"), (10, "u1")]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=t), u) for t, u in pairs],
                               "event_time timestamp, user_id string")
    epoch0 = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    want = _brute_sliding([(epoch0 + t, u) for t, u in pairs if u is not None], 300, 60)
    got = {int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()): r.uv
           for r in sliding_distinct(df, F.col("user_id"), "event_time", "5 minutes", "60 seconds").collect()}
    assert got == want
    approx = {int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()): r.uv
              for r in sliding_distinct_approx(df, F.col("user_id"), "event_time", "5 minutes", "60 seconds").collect()}
    # Small counts stay exact in the sketch's list mode; windows holding only null users are absent.
    assert approx == want


def test_row_number_by_is_dense_per_key(spark):
    rows = [(i, i % 3) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, k long")
    got = row_number_by(df, ["k"], "seq", "rn", width=8).collect()
    per_key = {}
    for r in sorted(got, key=lambda r: r.seq):
        per_key[r.k] = per_key.get(r.k, 0) + 1
        assert r.rn == per_key[r.k]


def test_top_pages_of_many_follow_few_through_the_windows(spark):
    """Made-up views: four busy pages, two of which are busy in turns, among thousands that are seen once."""
    views = spark.range(40000).selectExpr("timestamp_seconds(1709510400 + id % 60) AS event_time", "concat('/', id) AS url")
    busy = spark.range(6000).selectExpr("timestamp_seconds(1709510400 + id % 60) AS event_time",
                                        "concat('busy', id % 3 + CASE WHEN id % 60 > 30 THEN 1 ELSE 0 END) AS url")
    rows = views.union(busy)
    expected = ranking.top_n(windows.window_count(rows, ["url"], "event_time", "30 seconds", "5 seconds"), 3)
    found = ranking.top_n_of_many(rows, "30 seconds", "5 seconds", 3)
    assert sorted(found.collect()) == sorted(expected.collect())


def test_partners_of_large_groups_equal_brute_force(spark):
    pick = random.Random(3)
    groups = [pick.sample(range(40), pick.choice([1, 2, 3, 4, 25])) for _ in range(30)] + [list(range(30, 80))] * 2
    rows = spark.createDataFrame([(g, i) for g, items in enumerate(groups) for i in items + items[:1]], "g int, i long")
    counts = Counter((a, b) for items in groups for a in items for b in items if a != b)
    wanted = set()
    for a in range(80):
        best = sorted((-n, b) for (x, b), n in counts.items() if x == a)[:10]
        wanted |= {(a, rank, b, -n) for rank, (n, b) in enumerate(best, 1)}
    for large in (1000, 4, 0):
        assert {tuple(r) for r in together.often_together(rows, ["g"], "i", 10, large).collect()} == wanted


def test_visitors_that_come_back_count_once_in_each_sliding_window(spark):
    pick = random.Random(3)
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(pick.choice("ab"), pick.choice(["u", "v", "-", None]), start + dt.timedelta(milliseconds=pick.randrange(300_000))) for _ in range(120)]
    out = windows.window_pv_uv(spark.createDataFrame(rows, "url string, user string, at timestamp"), ["url"], "user", "at", "60 seconds", "5 seconds")
    expected = {}
    for url, user, at in rows:
        for k in range(12):
            expected.setdefault((url, int(at.timestamp()) // 5 * 5 + 5 + 5 * k), []).append(user)
    found = {(r.url, r.end): (r.pv, r.uv) for r in out.select("url", F.unix_seconds("window_end").alias("end"), "pv", "uv").collect()}
    assert found == {key: (len(users), len(set(users) - {None})) for key, users in expected.items()}
    # Users are counted before rows are copied into the windows.
    plan = out._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copies = [line for line in plan if "Expand" in line or "Generate" in line]
    assert copies and not any("user#" in line for line in copies)


def test_corrected_lists_of_many_windows_in_one_call():
    pick, rows, expected = random.Random(2), [], []
    for window in range(30):
        views = {url: pick.randrange(1, 6) for url in pick.sample("abcdefgh", pick.randrange(4))}
        rows += [(window, url, None, count) for url, count in views.items()]
        for arrival in range(pick.randrange(12)):
            url = pick.choice("abcdefgh")
            views[url] = views.get(url, 0) + 1
            rows.append((window, url, arrival, views[url]))
            top = sorted(views, key=lambda u: (-views[u], u))[:3]
            expected += [(window, arrival, i + 1, u, views[u]) for i, u in enumerate(top) if url in top]
    # Batches end anywhere, also inside a window.
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 7]), types)], names=["window_end", "url", "arrival_id", "views"])
               for i in range(0, len(rows), 7)]
    found = [tuple(row.values()) for batch in corrected_lists(3)(iter(batches)) for row in batch.to_pylist()]
    assert found == expected
