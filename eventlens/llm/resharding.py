"""Resharding a table so that shards get near equal bytes while the fewest bytes move.

Documents lie in the old shards by the hash of their text. Each old shard is cut into blocks, and only
the blocks' sizes reach the driver. A minimum-cost flow from old sizes to new capacities says how many
bytes each shard passes to which other; blocks are then picked to carry these amounts, and the files
of shards that gained or lost a block are rewritten. Equal texts share a block, so they stay together
unless they alone outgrow a shard.

Defined results for odd input: a null text has no bytes and lies with the empty ones; repeated rows
each get a slot; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Every block is also counted in parts by document, so that a block of many copies is numbered by several tasks.
PIECES = 8


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, and one for the row itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def min_cost_flow(supply: list[int], room: list[int], cost: list[list[float]]) -> list[list[int]]:
    """Send all ``supply`` into ``room`` at the lowest total ``cost`` per unit: flow from each i to each j.

    Augments along the cheapest path until nothing is left, which is optimal for these few nodes.
    The sum of ``room`` must cover that of ``supply``.
    """
    supply, room = list(supply), list(room)
    flow = [[0] * len(room) for _ in supply]
    while any(supply):
        # Cheapest way to each old shard (rows) and new shard (columns); moving back along a flow refunds it.
        row = [0.0 if s else float("inf") for s in supply]
        column, came, back = [float("inf")] * len(room), [-1] * len(room), [-1] * len(supply)
        changed = True
        while changed:
            changed = False
            for i in range(len(row)):
                for j in range(len(column)):
                    if row[i] + cost[i][j] < column[j] - 1e-9:
                        column[j], came[j], changed = row[i] + cost[i][j], i, True
                    if flow[i][j] and column[j] - cost[i][j] < row[i] - 1e-9:
                        row[i], back[i], changed = column[j] - cost[i][j], j, True
        end = min((j for j in range(len(room)) if room[j]), key=lambda j: column[j])
        path, j = [], end
        while True:
            i = came[j]
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = back[i]
            path.append((i, j, -1))
        amount = min([supply[i], room[end], *(flow[a][b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a][b] += sign * amount
        supply[i] -= amount
        room[end] -= amount
    return flow


def place_blocks(blocks: dict[tuple[int, int], int], flow: list[list[int]], share: float) -> dict[tuple[int, int], int]:
    """Pick a new shard for every (old shard, block) so that the amounts of ``flow`` are met.

    The largest blocks go first, each to where most is still to be sent. Small blocks then move from the
    fullest to the emptiest shard while that brings sizes closer to ``share``.
    """
    left, placed, filled = [list(f) for f in flow], {}, [0] * len(flow[0])
    for key in sorted(blocks, key=lambda k: (-blocks[k], k)):
        to = max(range(len(filled)), key=lambda j: (left[key[0]][j], -filled[j], -j))
        left[key[0]][to] -= blocks[key]
        filled[to] += blocks[key]
        placed[key] = to
    members: list[set] = [set() for _ in filled]
    for key, to in placed.items():
        members[to].add(key)
    while filled:
        full, low = filled.index(max(filled)), filled.index(min(filled))
        gap = filled[full] - filled[low]
        fitting = [k for k in members[full] if 0 < blocks[k] < gap]
        if gap <= 0.001 * share or not fitting:
            break
        key = min(fitting, key=lambda k: (abs(blocks[k] - gap / 2), k))
        members[full].remove(key)
        members[low].add(key)
        placed[key], filled[full], filled[low] = low, filled[full] - blocks[key], filled[low] + blocks[key]
    return placed


@dataclass
class ReshardPlan:
    """Where every part of every block goes, its first slot there, and which shards change."""

    parts: DataFrame
    changed: list[int]


def block_columns(docs: DataFrame, old_shards: int, blocks: int) -> DataFrame:
    """``docs`` with the old shard, block and part of each row, all from hashes."""
    by_text = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.withColumns({
        "_old": F.pmod(by_text, F.lit(old_shards)).cast("int"),
        "_block": F.pmod(F.shiftright(by_text, 20), F.lit(blocks)).cast("int"),
        "_piece": F.pmod(F.xxhash64("doc_id"), F.lit(PIECES)).cast("int"),
    })


def plan_resharding(spark: SparkSession, docs: DataFrame, old_shards: int = 12, new_shards: int = 16,
                    blocks: int = 256) -> ReshardPlan:
    """Plan the move of ``docs`` from ``old_shards`` to ``new_shards``.

    At most ``old_shards * blocks * 8`` totals reach the driver, whatever the size of the table.
    """
    rows = block_columns(docs.select("doc_id", "text"), old_shards, blocks)
    totals = rows.groupBy("_old", "_block", "_piece").agg(F.sum(text_size(F.col("text"))).alias("size"), F.count("*").alias("n")).collect()
    totals.sort()
    share = sum(t.size for t in totals) / new_shards
    whole: dict[tuple[int, int], int] = {}
    for t in totals:
        whole[t["_old"], t["_block"]] = whole.get((t["_old"], t["_block"]), 0) + t.size
    # A block larger than a shard is placed in parts; all others whole.
    unit = {(t["_old"], t["_block"], t["_piece"]): (t["_old"], t["_block"] + blocks * (1 + t["_piece"]) * (whole[t["_old"], t["_block"]] > share))
            for t in totals}
    sizes: dict[tuple[int, int], int] = {}
    supply = [0] * old_shards
    for t in totals:
        key = unit[t["_old"], t["_block"], t["_piece"]]
        sizes[key] = sizes.get(key, 0) + t.size
        supply[t["_old"]] += t.size
    cost = [[0.0 if i == j else 1.0 for j in range(new_shards)] for i in range(old_shards)]
    placed = place_blocks(sizes, min_cost_flow(supply, [int(share) + 1] * new_shards, cost), share)
    starts, parts = [0] * new_shards, []
    for t in totals:
        key = (t["_old"], t["_block"], t["_piece"])
        shard = placed[unit[key]]
        parts.append((*key, shard, starts[shard]))
        starts[shard] += t.n
    moved = {s for (old, *_), shard in placed.items() if old != shard for s in (old, shard)}
    schema = "_old int, _block int, _piece int, shard int, _start long"
    return ReshardPlan(spark.createDataFrame(parts, schema), sorted(s for s in moved if s < new_shards))


def reshard(docs: DataFrame, plan: ReshardPlan, old_shards: int = 12, blocks: int = 256) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, gapless from 0 in each shard; earlier columns of these names go."""
    docs = docs.drop("shard", "slot")
    rows = block_columns(docs, old_shards, blocks).join(F.broadcast(plan.parts), ["_old", "_block", "_piece"])
    order = Window.partitionBy("_old", "_block", "_piece").orderBy("doc_id")
    slot = F.col("_start") + F.row_number().over(order) - 1
    return rows.select(*docs.columns, "shard", slot.alias("slot"))


def write_shards(rows: DataFrame, path: str, shards: list[int] | None = None) -> None:
    """Write the files of ``shards`` (all by default) to a new folder ``path``, one subfolder per shard."""
    if shards is not None:
        rows = rows.where(F.col("shard").isin(shards))
    rows.write.partitionBy("shard").parquet(path)
