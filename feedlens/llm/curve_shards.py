"""Shards of equal row counts along a Hilbert curve over several metadata columns.

Each column is cut into 16 ranges of near equal counts. The Hilbert curve visits the cells of that grid so
that neighbours on the curve are neighbours in every column; a shard is a run of the curve. Its files then
hold narrow ranges of all columns at once, and a filter on any of them skips most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .tables import stored

BITS = 4
#: Rows of a cell that are numbered together; larger cells are split.
PIECE = 100_000


def text_cuts(rows: DataFrame, column: str, shares: list[float]) -> list[Row]:
    """For each share, the first value of a text column up to which at least that share of the rows lies, null first.

    Values are compared whole. They are counted and put in order over many tasks; only the cuts reach the driver.
    """
    counts = rows.groupBy(F.col(column).alias("value")).count()
    parts = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "text-values")
    # one row for each part
    before = parts.groupBy("part").agg(F.sum("count").alias("rows"))
    before = before.select("part", (F.sum("rows").over(W.orderBy("part")) - F.col("rows")).alias("before"))
    total = rows.count()
    upto = parts.join(F.broadcast(before), "part").select(
        "value", (F.col("before") + F.sum("count").over(W.partitionBy("part").orderBy("value"))).alias("upto"))
    found = upto.agg(*(F.min(F.when(F.col("upto") >= share * total, F.struct("value"))).alias(str(i)) for i, share in enumerate(shares)))
    return [cut for cut in found.first() if cut]


def beyond(column: Column, cut: str | int | None) -> Column:
    """1 for values above the cut, else 0; null is below all others."""
    return (column.isNotNull() if cut is None else F.coalesce(column > F.lit(cut), F.lit(False))).cast("int")


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell, for any number of coordinates below 2 ** bits (Skilling's transform)."""
    names = [f"x{i}" for i in range(len(coordinates))]

    def pack(values: list[Column]) -> Column:
        return F.struct(*(v.cast("int").alias(n) for v, n in zip(values, names)))

    def turn(state: Column, level: Column) -> Column:
        low, x = level - 1, [state[n] for n in names]
        for i in range(len(x)):
            is_set = x[i].bitwiseAND(level) != 0
            swap = x[0].bitwiseXOR(x[i]).bitwiseAND(low)
            first = x[0].bitwiseXOR(F.when(is_set, low).otherwise(swap))
            x[i] = F.when(is_set, x[i]).otherwise(x[i].bitwiseXOR(swap))
            x[0] = first
        return pack(x)

    levels = F.array(*(F.lit(1 << b) for b in range(bits - 1, 0, -1)))
    turned = F.aggregate(levels, pack(coordinates), turn)
    gray: list[Column] = []
    for n in names:
        gray.append(turned[n].bitwiseXOR(gray[-1]) if gray else turned[n])
    flip = reduce(Column.bitwiseXOR, (F.when(gray[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0)
                                      for b in range(bits - 1, 0, -1)))
    places = ((b, x.bitwiseXOR(flip)) for b in range(bits - 1, -1, -1) for x in gray)
    return reduce(lambda total, place: total * 2 + F.shiftright(place[1], place[0]).bitwiseAND(1), places, F.lit(0))


def curve_shards(rows: DataFrame, columns: list[str], shards: int) -> DataFrame:
    """``rows`` with shard (0 to shards - 1) and slot (from 0, without gaps); shard sizes differ by one row at most.

    ``columns`` are numbers or text and may be null. Equal rows get slots of their own; an empty table gives
    no rows. ``rows`` is read several times, so pass a stored table of narrow rows.
    """
    kinds = dict(rows.dtypes)
    values = [F.col(c) if kinds[c] == "string" else F.coalesce(F.col(c).cast("bigint"), F.lit(-1).cast("bigint")) for c in columns]
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    numbers = {c: F.percentile_approx(v, shares).alias(c) for c, v in zip(columns, values) if kinds[c] != "string"}
    cuts = rows.agg(*numbers.values()).first().asDict() if numbers else {}
    cuts |= {c: [cut.value for cut in text_cuts(rows, c, shares)] for c in columns if c not in numbers}
    grid = [f"_cell{i}" for i in range(len(columns))]
    placed = rows.withColumns({g: reduce(Column.__add__, (beyond(v, cut) for cut in cuts[c] or [None]))
                               for g, c, v in zip(grid, columns, values)})
    # at most 2 ** (BITS * number of columns) cells
    cells = (placed.groupBy(*grid).count()
             .select(*grid, hilbert_index([F.col(g) for g in grid]).alias("_curve"),
                     F.ceil(F.col("count") / PIECE).alias("_pieces")))
    order = [c for c in rows.columns if not kinds[c].startswith(("map", "variant"))]
    pieces = stored(placed.join(F.broadcast(cells), grid)
                    .withColumn("_piece", F.pmod(F.xxhash64(*order), F.col("_pieces")))
                    .withColumn("_number", F.row_number().over(W.partitionBy("_curve", "_piece").orderBy(*order)) - 1)
                    .drop(*grid, "_pieces"), "curve-order")
    # one row for each piece of a cell
    run = W.orderBy("_curve", "_piece")
    starts = (pieces.groupBy("_curve", "_piece").count()
              .select("_curve", "_piece", (F.sum("count").over(run) - F.col("count")).alias("_start")))
    total = pieces.count()
    least, more = divmod(total, shards)
    place = F.col("_start") + F.col("_number")
    longer = more * (least + 1)
    shard = F.when(place < longer, F.floor(place / (least + 1))).otherwise(more + F.floor((place - longer) / max(least, 1)))
    return (pieces.join(starts, ["_curve", "_piece"]).withColumn("_place", place)
            .withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_place") - F.col("shard") * least - F.least("shard", F.lit(more)))
            .drop("_curve", "_piece", "_number", "_start", "_place"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder per shard, its rows in the curve's order, so that file statistics prune filters."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
