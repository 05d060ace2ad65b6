"""Shards of equal size on a consistent-hash ring.

Every shard stands at many places of a ring. A row belongs to the next shard
clockwise from the hash of its key; what a shard cannot hold continues clockwise
to the next one with room. Shards end up with equal row counts, and most rows stay
at their shard when shards are added.

The rows themselves are only counted and ranked per cell of the ring. Who goes where
is decided on the ring's places, whose number does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored

CELLS = 4096
FINE = 8
REPLICAS = 64


def ring_stands(spark, shards: int, replicas: int = REPLICAS, cells: int = CELLS) -> DataFrame:
    """Cells at which a shard stands, as ``cell`` and ``home``."""
    return (
        spark.range(shards * replicas)
        .select(F.expr(f"id div {replicas}").cast("int").alias("shard"), F.pmod(F.xxhash64(F.lit("place"), "id"), F.lit(cells)).alias("cell"))
        .groupBy("cell")
        .agg(F.min("shard").alias("home"))
    )


def ring_places(spark, shards: int, replicas: int = REPLICAS, cells: int = CELLS) -> DataFrame:
    """Home shard of each ``cell``: that of the next place clockwise."""
    stands = ring_stands(spark, shards, replicas, cells)
    clockwise = Window.orderBy("cell").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(cells)
        .withColumnRenamed("id", "cell")
        .join(stands, "cell", "left")
        .select("cell", F.coalesce(F.first("home", True).over(clockwise), F.first("home", True).over(everywhere)).alias("home"))
    )


def assign_shards(rows: DataFrame, key: list[str], shards: int, replicas: int = REPLICAS) -> DataFrame:
    """Give every row a ``shard`` from 0 to ``shards - 1`` and a gapless ``slot`` in it.

    Row counts of shards differ by one at most. ``key`` names the columns whose
    values place a row on the ring; the other columns only spread rows that share a
    key. Null keys have a place like any other value, and equal rows are kept and placed
    one by one. All columns of ``rows`` are returned; columns already named shard or
    slot are replaced. An empty table stays empty.
    """
    spark, names = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    cell = F.pmod(F.xxhash64(*key), F.lit(CELLS))
    fine = F.pmod(F.xxhash64(F.lit("fine"), *names), F.lit(FINE))
    placed = stored(rows.select(F.struct(*names).alias("row"), cell.alias("cell"), fine.cast("int").alias("fine")), "ring-rows")

    counts = placed.groupBy("cell", "fine").agg(F.count("*").alias("n"))
    homes = counts.join(F.broadcast(ring_places(spark, shards, replicas)), "cell")
    # A shard keeps its own rows up to its capacity and sends on the rest. Cells come in a random but
    # fixed order, so rows are sent on from all around the ring, and from the same places next time.
    own = Window.partitionBy("home").orderBy(F.xxhash64(F.lit("order"), "cell", "fine"), "cell", "fine").rowsBetween(Window.unboundedPreceding, -1)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    capacity = F.expr(f"total div {shards} + if(home < total % {shards}, 1, 0)")
    homes = homes.crossJoin(F.broadcast(total)).withColumn("capacity", capacity).withColumn("held", F.coalesce(F.sum("n").over(own), F.lit(0)))
    homes = stored(homes.withColumn("stay", F.expr("greatest(0, least(n, capacity - held))")), "ring-cells")

    # Room left in a shard is spread evenly over all its places on the ring, so rows sent on find some
    # soon. Overflow and room add up to the same number, so the k-th row sent on gets the
    # k-th free slot, counted clockwise from the point where no row is waiting.
    loads = homes.groupBy("home").agg(F.sum("n").alias("load"))
    stands = ring_stands(spark, shards, replicas)
    everyone = spark.range(shards).select(F.col("id").cast("int").alias("home"))
    room = (
        everyone.join(loads, "home", "left").join(stands, "home", "left").crossJoin(F.broadcast(total))
        .select("home", F.coalesce("cell", F.lit(0)).alias("cell"), F.lit(FINE).alias("fine"), F.least(F.coalesce("load", F.lit(0)), capacity).alias("taken"), capacity.alias("capacity"))
        .select("*", (F.col("capacity") - F.col("taken")).alias("all_free"))
    )
    of_shard = Window.partitionBy("home")
    room = room.withColumns({"k": F.row_number().over(of_shard.orderBy("cell")) - 1, "stands": F.count("*").over(of_shard)})
    room = room.withColumn("free", F.expr("all_free div stands + if(k < all_free % stands, 1, 0)"))
    room = room.withColumn("taken", F.expr("taken + k * (all_free div stands) + least(k, all_free % stands)"))
    steps = (
        homes.select("cell", "fine", F.lit(-1).alias("to"), (F.col("n") - F.col("stay")).alias("sent"), F.lit(0).cast("long").alias("free"), F.lit(0).cast("long").alias("taken"))
        .unionByName(room.select("cell", "fine", F.col("home").alias("to"), F.lit(0).cast("long").alias("sent"), "free", "taken"))
        .where("sent > 0 or free > 0")
    )
    order = ["cell", "fine", "to"]
    waiting = F.sum(F.col("sent") - F.col("free")).over(Window.orderBy(*order))
    steps = steps.withColumn("waiting", waiting)
    start = steps.agg(F.min_by(F.struct(*order), F.struct("waiting", *order)).alias("start"))
    lap = Window.orderBy("later", *order).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.crossJoin(F.broadcast(start)).withColumn("later", F.struct(*order) <= F.col("start"))
    steps = steps.select("*", F.coalesce(F.sum("sent").over(lap), F.lit(0)).alias("sent_from"), F.coalesce(F.sum("free").over(lap), F.lit(0)).alias("free_from"))
    sent = steps.where("sent > 0").select("cell", "fine", "sent", "sent_from")
    free = steps.where("free > 0").select(F.col("to").alias("shard"), "free", "free_from", "taken")
    moved = sent.join(F.broadcast(free), F.expr("sent_from < free_from + free and free_from < sent_from + sent")).select(
        "cell", "fine", "shard",
        F.greatest("sent_from", "free_from").alias("at"), F.expr("least(sent_from + sent, free_from + free)").alias("to"), "sent_from", "free_from", "taken",
    )
    stays = homes.where("stay > 0").select("cell", "fine", F.col("home").alias("shard"), F.lit(0).cast("long").alias("low"), F.col("stay").alias("high"), F.col("held").alias("slot_from"))
    moved = moved.join(homes.select("cell", "fine", "stay"), ["cell", "fine"]).select(
        "cell", "fine", "shard",
        F.expr("stay + at - sent_from").alias("low"), F.expr("stay + to - sent_from").alias("high"), F.expr("taken + at - free_from").alias("slot_from"),
    )
    plan = stored(stays.unionByName(moved), "ring-plan")

    # A cell holds a few thousandths of the rows; the plan has a few rows for each cell.
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("cell", "fine").orderBy(F.hash("row"))) - 1)
    return (
        ranked.join(F.broadcast(plan), ["cell", "fine"])
        .where("rank >= low and rank < high")
        .select("row.*", "shard", F.expr("slot_from + rank - low").alias("slot"))
    )
