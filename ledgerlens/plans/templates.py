"""Message templates learnt from the log messages themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_groups, saved
from ledgerlens.sources.tables import read_table

WILDCARD = "<*>"
# Slots of the table that tells common tokens from rare ones: its size is the same for any log.
LEVEL_SLOTS = 1 << 14


def message_tokens(message: Column) -> Column:
    """The runs of characters other than blanks and tabs of the first line."""
    first = F.substring_index(F.coalesce(message, F.lit("")), "\n", 1)
    return F.filter(F.split(first, "[ \t]+"), lambda t: t != "")


def _slot(n: Column, place: Column, token: Column) -> Column:
    return F.pmod(F.xxhash64(n.cast("int"), place.cast("int"), token), F.lit(LEVEL_SLOTS)).cast("int")


def token_levels(lines: DataFrame) -> bytes:
    """Per slot the binary logarithm of how often its commonest token occurs."""
    found = (lines.select(F.size("tokens").alias("n"), F.posexplode("tokens").alias("place", "token"))
                  .groupBy("n", "place", "token").count()
                  .groupBy(_slot(F.col("n"), F.col("place"), F.col("token")).alias("slot"))
                  .agg(F.floor(F.log2(F.max("count"))).cast("int").alias("level")))
    table = bytearray(LEVEL_SLOTS)
    for row in found.collect():  # at most LEVEL_SLOTS rows
        table[row["slot"]] = row["level"]
    return bytes(table)


def with_cores(lines: DataFrame, levels: bytes) -> DataFrame:
    """``lines`` with ``cores``: digests of choices of just over half of a
    message's places, among those with the commonest tokens.

    Messages that share a core have more than half of their tokens in common,
    so they are alike.  Which places are chosen only decides how many groups
    are left to compare afterwards."""
    def level(place: Column, token: Column) -> Column:
        return F.ascii(F.substring(F.lit(levels), _slot(F.size("tokens"), place, token) + 1, 1).cast("string"))

    half = F.floor(F.size("tokens") / 2).cast("int") + 1
    ranked = F.array_sort(F.transform("tokens", lambda t, i: F.struct((-level(i, t)).alias("l"), i.alias("i"), t.alias("t"))))
    parts = F.transform(F.slice(ranked, 1, half + 1), lambda x: F.concat_ws(" ", x["i"], x["t"]))

    def core(left_out: Column) -> Column:
        chosen = F.array_sort(F.filter("_parts", lambda _, i: i != left_out))
        return F.md5(F.concat_ws(" ", F.size("tokens"), F.array_join(chosen, " ")))

    # With one or two tokens there is no place to spare.
    spare = F.when(F.size("_parts") > half, F.sequence(half, F.lit(0), F.lit(-1))).otherwise(F.array(F.lit(-1)))
    return lines.withColumn("_parts", parts).withColumn("cores", F.transform(spare, core)).drop("_parts")


def alike_groups(lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Pairs (a, b) of groups that hold alike messages, from ``lines`` (group,
    tokens) and ``tokens`` (group, n, place, token), the tokens of each group.

    Two groups whose tokens meet in half of the places or fewer hold no alike
    messages.  Of the others only tokens that several groups have are kept;
    what then differs is compared where two neighbouring places agree, as they
    do somewhere in any two alike messages, or the last of an odd number."""
    where = ["n", "place", "token"]
    shared = saved(tokens.join(tokens.groupBy(*where).count().filter("count > 1").drop("count"), where), "shared")
    pairs = saved(shared.withColumnRenamed("group", "a").join(shared.withColumnRenamed("group", "b"), where).filter("a < b")
                        .groupBy("a", "b", "n").agg(F.count_distinct("place").alias("places")).filter("2 * places > n").select("a", "b"), "pairs")
    if pairs.isEmpty():
        return pairs
    open_groups = pairs.select(F.explode(F.array("a", "b")).alias("group")).distinct()
    places = (lines.join(open_groups, "group").distinct().withColumn("line", F.md5(F.array_join("tokens", " ")))
                   .select("group", "line", F.size("tokens").alias("n"), F.posexplode("tokens").alias("place", "token"))
                   .join(shared, ["group", *where], "left_semi"))
    kept = (places.groupBy("group", "line", "n").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("place", "token")))).alias("m"))
                  .filter(2 * F.size("m") > F.col("n"))
                  .select("group", "n", F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.col("m")[i]).alias("kept")).distinct())
    blocks = F.transform(F.sequence(F.lit(0), F.col("n") - 1, F.lit(2)), lambda i: F.slice("kept", i + 1, 2))
    rows = (kept.select("group", "n", "kept", F.posexplode(blocks).alias("block", "both"))
                .filter(~F.exists("both", lambda t: t.isNull())))
    left, right = (rows.select(F.col("group").alias(g), "n", "block", "both", F.col("kept").alias("kept_" + g)) for g in "ab")
    same = F.size(F.filter(F.zip_with("kept_a", "kept_b", lambda x, y: x == y), lambda x: x))
    return left.join(pairs, "a").join(right, ["b", "n", "block", "both"]).filter(2 * same > F.col("n")).select("a", "b").distinct()


def message_templates(logs: DataFrame) -> DataFrame:
    """Groups of messages that are alike, each with its template.

    Two messages with equally many tokens are alike if more than half of the
    places hold the same token; groups are what such links connect.  A place
    where the group's messages differ is a wildcard.  Null and blank messages
    form one group with an empty template.

    Messages are grouped by their cores first, so what is compared afterwards
    grows with the number of different templates, not of messages."""
    lines = logs.select("log_id", "service", message_tokens(F.col("message")).alias("tokens"))
    lines = saved(with_cores(lines, token_levels(lines)).withColumn("core", F.col("cores")[0]), "lines")
    groups = connected_groups(lines.select(F.col("core").alias("a"), F.explode("cores").alias("b")).distinct())
    tokens = saved(lines.select("core", F.size("tokens").alias("n"), F.posexplode("tokens").alias("place", "token")).distinct()
                        .join(groups, F.col("core") == F.col("node")).select("group", "n", "place", "token").distinct(), "tokens")
    links = alike_groups(lines.select("core", "tokens").join(groups, F.col("core") == F.col("node")).select("group", "tokens"), tokens)
    merged = connected_groups(links.unionByName(tokens.select(F.col("group").alias("a"), F.col("group").alias("b")).distinct()))
    merged = merged.select(F.col("node").alias("group"), F.col("group").alias("whole"))
    places = (tokens.join(merged, "group").groupBy("whole", "place").agg(F.min("token").alias("low"), F.max("token").alias("high"))
                    .withColumn("part", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(WILDCARD)))
    templates = places.groupBy("whole").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "part"))), lambda x: x["part"]), " ").alias("template"),
        F.count_if(F.col("low") != F.col("high")).cast("int").alias("variables"))
    counts = (lines.groupBy("core", "service").agg(F.count(F.lit(1)).alias("lines"), F.min("log_id").alias("first_log_id"))
                   .join(groups, F.col("core") == F.col("node")).join(merged, "group", "left")
                   .groupBy(F.coalesce("whole", "group").alias("whole"))
                   .agg(F.min("first_log_id").alias("first_log_id"), F.sum("lines").alias("lines"), F.count_distinct("service").alias("services")))
    return counts.join(templates, "whole", "left").select(
        "first_log_id", F.coalesce("template", F.lit("")).alias("template"), F.coalesce("variables", F.lit(0)).alias("variables"), "lines", "services")


def log_message_templates_job(spark: SparkSession, root: str) -> DataFrame:
    """Templates of the application logs."""
    return message_templates(read_table(spark, root, "app_logs"))
