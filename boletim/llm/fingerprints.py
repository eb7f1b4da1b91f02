"""128-bit SimHash fingerprints of texts, and search within a Hamming radius.

Every pair of neighbouring words votes with its hash: a set bit for one, a clear bit against.
A fingerprint holds the sign of each vote, so texts that share many pairs agree in most bits.
Everything here is DataFrame expressions, compiled by Spark.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.llm.workspace import Workspace

BITS = 128
# A pair of long words is rarer than one of short words and votes twice.
LONG_PAIR = 12
# Votes are counted four to a 64-bit sum, 16 bits each; so many terms cannot overflow one.
TERMS_PER_SUM = 16_000
LANES = 0x0001000100010001


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """The fingerprint of ``text`` for each combination of the keys, as two integers ``high, low``.

    Case and punctuation don't count.  A null text counts as empty; a text without words has
    the fingerprint of no words.  Rows with equal keys vote together, so copies change nothing.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    terms = (texts.select(*keys, words.alias("words"), F.monotonically_increasing_id().alias("row"))  # each row has sums of its own
             .select(*keys, "row", F.posexplode_outer(F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, size(words))").alias("b"))))
             .select(*keys, F.struct("row", F.expr(f"pos div {TERMS_PER_SUM}")).alias("part"), F.col("col.a").alias("a"), F.col("col.b").alias("b"))
             .select(*keys, "part", F.when(F.length("a") + F.length("b") >= LONG_PAIR, 2).otherwise(1).cast("long").alias("weight"),
                     F.xxhash64("a", "b").alias("high"), F.xxhash64(F.lit(1), "a", "b").alias("low")))
    lanes = [F.sum(F.shiftright(half, s).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"{half}{s}")
             for half in ("high", "low") for s in range(16)]
    sums = terms.groupBy(*keys, "part").agg(F.sum("weight").alias("weight"), *lanes)
    votes = [F.sum(F.shiftright(f"{half}{s}", 16 * lane).bitwiseAND(F.lit(0xFFFF))).alias(f"{half}_{s + 16 * lane}")
             for half in ("high", "low") for s in range(16) for lane in range(4)]
    counted = sums.groupBy(*keys).agg(F.sum("weight").alias("weight"), *votes)

    def signs(half: str) -> Column:
        out = F.lit(0).cast("long")
        for bit in range(64):
            out = out.bitwiseOR(F.when(2 * F.col(f"{half}_{bit}") > F.col("weight"), F.lit(1 << bit if bit < 63 else -1 << 63))
                                .otherwise(F.lit(0)).cast("long"))
        return out.alias(half)

    return counted.select(*keys, signs("high"), signs("low"))


def text_form(high: str, low: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: str, low: str, other_high: str, other_low: str) -> Column:
    """In how many bits two fingerprints differ."""
    return (F.bit_count(F.col(high).bitwiseXOR(F.col(other_high))) + F.bit_count(F.col(low).bitwiseXOR(F.col(other_low))))


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = 8) -> DataFrame:
    """All stored fingerprints within the radius of each query, as ``query_id, doc_id, distance``.

    Both tables hold ``doc_id, high, low``.  The bits are cut into ``radius + 2`` blocks; two
    fingerprints within the radius agree in at least two of them, so they meet in the table
    that sorts by those two.  Equal fingerprints are searched once and then given to every id.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> Column:
        bits = [F.shiftright("high" if b < 64 else "low", b % 64).bitwiseAND(F.lit(1)) for b in range(edges[i], edges[i + 1])]
        return sum((F.shiftleft(bit, k) for k, bit in enumerate(bits[1:], 1)), bits[0])

    def tables(rows: DataFrame) -> DataFrame:
        cut = rows.select("high", "low").distinct().select("high", "low", *[block(i).alias(f"b{i}") for i in range(blocks)])
        keys = [F.struct(F.lit(i * blocks + j).alias("table"), F.col(f"b{i}").alias("x"), F.col(f"b{j}").alias("y"))
                for i, j in combinations(range(blocks), 2)]
        return cut.select("high", "low", F.explode(F.array(*keys)).alias("key"))

    asked = tables(queries).select("key", F.col("high").alias("query_high"), F.col("low").alias("query_low"))
    near = (asked.join(tables(stored), "key").withColumn("distance", distance("query_high", "query_low", "high", "low"))
            .where(F.col("distance") <= radius).select("query_high", "query_low", "high", "low", "distance").distinct())
    ids = queries.select(F.col("doc_id").alias("query_id"), F.col("high").alias("query_high"), F.col("low").alias("query_low"))
    return (near.join(ids, ["query_high", "query_low"]).join(stored.select("doc_id", "high", "low"), ["high", "low"])
            .select("query_id", "doc_id", "distance"))


def next_ids(ids: DataFrame) -> DataFrame:
    """For each ``doc_id`` the next greater one, and the smallest for the greatest.

    Ids are dealt out in ranges of about equal size, whatever their values; only the first id of each
    range is ordered in one place.
    """
    ranges = Workspace(ids.sparkSession, "next-ids").keep(
        ids.select("doc_id").distinct().repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    firsts = ranges.groupBy("range").agg(F.min("doc_id").alias("first"))
    every = Window.orderBy("range")
    after = firsts.select("range", F.coalesce(F.lead("first").over(every), F.min("first").over(
        every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    return ranges.join(after, "range").select("doc_id", F.coalesce(
        F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id")), "after").alias("next_id"))


def half_replaced(documents: DataFrame) -> DataFrame:
    """Each document beside a text whose second half is the beginning of the next document.

    Returns ``doc_id, next_id, copies, n_chars, text, edited``: the last half of the characters, rounded
    down, gives way to as many from the start of the document with the next greater id (all of
    it if it is shorter; the first document follows the last).  Rows repeated with one id give one
    row, with their number in ``copies``; if their texts differ, the least one counts.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    copies = documents.groupBy("doc_id").agg(F.count("*").alias("copies"))  # apart, so that one shuffle of texts serves all below
    documents = documents.groupBy("doc_id").agg(F.min("text").alias("text"))
    order = next_ids(documents)
    half = F.expr("cast(floor(char_length(text) / 2) as int)")
    # Each document learns how much of it the one before wants, so only that part travels to it.
    wanted = (documents.select(F.col("doc_id").alias("before"), half.alias("half"))
              .join(order.withColumnRenamed("doc_id", "before"), "before").withColumnRenamed("next_id", "doc_id"))
    given = documents.join(wanted, "doc_id").select(
        F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id"), F.expr("left(text, half)").alias("start"))
    return documents.join(given, "doc_id").join(copies, "doc_id").select(
        "doc_id", "next_id", "copies", F.length("text").cast("long").alias("n_chars"), "text",
        F.concat(F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 2) as int))"), "start").alias("edited"))
