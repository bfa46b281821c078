"""Exact duplicates by naming blocks: equal texts, and only those, get one integer.

A text is cut into blocks of a fixed size.  All distinct blocks are sorted and numbered; then pairs
of neighbouring numbers are sorted and numbered in the same way, which halves their count, until one
number stands for each text.  Two texts of as many blocks are equal exactly if their numbers are.

Blocks are sorted by a 128-bit hash, not by their text, so that a text crosses the network once:
to prove, over all distinct blocks, that no two share a hash.  Should two do so, another seed is
taken.  A block, pair or text that many documents share is one row before it is shuffled, and the
rows that look its number up are small ones, which adaptive execution splits.  Facts about a group of
equal texts that holds more than an even share of all rows are broadcast to its rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.groups import join_groups
from ordermart.llm.naming import hash_pair, named_pairs
from ordermart.operators.keys import ensure_checkpoint_dir

BLOCK = 4096


def blocks(text: Column) -> Column:
    """The text in blocks of `BLOCK` characters; an empty text is one empty block."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def clear_seed(texts: DataFrame) -> int:
    """A seed with which no two distinct blocks of the corpus share a hash."""
    distinct = texts.select(F.explode(blocks(F.col("text"))).alias("block")).distinct()
    for seed in count():
        if distinct.groupBy(hash_pair(F.col("block"), seed)).count().where("count > 1").isEmpty():
            return seed


def named_texts(rows: DataFrame, longest: int) -> DataFrame:
    """`row`, `depth` and `name` for each `row` with an array `keys` of at most `longest` hashes."""
    level = rows.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("i", "key")).select("row", "n", "i", "key.a", "key.b")
    done, depth = [], 0
    while True:
        level = level.join(named_pairs(level), ["a", "b"]).select("row", "n", "i", "name").checkpoint()
        done.append(level.where("n = 1").select("row", F.lit(depth).alias("depth"), "name"))
        if longest <= 1:
            break
        side = [F.max(F.when(F.col("i") % 2 == odd, F.col("name"))) for odd in (0, 1)]
        pairs = level.where("n > 1").groupBy("row", "n", F.expr("i div 2").alias("half")).agg(side[0].alias("a"), F.coalesce(side[1], F.lit(-1)).alias("b"))
        level = pairs.select("row", F.ceil(F.col("n") / 2).alias("n"), F.col("half").alias("i"), "a", "b")
        longest, depth = -(-longest // 2), depth + 1
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each document is in.

    Reads `doc_id` and `text`; returns `doc_id`, `keep_id` (the largest id of the group), `group_size`,
    `kept` and `text_sha256`, with one row for each row of `docs`.  A NULL text counts as empty.  One
    row of each group is kept: an id of NULL yields to any other, and of rows that repeat the largest
    id one stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seed = clear_seed(texts)
    keys = F.transform(blocks(F.col("text")), lambda block: hash_pair(block, seed))
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.unhex(F.sha2("text", 256)).alias("sha"), keys.alias("keys")).checkpoint()
    longest = rows.agg(F.max(F.size("keys"))).first()[0] or 0
    named = named_texts(rows, longest).join(rows.select("row", "doc_id", "sha"), "row").checkpoint()
    groups = named.groupBy("depth", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n")).checkpoint()
    found = join_groups(named, groups, ["depth", "name"])
    return found.select("doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the copy that stays, and whether it is the one."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each distinct text."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept id"), F.unhex("text_sha256").alias("kept sha"))
    sha = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    joined = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept id")) & (sha == F.col("kept sha")))
    return joined.dropDuplicates(["kept id", "kept sha"]).select(*[docs[name] for name in docs.columns])
