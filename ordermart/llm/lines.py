"""Removal of runs of lines that the corpus has already shown.

A run is any number of lines in a row, down to a single one, that stands earlier in the corpus and has
enough words.  Only lines with words are compared; blank lines go with the line above them.

Every line starts a suffix: itself and the lines after it in its text.  Suffixes are sorted by their
first line, then by their first 2, 4, 8 ... lines: a suffix's rank by 2n lines is the rank of the pair of
its own rank by n lines and that of the suffix n lines on.  A suffix whose first lines stand nowhere else
leaves the sorting, so it ends with the longest repeated run.

Suffixes that begin with the same lines are neighbours in the sorted order and form an interval, known by
its earliest suffix and the number of lines in common.  Going back from many lines to few, intervals are
cut into those that share more lines.  The longest interval in which a suffix isn't the earliest gives the
longest run from there that the corpus has shown before.

A text whose lines all equal those of an earlier text is one run from its first line to its last, so only
the earliest of equal texts takes part in the sorting.

All joins are merges of small rows, as many as repeated lines: none is broadcast, and adaptive execution
splits the partition of a line that very many texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.mixing import WORD
from ordermart.llm.naming import hash_pair
from ordermart.operators.keys import ensure_checkpoint_dir


def suffix() -> Column:
    """The place of a row's suffix; places compare in corpus order."""
    return F.struct("doc", "i")


def numbered_texts(docs: DataFrame) -> DataFrame:
    """Each distinct text with its number in corpus order, `doc`, and arrays with a value for each line with words.

    `a` and `b` are 128 bits of the line, `at` its number among all `n_lines` lines and `words` its size.
    """

    def line(text: Column, at: Column) -> Column:
        names = hash_pair(text, 0)
        return F.struct(names["a"].alias("a"), names["b"].alias("b"), at.alias("at"), F.regexp_count(text, F.lit(WORD)).alias("words"))

    split = docs.where("text IS NOT NULL").select("doc_id", "key", F.split("text", "\n").alias("split"))
    lines = split.select("doc_id", "key", F.size("split").alias("n_lines"), F.filter(F.transform("split", line), lambda line: line["words"] > 0).alias("lines"))
    arrays = lines.select("doc_id", "key", "n_lines", "lines.a", "lines.b", "lines.at", "lines.words").dropDuplicates(["doc_id", "key"])
    order = [F.col("doc_id").asc_nulls_last(), F.col("key")]
    return arrays.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("doc", F.monotonically_increasing_id()).checkpoint()


def first_of_equal_texts(texts: DataFrame) -> DataFrame:
    """The number, `doc`, of the earliest text with each sequence of lines."""
    names = [F.xxhash64(F.lit(seed), "a", "b").alias(f"name{seed}") for seed in (0, 1)]
    return texts.select("doc", *names).groupBy("name0", "name1").agg(F.min("doc").alias("doc")).select("doc").checkpoint()


def repeated(suffixes: DataFrame) -> DataFrame:
    """The suffixes (`doc`, `i`) that share their (`a`, `b`) with others, with its `rank` and the `first` that has it."""
    pairs = suffixes.groupBy("a", "b").agg(F.min(suffix()).alias("first"), F.count("*").alias("n")).where("n > 1")
    ranks = pairs.repartitionByRange("a", "b").sortWithinPartitions("a", "b").withColumn("rank", F.monotonically_increasing_id())
    return suffixes.join(ranks.hint("merge"), ["a", "b"]).select("doc", "i", "rank", "first").checkpoint()


def ranked_suffixes(lines: DataFrame) -> list[DataFrame]:
    """The repeated suffixes by their first 1, 2, 4 ... lines, up to the longest repeated run."""
    levels = [repeated(lines)]
    while not levels[-1].isEmpty():
        n = 2 ** (len(levels) - 1)
        ahead = Window.partitionBy("doc").orderBy("i").rangeBetween(n, n)
        pairs = levels[-1].select("doc", "i", F.col("rank").alias("a"), F.max("rank").over(ahead).alias("b"))
        levels.append(repeated(pairs.where("b IS NOT NULL")))
    return levels[:-1]


def cut_intervals(members: DataFrame, level: DataFrame, n: int) -> DataFrame:
    """Intervals (`first`, `length`) of suffixes, cut further where members share `n` more lines.

    The earliest of those who share them stands for them in the old interval; the others leave it.
    """
    after = level.select("doc", F.col("i").alias("next"), "rank")
    members = members.withColumn("next", F.col("i") + F.col("length")).join(after.hint("merge"), ["doc", "next"], "left")
    known = members.where("rank IS NOT NULL").select("doc", "i", F.col("first.doc").alias("first_doc"), F.col("first.i").alias("first_i"), "length", "rank")
    keys = ["first_doc", "first_i", "length", "rank"]
    parts = known.groupBy(*keys).agg(F.min(suffix()).alias("part"), F.count("*").alias("n"))
    old = F.struct(F.struct(F.col("first_doc").alias("doc"), F.col("first_i").alias("i")).alias("first"), "length")
    new = F.struct(F.col("part").alias("first"), (F.col("length") + n).alias("length"))
    stays = F.when(F.col("part") == suffix(), F.array(old)).otherwise(F.array())
    shares = F.when(F.col("n") > 1, F.array(new)).otherwise(F.array())
    cut = known.join(parts.hint("merge"), keys).select("doc", "i", F.explode(F.concat(stays, shares)).alias("in")).select("doc", "i", "in.first", "in.length")
    return cut.unionByName(members.where("rank IS NULL").select("doc", "i", "first", "length"))


def longest_earlier_runs(levels: list[DataFrame]) -> DataFrame:
    """The number of lines, `length`, that each suffix has in common with an earlier one; none without any."""
    members = None
    for k in reversed(range(len(levels))):
        entering = levels[k]
        if members is not None:
            members = cut_intervals(members, levels[k], 2**k)
            entering = entering.join(levels[k + 1].where(suffix() != F.col("first")).hint("merge"), ["doc", "i"], "left_anti")
        entering = entering.select("doc", "i", "first", F.lit(2**k).alias("length"))
        members = entering if members is None else members.unionByName(entering).checkpoint()
    return members.where(suffix() != F.col("first")).select("doc", "i", "length")


def lines_of_runs(runs: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """The numbers of the lines, `gone`, that lie in a text's runs of `min_words` words or more, in order."""
    run = F.struct("i", (F.col("i") + F.col("length")).alias("end"))
    found = texts.drop("a", "b").join(runs.groupBy("doc").agg(F.array_sort(F.collect_list(run)).alias("runs")), "doc")
    # every line has a word, so that the first `min_words` lines decide
    words = lambda run: F.aggregate(F.slice("words", run["i"] + 1, F.least(run["end"] - run["i"], F.lit(min_words))), F.lit(0), lambda a, b: a + b)
    found = found.withColumn("runs", F.filter("runs", lambda run: words(run) >= min_words)).where(F.size("runs") > 0)

    def new_lines(run: Column, before: Column) -> Column:
        start = F.greatest(run["i"], before)
        lines = F.sequence(F.get("at", start), F.coalesce(F.get("at", run["end"]), "n_lines") - 1)
        return F.when(start < run["end"], lines).otherwise(F.array().cast("array<int>"))

    # a run never ends before one that starts further up
    before = F.concat(F.array(F.lit(0)), F.slice("runs.end", F.lit(1), F.size("runs") - 1))
    return found.select("doc_id", "key", F.flatten(F.zip_with("runs", before, new_lines)).alias("gone"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 3) -> DataFrame:
    """Each document without the runs of lines with `min_words` or more words that stand earlier in the corpus.

    Reads `doc_id` and `text`; returns `doc_id`, `n_lines`, `n_removed` and `text`, with one row for
    each row of `docs`.  Earlier means a smaller id, or further up in the same text; texts that share
    an id, or have none, follow each other by checksum, those without an id last.  A row repeated
    exactly is one document and gets the same result.  Lines without words are not compared: they go
    if the line above them goes.  A NULL text stays NULL and has no lines; an empty one has a single
    empty line.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    texts = numbered_texts(docs)
    firsts = first_of_equal_texts(texts)
    copies = texts.join(firsts, "doc", "left_anti").select("doc", F.lit(0).alias("i"), F.size("a").alias("length"))
    lines = texts.join(firsts, "doc", "left_semi").select("doc", F.posexplode(F.arrays_zip("a", "b")).alias("i", "line")).select("doc", "i", "line.a", "line.b")
    levels = ranked_suffixes(lines)
    runs = copies.unionByName(longest_earlier_runs(levels)) if levels else copies
    gone = lines_of_runs(runs, texts, min_words)
    # '0' for each line that stays, '1' for each that goes, up to the last one that goes
    gap = lambda this, before: F.concat(F.repeat(F.lit("0"), this - before - 1), F.lit("1"))
    before = F.concat(F.array(F.lit(-1)), F.expr("slice(gone, 1, size(gone) - 1)"))
    marks = gone.select(F.col("doc_id").alias("id"), F.col("key").alias("of"), F.size("gone").alias("n_removed"), F.split(F.array_join(F.zip_with("gone", before, gap), ""), "").alias("marks"))
    joined = docs.join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("of")), "left")
    stays = F.filter(F.split("text", "\n"), lambda line, i: F.coalesce(F.get("marks", i), F.lit("0")) == "0")
    return joined.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long").alias("n_lines"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("n_removed").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the line runs that earlier documents have."""
    return remove_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
