"""Passages that documents share, found by sliding runs of sentences.

From every sentence on, the shortest run of consecutive sentences with enough words
is hashed and joined over the whole corpus.  Sentences covered by a run that an earlier document
has too are removed; the first document keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.repeated_parts import without_parts
from shoplens.llm.tables import free_name, stored

# About half the words of a passage worth removing: its first and last sentence may differ in every document.
RUN_WORDS = 25
# Marks that end sentences in Latin, Chinese, Indic and Arabic scripts, and line breaks.
ENDS = r".!?\n\u3002\uFF01\uFF1F\u0964\u0965\u06D4\u061F"
# A sentence with its closing marks and the space after them; sentences joined give the text again.
SENTENCE = rf"[^{ENDS}]*+[{ENDS}]++[\x20\x09-\x0D]*+|[^{ENDS}]++"


def sentences_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0))


def words_of(sentence: Column) -> Column:
    """Number of words; without spaces between them, two characters count as one."""
    characters, spaced = F.length(sentence), F.length(sentence) - F.length(F.translate(sentence, " \t", "")) + 1
    return F.when((F.octet_length(sentence) > 2 * characters) & (characters > 12 * spaced), F.ceil(characters / 2).cast("int")).otherwise(spaced)


def sentence_runs(rows: DataFrame, row: str, words: int) -> DataFrame:
    """For every sentence with enough text after it, the run that starts there: ``row``, start, sentences and hash."""
    measured = F.transform(sentences_of(F.col("text")), lambda s: F.struct(F.xxhash64(F.trim(s)).alias("h"), words_of(F.trim(s)).alias("w")))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("sentences"), F.lit(0).cast("long").alias("hash"))

    def longer(run: Column, sentence: Column) -> Column:
        more = F.struct((run["words"] + sentence["w"]).alias("words"), (run["sentences"] + 1).alias("sentences"), F.xxhash64(run["hash"], sentence["h"]).alias("hash"))
        return F.when(run["words"] >= words, run).otherwise(more)

    # Every sentence counts as a word at least, so ``words`` sentences are always enough.
    run = lambda _, at: F.aggregate(F.slice("s", at + 1, words), nothing, longer)
    # The outer form keeps the optimiser from computing all runs once more to drop texts without any.
    runs = rows.select(row, measured.alias("s")).select(row, F.transform("s", run).alias("runs")).select(row, F.posexplode_outer("runs").alias("start", "run"))
    return runs.filter(F.col("run.words") >= words).select(row, "start", "run.sentences", "run.hash")


def drop_repeated_passages(docs: DataFrame, words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without passages that an earlier document has, plus removed_sentences.

    A passage counts from ``words`` words in whole sentences, however few or many these are, so short common
    sentences and abbreviations stay.  The first document, in the order in which the table is read, keeps
    it, and repetition inside one document is no reason to remove anything.  Sentences end with a full stop, question or exclamation
    mark of any script or a line break, and are compared without the spaces around them.  Shorter texts, null
    and empty texts stay as they are; a text that is all repeated becomes empty.  Ids and other columns
    play no part.  A column named removed_sentences is replaced.
    """
    docs = docs.drop("removed_sentences")
    row = free_name(docs, "row_number")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    # Finding runs costs far more than reading them back for the join.
    runs = stored(sentence_runs(rows, row, words), "sentence-runs")
    repeated = runs.groupBy("hash").agg(F.min(row).alias("first"), F.max(row).alias("last")).filter("first < last")
    # Stored by itself, so that the join can split a run that very many documents share.
    repeated = stored(repeated.drop("last"), "repeated-runs")
    later = runs.join(repeated, "hash").filter(F.col(row) != F.col("first"))
    covered = later.select(row, F.explode(F.sequence("start", F.col("start") + F.col("sentences") - 1)).alias("n"))
    marks = covered.groupBy(row).agg(F.collect_set("n").alias("n")).withColumn("removed_sentences", F.size("n"))
    return without_parts(rows, marks, row, sentences_of(F.col("text")), "", ["removed_sentences"])
