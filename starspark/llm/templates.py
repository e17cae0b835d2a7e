"""Drops lines that recur across documents, by a tree of line templates.

A line is placed by its word count and its leading words, as a log parser's tree of fixed depth does. Runs of digits are
variable fields at once. So are the places where lines of one leaf differ, as long as they agree in at least four of five
words: such lines have one template. A line is dropped if a document with a smaller id has a line of its template. Only
DataFrame functions are used.

Lines that may differ in ``k`` words agree in at least one of ``k + 1`` parts, so only lines that share a part are
compared, word by word. Lines and parts are known by 64-bit hashes, the compared words by 32-bit ones. A document's text
is shuffled once at most, to take out its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.llm.storage import stored
from starspark.session import table

#: Words by which the tree branches, after the word count.
LEADING_WORDS = 2
#: One word in so many may differ between lines of one template.
WORDS_PER_FIELD = 5
#: Up to so many keys are sent to every task instead of shuffling what they are looked up for.
FEW_KEYS = 1_000_000

BLANKS = r"[ \t\r\f\x0B]+"
DIGITS = r"[0-9][0-9.,:/-]*"


def line_parts(line: Column, n: Column) -> Column:
    """The words after the leading ones in parts of two to four, always more parts than words of ``n`` may differ."""
    rest = F.regexp_replace(line, "^(?:[^ ]+ ){%d}" % LEADING_WORDS, "")
    parts = [F.regexp_extract_all(rest, F.lit("(?:[^ ]++ ?){1,%d}" % size), F.lit(0)) for size in (2, 3, 4)]
    return (F.when(n < WORDS_PER_FIELD, F.array().cast("array<string>"))
            .when(n < 2 * WORDS_PER_FIELD, parts[0]).when(n < 3 * WORDS_PER_FIELD, parts[1]).otherwise(parts[2]))


def plain_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, version, line, plain`` for the lines of ``docs``: in small letters, with one blank between words and 0
    for digits. ``version`` tells texts of one id apart."""
    plain = F.regexp_replace(F.regexp_replace(F.lower("text"), DIGITS, "0"), BLANKS, " ")
    return (docs.where("doc_id is not null")
            .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(plain, "\n")).alias("line", "plain"))
            .withColumn("plain", F.btrim("plain")).where("plain != ''"))


def template_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, version, line`` with the hashes of each line's ``wording``, of its ``leaf`` in the tree and of its ``parts``."""
    n = F.size(F.split("plain", " "))
    return plain_lines(docs).select(
        "doc_id", "version", "line", F.xxhash64("plain").alias("wording"),
        F.xxhash64(n, F.substring_index("plain", " ", LEADING_WORDS)).alias("leaf"),
        F.transform(line_parts(F.col("plain"), n), lambda part: F.xxhash64(part)).alias("parts"))


def sent_if_few(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def shared_by_wordings(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that different wordings have."""
    return stored(rows.groupBy(key).agg(F.min("wording").alias("least"), F.max("wording").alias("most"))
                  .where("least < most").select(key), f"shared-{key}")


def lines_to_compare(lines: DataFrame) -> DataFrame:
    """``part, wording`` for the parts that different lines of a leaf share.

    Lines alone in their leaf are left out before parts are looked up. Lines that agree in most words share many parts;
    parts that the same lines share are one.
    """
    crowded = lines.join(sent_if_few(shared_by_wordings(lines, "leaf")), "leaf", "left_semi")
    parts = (crowded.select("wording", "leaf", F.posexplode("parts").alias("at", "part"))
             .select("wording", F.xxhash64("leaf", "at", "part").alias("part")))
    group = Window.partitionBy("part")
    return (parts.join(sent_if_few(shared_by_wordings(parts, "part")), "part", "left_semi").distinct()
            .select(F.xxhash64(F.min("wording").over(group), F.max("wording").over(group), F.count("*").over(group),
                               F.bit_xor(F.xxhash64("wording")).over(group)).alias("part"), "wording").distinct())


def varied_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``wording`` of the lines that differ from a line of an earlier document in variable fields only."""
    members = stored(lines_to_compare(lines), "line-parts")
    compared = stored(members.select("wording").distinct(), "compared-lines")
    worded = (plain_lines(docs).select("doc_id", F.xxhash64("plain").alias("wording"), "plain")
              .join(sent_if_few(compared), "wording", "left_semi")
              .groupBy("wording").agg(F.min("doc_id").alias("first"), F.first("plain").alias("plain"))
              .select("wording", "first", F.transform(F.split("plain", " "), lambda word: F.hash(word)).alias("words")))
    members = members.join(stored(worded, "compared-words"), "wording")
    later, earlier = members.alias("later"), members.alias("earlier")
    differing = F.size(F.filter(F.zip_with("later.words", "earlier.words", lambda a, b: a != b), lambda differs: differs))
    return later.join(earlier, (F.col("later.part") == F.col("earlier.part"))
                      & (F.col("earlier.first") < F.col("later.first"))
                      & (differing * WORDS_PER_FIELD <= F.size("later.words")), "left_semi").select("wording").distinct()


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, version, dropped``: the numbers (from 0) of the lines to drop, for documents that have any.

    A line goes as soon as a document with a smaller id has a line of its template.
    """
    lines = stored(template_lines(docs), "lines")
    repeated = (lines.groupBy("wording").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").select("wording", "first"))
    varied = varied_lines(docs, lines).withColumn("first", F.lit(None).cast(lines.schema["doc_id"].dataType))
    recurring = stored(repeated.unionByName(varied), "recurring-lines")
    return stored(lines.join(recurring, "wording").where("first is null or first < doc_id").groupBy("doc_id", "version")
                  .agg(F.collect_set("line").alias("dropped")), "dropped-lines")


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines of the given numbers."""
    def rest(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    return F.get(F.transform(F.array(F.split(text, "\n")), rest), F.lit(0))  # splits the text once, not for each line


def with_recurring_lines(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with the numbers of its lines to ``drop`` (NULL: none)."""
    rows = docs.select(F.struct("*").alias("doc"))
    found = recurring_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("dropped").alias("drop"))
    return rows.join(sent_if_few(found), (F.col("doc.doc_id") == F.col("_id")) & (F.xxhash64("doc.text") == F.col("_version")),
                     "left").select("doc", "drop")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines whose template an earlier document has; every row and all other columns stay.

    A text of such lines alone becomes empty. NULL and empty texts, rows without ``doc_id`` and blank lines stay
    as they are. Rows of one id count as one document, so a line repeated within it stays.
    """
    text = F.when(F.col("drop").isNull(), F.col("doc.text")).otherwise(without_lines(F.col("doc.text"), F.col("drop")))
    return with_recurring_lines(docs).select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without recurring lines, with its number of lines and of dropped lines."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    drop, text = F.col("drop"), F.col("doc.text")
    return with_recurring_lines(docs).select(
        "doc.doc_id", F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(drop), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(drop.isNull(), text).otherwise(without_lines(text, drop)).alias("text"))
