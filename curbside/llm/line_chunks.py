"""Removing passages that repeat across documents, by content-defined chunks of lines.

Every line is a chunk, so a chunk's ends depend on that line alone.  From each
line on, and back from each line, chunks are joined until they have 50 words.
Every shared passage of whole lines and so many words is covered by such runs,
wherever it stands and however few lines it has.  A line of 50 words is a run of
its own, which no other run crosses.

Runs are compared by SHA-256.  The first occurrence stays, by document id and
place; all others are removed, unless they overlap the first.  Lines without
words do not count in comparisons, and go when they stand inside a removed run.
Passages of fewer words stay, also beside a removed long line.

Only DataFrame functions run on the executors.  NULL texts stay NULL, and texts
without repeated runs stay as they are.  Rows with equal ids and texts count as
one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import fresh_name, text_of

PASSAGE_WORDS = 50


def line_chunks(text: Column) -> Column:
    """A text's chunks in order: array of ``lines``, a string, and ``words``, their number."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        line.alias("lines"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shortest_runs(docs: DataFrame, id_column: str, text_column: str,
                  least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Runs that reach the least number of words with their last line, or back with their first:

    ``doc, version, first, last, digest``; ``first`` and ``last`` are line numbers.
    """
    text = F.col("text")
    # Rows are told apart by id and text, since ids may repeat.
    lines = (docs.select(F.col(id_column).alias("doc"), text_of(text_column).alias("text"))
             .select("doc", F.xxhash64(text).alias("version"), F.posexplode(line_chunks(text)).alias("n", "chunk"))
             .where("chunk.words > 0")
             .select("doc", "version", "n", "chunk.words", F.unhex(F.sha2("chunk.lines", 256)).alias("digest"))
             .repartition("doc", "version").distinct())
    so_far = Window.partitionBy("doc", "version").orderBy("n")
    is_long = (F.col("words") >= least_words).cast("int")
    # Long lines have odd stretches to themselves.
    lines = lines.select("*", F.sum("words").over(so_far).alias("end"),
                         (2 * F.sum(is_long).over(so_far) - is_long).alias("stretch"))
    lines = lines.withColumn("begin", F.col("end") - F.col("words"))
    stretch = Window.partitionBy("doc", "version", "stretch")
    line = F.struct("n", "begin", "end", "digest")
    runs = lines.select(
        "doc", "version",
        F.collect_list(line).over(stretch.orderBy("begin").rangeBetween(0, least_words - 1)).alias("onward"),
        F.collect_list(line).over(stretch.orderBy("end").rangeBetween(1 - least_words, 0)).alias("back"))

    def words(run: str, until: str = "end") -> Column:
        return F.element_at(run, -1)[until] - F.col(run)[0]["begin"]

    # A run back that has enough words without its last line is not a run onward too.
    runs = runs.select("doc", "version", F.explode(F.array_compact(F.array(
        F.when(words("onward") >= least_words, F.col("onward")),
        F.when(words("back", "begin") >= least_words, F.col("back"))))).alias("run"))
    digests = F.aggregate("run", F.lit(b""), lambda joined, line: F.concat(joined, line["digest"]))
    return runs.select("doc", "version", F.col("run")[0]["n"].alias("first"),
                       F.element_at("run", -1)["n"].alias("last"), F.unhex(F.sha2(digests, 256)).alias("digest"))


def without_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` without the repeated runs of their texts."""
    runs = shortest_runs(docs, id_column, text_column)
    # Copies are combined before they move.
    repeated = (runs.groupBy("digest").agg(F.min(F.struct("doc", "version", "first", "last")).alias("earliest"),
                                           F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").select("digest", "earliest"))
    overlaps = (F.col("doc").eqNullSafe(F.col("earliest.doc")) & (F.col("version") == F.col("earliest.version"))
                & (F.col("first") <= F.col("earliest.last")))
    surplus = (runs.join(repeated, "digest").where(~overlaps)
               .groupBy("doc", "version").agg(F.collect_list(F.sequence("first", "last")).alias("surplus")))
    names = {n: fresh_name(docs.columns, n) for n in ("doc", "version", "surplus")}
    surplus = surplus.select(*(F.col(n).alias(name) for n, name in names.items()))
    kept = bound(F.struct(F.split(text_column, "\n").alias("lines"),
                          F.flatten(names["surplus"]).alias("surplus")), lambda both: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(both["lines"]) - 1), both["surplus"]),
                    lambda n: F.get(both["lines"], n)), "\n"))
    same = (F.col(id_column).eqNullSafe(F.col(names["doc"]))
            & (F.xxhash64(text_of(text_column)) == F.col(names["version"])))
    return (docs.join(surplus, same, "left")
            .withColumn(text_column, F.when(F.col(names["surplus"]).isNull(), F.col(text_column))
                        .otherwise(kept))
            .select(*docs.columns))
