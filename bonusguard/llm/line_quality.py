"""Quality rules: text statistics, and lines that many documents of one host repeat.

Menus, notices and banners repeat across the pages of a host. Each line is normalised
(trimmed, lower case, all numbers alike) and hashed; a line that more than a given share of a
host's documents carry is removed, and a document that loses most of its text this way is
rejected. Everything runs as built-in DataFrame expressions.

Copies of one document are not boilerplate. Documents whose normalised lines are all equal
therefore count once: a thousand copies of an article are one document, while a menu above a
thousand different articles counts a thousand times, however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.llm.expressions import WORD, bind, words
from bonusguard.session import store

SYMBOLS = "[#*$%&|<>]"
# Numbers count as equal when lines are compared.
NUMBER = "[0-9]+"


def repeated_window_words(tokens: Column) -> Column:
    """Number of words lying in a window of three words that occurs twice or more.

    Windows are compared by 64-bit hash. Each hash gives up its lowest bits to the window's
    position, so that one sort puts equal windows side by side with their positions; whole
    hashes are then compared for the few neighbours that agree. The cost is n log n.
    """
    none = F.lit(0).cast("long")

    def positions(h: Column, span: Column) -> Column:
        packed = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(-span).bitwiseOR(i)))

        def repeated(p: Column) -> Column:
            at = lambda k: F.get(p, k).bitwiseAND(span - 1).cast("int")
            near = F.filter(
                F.sequence(F.lit(0), F.size(p) - 2),
                lambda k: F.get(p, k).bitwiseXOR(F.get(p, k + 1)).between(none, span - 1),
            )
            same = F.filter(near, lambda k: F.get(h, at(k)) == F.get(h, at(k + 1)))
            return bind(same, lambda s: F.sort_array(F.array_union(F.transform(s, at), F.transform(s, lambda k: at(k + 1)))))

        return bind(packed, repeated)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, none, lambda total, n: total + n)

    def count(h: Column) -> Column:
        span = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(h))))
        return F.when(
            F.size(F.array_distinct(h)) < F.size(h),
            bind(span, lambda n: bind(positions(h, n), covered)),
        ).otherwise(none)

    hashed = F.when(
        F.size(tokens) > 3,
        F.transform(
            F.slice(tokens, 1, F.size(tokens) - 2),
            lambda word, i: F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)),
        ),
    )
    return F.coalesce(bind(hashed, count), none)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts that describe a text; all zero for NULL.

    word_counts has n, the number of words, chars, their code points, and repeated, see
    `repeated_window_words`; n_symbols counts characters of `#*$%&|<>`; n_dup_lines counts
    lines with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    per_words = bind(
        words(text),
        lambda t: F.struct(
            F.size(t).cast("long").alias("n"),
            F.length(F.array_join(t, "")).cast("long").alias("chars"),
            repeated_window_words(t).alias("repeated"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "word_counts": per_words,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def normalised_lines(text: Column) -> Column:
    """A text's lines, trimmed, lower case, every number written 0, blank lines dropped."""
    folded = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NUMBER, "0")
    return F.filter(F.transform(F.split(folded, "\n"), F.trim), lambda line: line != "")


def frequent_lines(lines: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """Lines above the limit of their host.

    `lines` has host, line (hash), content (hash of all lines of the document) and
    host_documents. Returns host, line. Counting distinct pairs first keeps a line that a
    third of all documents carry from landing whole in one task.
    """
    return (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("content").alias("documents"), F.max("host_documents").alias("host_documents"))
        .filter(F.col("documents") > F.greatest(F.lit(min_documents), F.col("host_documents") * max_share))
        .select("host", "line")
    )


def line_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    max_share: float = 0.005,
    min_documents: int = 5,
    min_words: int = 50,
    min_left: float = 0.5,
) -> DataFrame:
    """Judge every document by its own statistics and by the lines it shares with its host.

    A line is frequent if more than `max_share` of its host's documents, and more than
    `min_documents`, carry it; documents with equal normalised lines count once. A document is kept if it has at least `min_words` words, at
    most half of them in repeated three-word windows, and at least `min_left` of its line
    characters remain once frequent lines are removed.

    Returns one row per input row: the id, the statistics of `text_statistics`,
    line_chars, removed_chars, base_failed and kept. NULL and empty texts fail the word
    limit; a NULL host is a host of its own; repeated ids are judged row by row; other
    columns are ignored.
    """
    stats = text_statistics(F.col("text"))
    lines = F.transform(
        normalised_lines(F.col("text")), lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars"))
    )
    judged = store(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(host_col)).alias("host"), "text").select(
            "id",
            "host",
            F.monotonically_increasing_id().alias("row"),
            *[c.alias(name) for name, c in stats.items()],
            lines.alias("lines"),
        ),
        "line-quality",
    )
    hosts = judged.groupBy("host").agg(F.count("*").alias("host_documents"))
    each = judged.select("row", "host", F.xxhash64("lines.line").alias("content"), F.explode("lines").alias("l")).select(
        "row", "host", "content", "l.line", "l.chars"
    )
    shared = store(
        frequent_lines(each.select("host", "line", "content").join(hosts, "host"), max_share, min_documents), "frequent-lines"
    )
    removed = each.join(shared, ["host", "line"]).groupBy("row").agg(F.sum("chars").alias("removed"))
    n_words, repeated = F.col("word_counts.n"), F.col("word_counts.repeated")
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda t, x: t + x["chars"])
    failed = (n_words < min_words) | (100 * repeated > 50 * n_words)
    return (
        judged.join(removed, "row", "left")
        .select(
            F.col("id").alias(id_col),
            n_words.alias("n_words"),
            F.col("word_counts.chars").alias("word_chars"),
            "n_symbols",
            "n_dup_lines",
            repeated.alias("n_repeat_words"),
            total.alias("line_chars"),
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed_chars"),
            failed.alias("base_failed"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("line_chars") - F.col("removed_chars") >= min_left * F.col("line_chars")))
    )


def without_frequent_lines(docs: DataFrame, shared: DataFrame, id_col: str = "doc_id", host_col: str = "source") -> DataFrame:
    """`docs` with the frequent lines of `shared(host, line)` cut out of their texts.

    Ids must be unique. Texts without such a line, NULL ones included, stay as they are.
    """
    keys = docs.select(F.col(id_col).alias("_id"), F.xxhash64(F.col(host_col)).alias("host"), normalised_lines(F.col("text")).alias("lines"))
    hits = (
        keys.select("_id", "host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
        .join(shared, ["host", "line"])
        .groupBy("_id")
        .agg(F.collect_set("line").alias("_drop"))
    )
    folded = lambda line: F.trim(F.regexp_replace(F.lower(line), NUMBER, "0"))
    cut = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_drop", F.xxhash64(folded(x)))), "\n")
    joined = docs.join(hits, docs[id_col] == hits["_id"], "left")
    return joined.withColumn("text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(cut)).drop("_id", "_drop")


def document_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document, its source standing for the host."""
    return line_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
