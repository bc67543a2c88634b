"""How filters interact: what each removes after any of the others, and what that costs.

1. One table per filter holds the ids of the documents that fail it.
2. The filters divide the corpus in turn. A left-semi join with a filter's ids gives the
   documents it removes, a left-anti join those that survive it. Only ids, parts and labels
   take part, never texts.
3. The divided documents are counted. That gives the survivors of every set of filters, so
   also of every prefix of every order; a filter's removals are the survivors lost when it
   joins the set.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.llm.expressions import words
from bonusguard.session import discard, store

COUNTS = ["n", "good", "toxic"]


def divided(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """`docs(id, ...)` with `failed`, the sum of 2**i over the filters i that a row fails.

    Each table of `failing` has one column of ids. Stored once per filter, so that a plan
    reads its input twice and not 2**filters times.
    """
    rows = docs.withColumn("failed", F.lit(0))
    stored = []
    for i, ids in enumerate(failing.values()):
        ids = ids.toDF("failing_id")
        same = F.col("id").eqNullSafe(F.col("failing_id"))
        removed = rows.join(ids, same, "left_semi").withColumn("failed", F.col("failed") + (1 << i))
        stored.append(store(removed.unionByName(rows.join(ids, same, "left_anti")), "divided"))
        rows = stored[-1]
        for table in stored[:-1]:
            discard(table)
        stored = stored[-1:]
    return rows


def every_order(counted: DataFrame, filters: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, from `counted(part, failed, n, good,
    toxic)`, which has at most 2**filters rows a part."""
    spark, every = counted.sparkSession, (1 << len(filters)) - 1
    failed, before, bit = F.col("failed"), F.col("before"), F.col("bit")
    survivors = (
        counted.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(every))))
        .groupBy("part", "before")
        .agg(*[F.sum(F.when(failed.bitwiseAND(before) == 0, F.col(c)).otherwise(0)).alias(c) for c in COUNTS])
    )
    bits = F.array(*[F.lit(1 << i) for i in range(len(filters))])
    after = survivors.select("part", F.col("before").alias("after"), *[F.col(c).alias(f"{c}_after") for c in COUNTS])
    lost = (
        survivors.withColumn("bit", F.explode(F.filter(bits, lambda b: b.bitwiseAND(before) == 0)))
        .withColumn("after", before + bit)
        .join(after, ["part", "after"])
        .select("part", "before", "bit", F.col("n_after").alias("kept"), *[(F.col(c) - F.col(f"{c}_after")).alias(c) for c in COUNTS])
    )
    # In how many orders exactly the filters of a set of each size come before a given one.
    orders = F.array(*[F.lit(factorial(s) * factorial(len(filters) - 1 - s)) for s in range(len(filters))])
    alone = lost.groupBy("part", "bit").agg(
        F.sum(F.col("n") * F.get(orders, F.bit_count(before))).alias("shapley"),
        F.sum(F.when(before == 0, F.col("n"))).alias("fails"),
        F.sum(F.when(before + bit == every, F.col("n"))).alias("unique_fails"),
    )
    steps = []
    for order in permutations(range(len(filters))):
        name = "".join(filters[i] for i in order)
        steps += [(name, step + 1, sum(1 << i for i in order[:step]), 1 << order[step]) for step in range(len(order))]
    steps = spark.createDataFrame(steps, "filter_order string, step int, before int, bit int")
    return (
        lost.join(alone, ["part", "bit"])
        .join(steps, ["before", "bit"])
        .select(
            "part", "filter_order", "step", "kept", F.col("n").alias("removed"), (F.col("fails") - F.col("n")).alias("redundant"),
            "unique_fails", F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), "shapley",
        )
    )


def filter_audit(
    docs: DataFrame, failing: dict[str, DataFrame], labels: DataFrame, id_col: str = "doc_id", part_col: str = "lang"
) -> DataFrame:
    """What each filter removes at each step of every order in which the filters can run.

    `failing` maps one-letter filter names to tables of one column, the ids that fail the
    filter; `labels` has the id, quality and toxic. Returns, per value of `part_col`,
    filter_order and step: kept (documents left after the step), removed, redundant (fail the
    filter but went earlier), unique_fails (fail only this filter), good_lost and toxic_lost
    (removed with quality or toxic 1), and shapley (removals of the filter summed over all
    orders). There is a row for each step of each of the k! orders, so k should stay small.

    A NULL part counts as the empty string. Rows that share an id, NULL included, fail the
    same filters and count one by one. Repeated labels of an id count once; documents
    without a label lose neither good nor toxic ones. Without documents there are no rows.
    Other columns are ignored.
    """
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    rows = rows.join(marked, "id", "left").na.fill(0, ["good", "toxic"])
    cells = divided(rows, failing)
    counted = cells.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    result = every_order(store(counted, "filter-counts"), list(failing))
    if hasattr(cells, "stored_at"):
        discard(cells)
    return result


def text_checks(text: Column) -> dict[str, Column]:
    """Conditions that mark a text as too short, repetitive, shouting or full of signs."""
    w = words(text)
    return {
        "short": F.size(w) < 200,
        "repetitive": 100 * F.size(F.array_distinct(w)) < 50 * F.size(w),
        "shouting": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "signs": text.rlike("[#$%&*|]"),
    }


def failing_ids(docs: DataFrame, id_col: str = "doc_id") -> dict[str, DataFrame]:
    """Tables of the ids that fail each text check (A to D), or repeat the text of a smaller
    id (E). Texts are read once; NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    judged = store(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select("id", F.sha2("text", 256).alias("digest"), *[c.alias(name) for name, c in text_checks(F.col("text")).items()]),
        "text-checks",
    )
    tables = {letter: judged.filter(F.col(check)).select("id") for letter, check in zip("ABCD", text_checks(F.col("text")))}
    # The first document of each text passes, so no task has to hold all copies of one.
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id"))
    return tables | {"E": judged.join(firsts, "id", "left_anti").select("id")}


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interactions of five common text filters over all documents, by language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return filter_audit(docs, failing_ids(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
