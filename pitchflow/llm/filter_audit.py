"""What each quality filter of a corpus removes, in every order in which the filters can run.

Each document is reduced to the set of filters that it fails, and documents are counted by this set.
A recursive query then extends every sequence of filters by each filter that it doesn't have yet, and
follows all sets along: what a filter removes depends only on the filters before it. So the texts are
read once, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.session import read_table, shared_dir

#: Sequences grow with the factorial of the number of filters.
MOST_FILTERS = 6

#: Every beginning of every order, with what its last filter does to each set of failed filters.
STEPS = """
WITH RECURSIVE filters AS (
    SELECT substr(:letters, i, 1) AS letter, shiftleft(1, i - 1) AS bit FROM explode(sequence(1, length(:letters))) AS t (i)
), steps (prefix, applied, bit, failed) AS (
    SELECT '', 0, 0, failed FROM explode(sequence(0, shiftleft(1, length(:letters)) - 1)) AS t (failed)
    UNION ALL
    SELECT /*+ BROADCAST(f) */ concat(s.prefix, f.letter), s.applied | s.bit, f.bit, s.failed
    FROM steps s JOIN filters f ON (s.applied | s.bit) & f.bit = 0
)
SELECT prefix, length(prefix) AS step, failed,
       failed & (applied | bit) = 0 AS kept,
       failed & bit != 0 AND failed & applied = 0 AS removed,
       failed & bit != 0 AND failed & applied != 0 AS redundant,
       failed = bit AS only_this
FROM steps WHERE prefix != ''
"""


def audit_filters(failures: DataFrame, letters: str, part: str, marks: Sequence[str] = ()) -> DataFrame:
    """Count, for every order of the filters, what each step keeps and removes.

    ``failures`` has a row for each document: the text column ``part``, the int ``failed`` with bit
    ``i`` set if the document fails filter ``letters[i]``, and the boolean columns ``marks``. A null
    part counts as an empty string, a null mark as false. Returns for each part, ``filter_order``
    and ``step`` (from 1) the documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing
    its filter, but removed before), ``unique_fails`` (failing its filter only), those removed here
    that have each mark (``<mark>_lost``), and ``shapley``, what its filter removes summed over all
    orders. Repeated rows count as often as they occur; without rows there are no parts.
    """
    if not 0 < len(letters) <= MOST_FILTERS or len(set(letters)) < len(letters):
        raise ValueError(f"letters must be 1 to {MOST_FILTERS} different ones")
    spark = failures.sparkSession
    shared_dir(spark)
    found = failures.groupBy(F.coalesce(part, F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("n"), *[F.count_if(m).alias(m) for m in marks]
    )
    steps = spark.sql(STEPS, args={"letters": letters})

    def sum_if(condition: str, n: str = "n") -> Column:
        return F.sum(F.when(F.col(condition), F.col(n)).otherwise(0))

    counts = steps.join(found, "failed").groupBy("part", "prefix", "step").agg(
        *[sum_if(c).alias(c) for c in ("kept", "removed", "redundant")],
        sum_if("only_this").alias("unique_fails"),
        *[sum_if("removed", m).alias(f"{m}_lost") for m in marks],
    ).checkpoint()
    # An order's steps are those of its beginnings.
    whole = counts.where(F.col("step") == len(letters)).select("part", F.col("prefix").alias("filter_order"))
    orders = whole.select("part", "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    orders = orders.withColumns({"prefix": F.expr("left(filter_order, step)"), "letter": F.expr("substr(filter_order, step, 1)")})
    steps_of = orders.join(counts, ["part", "prefix", "step"])
    shapley = steps_of.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return steps_of.join(shapley, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"
    )


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself: bit 0 under 200 words, bit 1 under half of them
    distinct, bit 2 over 3 % capitals, bit 3 any of ``#$%&*|``. A null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    n = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))

    def bits(n: Column) -> Column:
        fails = [n["words"] < 200, n["distinct"] * 100 < n["words"] * 50, capitals.cast("long") * 100 > F.length(text).cast("long") * 3, text.rlike("[#$%&*|]")]
        return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))

    return F.transform(F.array(n), bits)[0]


def corpus_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang``, ``failed``, ``good`` and ``toxic`` of each document.

    Besides those of :func:`text_failures`, bit 4 is set if a smaller ``doc_id`` has the same text.
    Rows without an id come after all others, and rows that repeat the smallest id all stay. Labels
    that repeat an id count if any of them says so; rows without an id have none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text_failures(F.col("text")).alias("failed"), F.unhex(F.md5(text)).alias("key"))
    # The hashes are grouped, not joined by themselves: a text that a third of all rows have is one group.
    first = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    cond = rows["key"].eqNullSafe(first["key"]) & rows["doc_id"].eqNullSafe(first["doc_id"])
    rows = rows.join(first.select(first["key"], first["doc_id"], "first"), cond, "left").select(
        rows["doc_id"], "lang", (F.col("failed") + F.when(F.col("first"), 0).otherwise(16)).alias("failed")
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return rows.join(marks, "doc_id", "left").select("lang", "failed", "good", "toxic")


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the corpus filters on all documents, by language."""
    failures = corpus_failures(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return audit_filters(failures, "ABCDE", "lang", ["good", "toxic"])


# The same audit in plain SQL, which the tests run on another engine.
FILTER_AUDIT_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w,
           min(doc_id) OVER (PARTITION BY text) AS lowest
    FROM texts
), fails AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic,
           CASE WHEN len(w) < 200 THEN 'A' ELSE '' END ||
           CASE WHEN 100 * len(list_distinct(w)) < 50 * len(w) THEN 'B' ELSE '' END ||
           CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END ||
           CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END ||
           CASE WHEN lowest < doc_id THEN 'E' ELSE '' END AS failed
    FROM words LEFT JOIN labels USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, left(filter_order, step - 1) AS earlier
    FROM orders, range(1, 6) r (step) WHERE length(filter_order) = 5
), cells AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE toxic) AS toxic
    FROM fails GROUP BY ALL
), followed AS (
    SELECT *, contains(failed, letter) AS fails_here,
           failed != '' AND translate(failed, earlier, '') != failed AS gone
    FROM steps, cells
), counts AS (
    SELECT part, filter_order, CAST(step AS INTEGER) AS step, letter,
           coalesce(sum(n) FILTER (WHERE NOT gone AND NOT fails_here), 0) AS kept,
           coalesce(sum(n) FILTER (WHERE NOT gone AND fails_here), 0) AS removed,
           coalesce(sum(n) FILTER (WHERE gone AND fails_here), 0) AS redundant,
           coalesce(sum(n) FILTER (WHERE failed = letter), 0) AS unique_fails,
           coalesce(sum(good) FILTER (WHERE NOT gone AND fails_here), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (WHERE NOT gone AND fails_here), 0) AS toxic_lost
    FROM followed GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter) AS shapley FROM counts
"""
