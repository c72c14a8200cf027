"""Drop lines that earlier documents already hold, with DataFrame operations only.

The lines seen so far are kept as 128-bit hashes in sorted runs.  A new batch
of documents is reduced to its distinct lines, merged against the runs to
find those that are new, and adds these as a run of its own.  When a level
holds :data:`PER_LEVEL` runs, they are merged into one run of the next level,
so a batch meets few runs however many batches came before it.

Runs are bucketed and sorted by hash: a merge moves and sorts the batch only,
never the lines seen before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.storage import new_folder, stored
from statlane.session import read_table

PER_LEVEL = 4
LEAST = 10
KEY = ["a", "b"]

#: A line is common if it makes up this share of a batch's lines, so there are at most 1,000 of them.
COMMON = 0.001

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineIndex:
    """Sorted runs of the lines of all batches added so far, below ``folder``.

    An index that the folder already holds is continued.  Each run lists its
    lines with the id of the document that keeps them (``a, b, owner``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.runs: list[dict] = []
        try:
            listed = [row.asDict() for row in spark.read.parquet(f"{self.folder}/runs").collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            listed = []
        # A merged run replaces those whose batches it covers.
        for run in sorted(listed, key=lambda r: (r["first"], -r["last"])):
            if not self.runs or run["last"] > self.runs[-1]["last"]:
                self._register(run)
                self.runs.append(run)

    def _register(self, run: dict) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run['name']} (a BIGINT, b BIGINT, owner {run['kind']}) USING parquet "
            f"CLUSTERED BY (a, b) SORTED BY (a, b) INTO {run['buckets']} BUCKETS LOCATION '{self.folder}/{run['name']}'"
        )

    def _write(self, rows: DataFrame, level: int, first: int, last: int) -> DataFrame:
        buckets = self.runs[0]["buckets"] if self.runs else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run = {
            "name": f"line_run_{uuid.uuid4().hex}", "level": level, "first": first, "last": last, "buckets": buckets,
            "kind": rows.schema["owner"].dataType.simpleString(),
        }
        writer = rows.write.bucketBy(buckets, *KEY).sortBy(*KEY).format("parquet").option("path", f"{self.folder}/{run['name']}")
        writer.saveAsTable(run["name"])
        self.spark.createDataFrame([run]).coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")
        self.runs = [r for r in self.runs if r["first"] < first] + [run]
        return self.spark.table(run["name"])

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of ``lines`` (``id, a, b`` and any other columns); return those to drop.

        A line stays in the smallest id of the first batch that holds it.
        """
        batch = 1 + max((r["last"] for r in self.runs), default=-1)
        seen = [self.spark.table(run["name"]) for run in self.runs]
        distinct = lines.groupBy(*KEY).agg(F.min("id").alias("owner"))
        new = self._write(reduce(lambda left, run: left.join(run, KEY, "left_anti"), seen, distinct), 0, batch, batch)
        while len(same := [r for r in self.runs if r["level"] == self.runs[-1]["level"]]) >= PER_LEVEL:
            tables = [self.spark.table(run["name"]) for run in same]
            self._write(reduce(DataFrame.union, tables).repartition(same[0]["buckets"], *KEY), same[0]["level"] + 1, same[0]["first"], batch)

        # Very common lines are looked up where they stand; all others meet their owner by hash.
        total = lines.count()
        common = lines.groupBy(*KEY).count().where(F.col("count") >= max(2, COMMON * total)).select(*KEY)
        common = F.broadcast(stored(common, "common-lines"))
        here, there = lines.join(common, KEY, "left_semi"), lines.join(common, KEY, "left_anti")
        owners = F.broadcast(new.join(common, KEY, "left_semi"))

        def others(rows: DataFrame, owned: DataFrame) -> DataFrame:
            return rows.join(owned.withColumnRenamed("owner", "id"), [*KEY, "id"], "left_anti")

        return others(here, owners).unionByName(others(there, new))


def line_key(line: Column) -> Column:
    """What makes lines equal: the line without blanks at its ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(_BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def keyed_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number and 128-bit hash of every line of at least :data:`LEAST` characters: ``id, version, line, a, b``."""
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.posexplode(F.split(text_col, "\n")).alias("line", "text")
    )
    return lines.withColumn("key", line_key(F.col("text"))).where(F.char_length("key") >= LEAST).select(
        "id", "version", "line", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")
    )


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex, batches: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines that a smaller id, or an earlier batch of ``index``, already holds.

    ``text_col`` holds what is left, and the columns ``n_lines`` (before) and
    ``n_dropped`` are added or replaced; all else stays.  With more than one of
    ``batches``, the documents are added to the index in that many steps, in
    ascending order of their ids.

    Lines repeated within one document stay, as do lines of fewer than 10
    characters.  A null or empty text is one empty line.  Rows that repeat an
    id count as one document.  A row without an id keeps all lines and is not
    remembered.
    """
    lines = keyed_lines(docs, id_col, text_col)
    cuts = docs.approxQuantile(id_col, [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    step = F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col("id"))) if cuts else F.lit(0)
    folder = new_folder(docs.sparkSession, "keyed-lines")
    lines.withColumn("step", step).write.partitionBy("step").parquet(folder)
    kept = docs.sparkSession.read.schema(lines.withColumn("step", step).schema).parquet(folder)

    dropped = [index.add(kept.where(F.col("step") == k).drop("step")) for k in range(len(set(cuts)) + 1)]
    gone = reduce(DataFrame.unionByName, dropped).groupBy("id", "version").agg(F.collect_set("line").alias("__gone"))
    gone = gone.withColumnsRenamed({"id": "__id", "version": "__version"})

    cut = docs.withColumn("__lines", F.split(F.coalesce(text_col, F.lit("")), "\n"))
    joined = cut.join(gone, (cut[id_col] == gone["__id"]) & (F.xxhash64(cut[text_col]) == gone["__version"]), "left")
    n = F.size("__lines")
    places = F.array_except(F.sequence(F.lit(0), n - 1), "__gone")
    left = F.array_join(F.transform(places, lambda k: F.get("__lines", k)), "\n")
    changed = {
        text_col: F.when(F.col("__gone").isNull(), cut[text_col]).otherwise(left),
        "n_lines": n.cast("long"), "n_dropped": F.coalesce(F.size("__gone"), F.lit(0)).cast("long"),
    }
    return joined.select(*(cut[c] for c in docs.columns if c not in changed), *(value.alias(c) for c, value in changed.items()))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus, how many lines go because an earlier document holds them, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = drop_repeated_lines(docs, LineIndex(spark, new_folder(spark, "line-index")), batches=6)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
