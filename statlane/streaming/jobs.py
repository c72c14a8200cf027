"""Structured Streaming jobs: review ingest, customer upsert, running term counts and live scoring.

Every job reads its table as a file stream, oldest files first and at most
``max_files`` of them in a micro-batch, so a backlog is worked off in batches
of bounded size.  A batch handles its own rows only: ids seen earlier are kept
in Spark's state store (on disk, with RocksDB), and changes are written as one
folder per batch beside the earlier ones.  A batch commits by writing a marker
last, so one that is replayed after a crash overwrites its own folder and
nothing is lost or counted twice.  Progress is kept in a checkpoint folder in
shared storage; running the job again resumes after the last committed batch.
Each function runs the stream until the available input is consumed
(``availableNow``) and returns the final stored table.

New files are looked for in ``<source_dir>/<table>.parquet``, or in the same
place below ``arrivals`` where that is given; models are always fitted on the
tables in ``source_dir``.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.models import naive_bayes, network
from statlane.operators import features as feat
from statlane.operators import text
from statlane.session import checkpointed, output_dir, read_table
from statlane.sources.customers import CUSTOMER_COLUMNS, latest_per_key
from statlane.sources.reviews import REVIEW_COLUMNS
from statlane.sources.versioned import latest_version, list_names, path_exists, read_text, write_text, write_version

#: Most files that one micro-batch reads.
MAX_FILES = 1000

#: Every so many batches the merged table is written whole, so readers never merge more folders than that.
#: It has to stay the same for as long as a stored table is used.
WHOLE_EVERY = 32

_MARK = "_COMMITTED"

#: Seen ids are kept on disk.  A batch saves its changes only, and ids are not looked up again to be counted.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int = MAX_FILES) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` as a file stream with the batch table's schema.

    A folder is streamed as is; a single file is addressed by a one-file
    glob, because the file source needs a folder as its base.
    """
    schema = read_table(spark, source_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


class BatchTable:
    """A stored table written as one committed folder per micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, before: int | None = None, since_whole: bool = False) -> list[int]:
        """Committed batches, newest first; with ``since_whole`` only back to one that holds the whole table."""
        names = [n for n in list_names(self.spark, self.root) if n.startswith("batch_")]
        found = []
        for batch in sorted((int(n[len("batch_"):]) for n in names), reverse=True):
            if (before is None or batch < before) and path_exists(self.spark, f"{self._folder(batch)}/{_MARK}"):
                found.append(batch)
                if since_whole and _holds_all(batch):
                    break
        return found

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_{batch_id:09d}"

    def _rows(self, batches: list[int], schema: str, part: str) -> DataFrame:
        paths = [f"{self._folder(b)}/{part}" for b in batches]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, schema: str, part: str = "data") -> DataFrame:
        """The rows of all committed batches."""
        return self._rows(self._committed(), schema, part)

    def merged(self, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The table that ``merge`` makes of all changes written by :meth:`write_changes`."""
        return merge(self._rows(self._committed(since_whole=True), schema, "data"))

    def write(self, batch_id: int, parts: dict[str, DataFrame]) -> None:
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{self._folder(batch_id)}/{name}")
        write_text(self.spark, f"{self._folder(batch_id)}/{_MARK}", str(batch_id))

    def write_changes(
        self, batch_id: int, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], **parts: DataFrame
    ) -> None:
        """Store a batch's own changes, or now and then the whole table with them merged in."""
        if _holds_all(batch_id):
            earlier = self._rows(self._committed(batch_id, since_whole=True), _schema_ddl(changes), "data")
            changes = merge(earlier.unionByName(changes))
        self.write(batch_id, {"data": changes, **parts})


def _holds_all(batch_id: int) -> bool:
    return (batch_id + 1) % WHOLE_EVERY == 0


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():  # a query keeps the settings it was started with
        conf.set(name, value)
    try:
        query = (
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _new_reviews(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Arriving reviews, each review_id once; ids are remembered for good, as repeats may come at any time."""
    return stream_table(spark, folder, "restaurant_reviews", max_files).dropDuplicates(["review_id"])


def review_stream_ingest(
    spark: SparkSession, source_dir: str, arrivals: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Append each arriving review_id once to the review table, however late or repeated."""
    base = output_dir(spark, arrivals or source_dir, "review_stream_ingest")
    table = BatchTable(spark, f"{base}/table")
    stream = _new_reviews(spark, arrivals or source_dir, max_files).select(*REVIEW_COLUMNS)
    _run(stream, lambda batch, batch_id: table.write(batch_id, {"data": batch}), f"{base}/checkpoint")
    return table.read(_schema_ddl(stream))


def customer_stream_upsert(
    spark: SparkSession, source_dir: str, arrivals: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Keep the latest extract per customer as extracts stream in."""
    base = output_dir(spark, arrivals or source_dir, "customer_stream_upsert")
    table = BatchTable(spark, f"{base}/table")
    stream = stream_table(spark, arrivals or source_dir, "bank_customers", max_files).select(*CUSTOMER_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_changes(batch_id, latest_per_key(batch), latest_per_key)

    _run(stream, handle, f"{base}/checkpoint")
    return table.merged(_schema_ddl(stream), latest_per_key)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"), F.sum("reviews").alias("reviews"))


def review_stream_term_counts(
    spark: SparkSession, source_dir: str, arrivals: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Running stem occurrences and review counts over distinct arriving reviews."""
    base = output_dir(spark, arrivals or source_dir, "review_stream_term_counts")
    table = BatchTable(spark, f"{base}/table")
    words = text.load_stop_words(read_table(spark, source_dir, "stop_words"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stems = checkpointed(text.stem_lists(text.filtered_tokens(batch, words)))
        # Each stem counts as an occurrence, and the first of its kind in a review as a review.
        found = stems.select(F.explode("stems").alias("term"), F.lit(1).alias("occurrences"), F.lit(0).alias("reviews")).union(
            stems.select(F.explode(F.array_distinct("stems")), F.lit(0), F.lit(1))
        )
        table.write_changes(batch_id, _summed(found.where(F.length("term") >= 2)), _summed)

    stream = _new_reviews(spark, arrivals or source_dir, max_files).select("review_id", "review")
    _run(stream, handle, f"{base}/checkpoint")
    return table.merged("term string, occurrences bigint, reviews bigint", _summed)


def review_stream_nb_scoring(
    spark: SparkSession, source_dir: str, arrivals: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Score arriving reviews once each with the naive Bayes model fitted in batch beforehand.

    The first start fits and stores the model; later starts load it, so that
    all reviews are scored alike however often the job is restarted.
    """
    from statlane.plans.review_models import NB_ALPHA
    from statlane.plans.review_text import build_features

    base = output_dir(spark, arrivals or source_dir, "review_stream_nb_scoring")
    parts = ["vocabulary", "priors", "log_likelihoods"]
    model = [latest_version(spark, f"{base}/model/{part}") for part in parts]
    if model[-1] is None:  # written last, so the others are complete when it is there
        f = build_features(spark, source_dir, store=True)
        labelled = f.reviews.where(F.col("liked").isNotNull()).select("review_id", "liked")
        fitted = [f.vocabulary, *naive_bayes.fit(f.counts, labelled, f.vocabulary, NB_ALPHA)]
        model = [write_version(spark, f"{base}/model/{part}", table) for part, table in zip(parts, fitted)]
    score = naive_bayes.stem_scorer(*model)
    words = text.load_stop_words(read_table(spark, source_dir, "stop_words"))
    table = BatchTable(spark, f"{base}/table")
    stream = _new_reviews(spark, arrivals or source_dir, max_files).select("review_id", "review")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, {"data": score(text.stem_lists(text.filtered_tokens(batch, words)))})

    _run(stream, handle, f"{base}/checkpoint")
    return table.read("review_id bigint, predicted int, prob_liked double")


def customer_stream_churn_scoring(
    spark: SparkSession, source_dir: str, seed: int = 1, epochs: int = 100, arrivals: str | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Score arriving customer extracts with the fitted churn model; keep each customer's latest score.

    The first start stores the encoding, scaler and weights; later starts load
    them, whatever ``seed`` and ``epochs`` say, so that all extracts are scored
    alike.  Complete rows with a country or gender that the model does not know
    are kept in the table's ``unscored`` part.
    """
    from statlane.plans import churn

    base = output_dir(spark, arrivals or source_dir, "customer_stream_churn_scoring")
    weights = latest_version(spark, f"{base}/model/weights")
    settings = latest_version(spark, f"{base}/model/settings")
    if settings is None:  # written last, so the weights are complete when it is there
        weights = write_version(spark, f"{base}/model/weights", churn.churn_network_fit(spark, source_dir, seed, epochs))
        fitted = output_dir(spark, source_dir, "churn", f"seed{seed}")
        texts = tuple(read_text(spark, f"{fitted}/{name}.json") for name in ("encoding", "scaler"))
        settings = write_version(
            spark, f"{base}/model/settings", spark.createDataFrame([texts], "encoding string, scaler string")
        )
    encoding, scaling = settings.first()
    enc, scaler = churn.ChurnEncoding.from_json(encoding), json.loads(scaling)
    params = network.params_from_table(weights.collect(), [enc.width] + churn.LAYERS_HIDDEN)

    table = BatchTable(spark, f"{base}/table")
    ddl = "customer_id bigint, extracted_at timestamp_ntz, probability double, predicted int"
    stream = stream_table(spark, arrivals or source_dir, "bank_customers", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        complete = batch.where(~feat.missing_any(batch, churn.FEATURE_SOURCE))
        known = feat.normalised("geography").isin(*enc.geography) & feat.normalised("gender").isin(*enc.gender)
        feats = (
            complete.where(known).dropDuplicates(["customer_id", "extracted_at"])
            .select("customer_id", "extracted_at", enc.features().alias("features"))
            .select("customer_id", "extracted_at", feat.scale_expr("features", scaler["mean"], scaler["std"]).alias("scaled"))
        )
        scored = network.with_probability(feats, params, "scaled", "probability").select(
            "customer_id", "extracted_at", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted")
        )
        table.write_changes(batch_id, latest_per_key(scored), latest_per_key, unscored=complete.where(~known))

    _run(stream, handle, f"{base}/checkpoint")
    return table.merged(ddl, latest_per_key)
