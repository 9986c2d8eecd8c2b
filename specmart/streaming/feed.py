"""Structured Streaming jobs over the arriving feed and question log.

All jobs read arriving Parquet files with a declared schema and keep a
table current.  Restart safety comes from the checkpoint of each stream
(which replays an unfinished micro-batch with the same files) together with
sinks that are idempotent per micro-batch:

* the prepared feed and the tagged sheets use Spark's file sink, which commits each batch once;
* the running brand statistics write one version of the running table per
  batch id, computed from the last version before that batch, so a replay
  rewrites the same version;
* the tagged question log writes one folder per batch id and drops ids
  already written by earlier batches, so a repeated log row arriving late
  is not tagged twice and a replayed batch rewrites the same rows.

Lateness never drops a row: nothing here is windowed by event time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from specmart.functions.numeric import exact_figure, rounded_quotient
from specmart.operators import ml
from specmart.operators import questions as qa
from specmart.operators.prepare import prepare_vehicles
from specmart.plans import assistant as assistant_jobs
from specmart.plans import feed as feed_jobs
from specmart.plans import market as market_jobs
from specmart.plans import models as model_jobs
from specmart.schema import BATTERY, CLUSTER_FEATURES, EFFICIENCY, RANGE, SPEED
from specmart.session import is_directory, materialize, raise_unless_missing, run_folder
from specmart.sources.feed import conform_feed, feed_schema, read_spec_sheets, read_table, table_path

QUESTION_SCHEMA = "question_id bigint, asked_at timestamp, text string"
# A micro-batch takes arrived files up to about this size, however many they are.
BATCH_BYTES = 64 * 2**30


def feed_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """The feed as a stream of arriving Parquet files, every field as text.

    ``schema`` is that of the files when they hold more than the known columns.
    """
    reader = spark.readStream.schema(schema or feed_schema()).option("maxBytesPerTrigger", BATCH_BYTES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # A micro-batch of few large files would be parsed by few tasks; spread
    # each batch over the cores before the per-row cleaning.
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    width = min(spark.sparkContext.defaultParallelism, shuffle)
    return conform_feed(reader.parquet(source_dir)).repartition(width)


def table_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that stream a table stored as a folder or as one file."""
    path = table_path(data_dir, name)
    return (path, None) if is_directory(spark, path) else (data_dir, f"{name}.parquet")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


# --- prepared feed -------------------------------------------------------------


def start_prepared_feed(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, glob: str | None = None,
    available_now: bool = True, schema: StructType | None = None,
) -> StreamingQuery:
    """Clean arriving sheets and append them to a Parquet table, exactly once."""
    prepared = prepare_vehicles(feed_stream(spark, source_dir, glob, schema))
    writer = prepared.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def spec_feed_stream_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the prepared vehicles table and return the table."""
    root = run_folder(spark, "feed_stream")
    source, glob = table_source(spark, data_dir, "spec_sheets")
    schema = read_table(spark, data_dir, "spec_sheets").schema
    _run(start_prepared_feed(spark, source, f"{root}/vehicles", f"{root}/_checkpoint", glob=glob, schema=schema))
    return spark.read.parquet(f"{root}/vehicles")


# --- sheets tagged with their market segment ------------------------------------


def start_sheet_scoring(
    spark: SparkSession, source_dir: str, segmentation: str, out_dir: str, checkpoint_dir: str,
    glob: str | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append arriving sheets with their nearest stored cluster, exactly once.

    ``segmentation`` is the path of a stored model.  Sheets lacking one of its features
    are left out.
    """
    model = ml.load_segmentation(spark, segmentation)
    keep = ["row_id", *model.scaler.features]
    scored = ml.assign(prepare_vehicles(feed_stream(spark, source_dir, glob)), model, keep=keep)
    writer = scored.select(*keep, "cluster").writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def sheet_segments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the segmentation once, then tag the feed read as a stream."""
    root = run_folder(spark, "sheet_segments")
    vehicles = prepare_vehicles(read_spec_sheets(spark, data_dir))
    ml.save_segmentation(spark, ml.kmeans_repeatable(vehicles, CLUSTER_FEATURES, 4, 10)[1], f"{root}/model")
    source, glob = table_source(spark, data_dir, "spec_sheets")
    _run(start_sheet_scoring(spark, source, f"{root}/model", f"{root}/sheets", f"{root}/_checkpoint", glob=glob))
    return spark.read.parquet(f"{root}/sheets")


# --- running brand statistics --------------------------------------------------

SUM_MEASURES = {"range": RANGE, "battery": BATTERY, "speed": SPEED, "efficiency": EFFICIENCY}


def _latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    try:
        row = (
            spark.read.parquet(f"{root}/_commits")
            .where(F.col("batch_id") < batch_id)
            .agg(F.max("batch_id").alias("v"))
            .first()
        )
    except AnalysisException as error:
        raise_unless_missing(error)
        return None
    return None if row is None or row["v"] is None else int(row["v"])


def _partial_sums(df: DataFrame) -> DataFrame:
    """Per brand and measure: exact decimal sum, count, overflow count, double sum."""
    aggs = []
    for name, col in SUM_MEASURES.items():
        dec = exact_figure(col)
        aggs += [
            F.sum(dec).alias(f"sum_{name}"),
            F.count(col).alias(f"n_{name}"),
            F.count_if(F.col(col).isNotNull() & dec.isNull()).alias(f"bad_{name}"),
            F.sum(col).alias(f"dsum_{name}"),
        ]
    return df.where(F.col("brand").isNotNull()).groupBy("brand").agg(*aggs)


def merge_running_brand_sums(root: str):
    """``foreachBatch`` function: fold a batch into the running brand sums."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = _partial_sums(batch)
        prev = _latest_before(spark, root, batch_id)
        if prev is not None:
            part = part.unionByName(spark.read.parquet(f"{root}/running/v{prev}"))
        sums = [c for c in part.columns if c != "brand"]
        running = part.groupBy("brand").agg(*[F.sum(c).alias(c) for c in sums])
        running.write.mode("overwrite").parquet(f"{root}/running/v{batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{root}/_commits")

    return merge


def read_running_brand_stats(spark: SparkSession, root: str) -> DataFrame:
    """Brand statistics from the latest running sums (means to 2 places)."""
    latest = _latest_before(spark, root, 1 << 62)
    if latest is None:
        raise ValueError("no batch has been committed yet")
    sums = spark.read.parquet(f"{root}/running/v{latest}")

    def mean(name: str):
        n = F.col(f"n_{name}")
        double_mean = F.rint(F.col(f"dsum_{name}") / n * 100.0) / 100.0
        exact = rounded_quotient(F.col(f"sum_{name}"), n, 2)
        return F.when(n > 0, F.when(F.col(f"bad_{name}") > 0, double_mean).otherwise(exact))

    return sums.select(
        "brand",
        mean("range").alias("avg_range_km"),
        F.col("n_range").alias("n_range"),
        mean("battery").alias("avg_battery_kwh"),
        mean("speed").alias("avg_top_speed_kmh"),
        mean("efficiency").alias("avg_efficiency_wh_per_km"),
    )


def start_brand_stats(
    spark: SparkSession, source_dir: str, root: str, glob: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep running per-brand sums of the arriving feed in a versioned table."""
    prepared = prepare_vehicles(feed_stream(spark, source_dir, glob)).select("brand", *SUM_MEASURES.values())
    writer = prepared.writeStream.foreachBatch(merge_running_brand_sums(root)).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def brand_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand statistics kept current from the feed read as a stream."""
    root = run_folder(spark, "brand_stats_stream")
    source, glob = table_source(spark, data_dir, "spec_sheets")
    _run(start_brand_stats(spark, source, root, glob=glob))
    return read_running_brand_stats(spark, root)


# --- tagged question log ------------------------------------------------------


def tag_new_questions(root: str, brands: DataFrame):
    """``foreachBatch`` function: tag questions not written by earlier batches."""

    def tag(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = qa.distinct_questions(batch)
        try:
            seen = spark.read.parquet(f"{root}/tagged").where(F.col("batch_id") < batch_id).select("question_id")
            fresh = fresh.join(seen, "question_id", "left_anti")
        except AnalysisException as error:
            raise_unless_missing(error)
        mentions = qa.brand_mentions(fresh, brands)
        tagged = qa.question_intents(fresh, mentions).select("question_id", "intent", "n_mentions")
        tagged.write.mode("overwrite").parquet(f"{root}/tagged/batch_id={batch_id}")

    return tag


def start_question_tagging(
    spark: SparkSession, source_dir: str, root: str, brands: DataFrame, glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Tag the arriving question log once per question id."""
    log = (
        spark.readStream.schema(QUESTION_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("pathGlobFilter", glob or "*.parquet")
        .parquet(source_dir)
    )
    writer = log.writeStream.foreachBatch(tag_new_questions(root, brands)).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_tagged_questions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/tagged").select("question_id", "intent", "n_mentions")


def question_stream_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intents of the question log read as a stream, one row per question id."""
    root = run_folder(spark, "question_stream")
    brands = materialize(qa.known_brands(read_spec_sheets(spark, data_dir)))
    source, glob = table_source(spark, data_dir, "questions")
    _run(start_question_tagging(spark, source, root, brands, glob=glob))
    return read_tagged_questions(spark, root)


# The streamed tables equal their batch counterparts; the same SQL states them.
SPEC_FEED_STREAM_PREPARE_SQL = feed_jobs.PREPARE_VEHICLES_SQL
BRAND_STATS_STREAM_SQL = market_jobs.BRAND_STATS_SQL
QUESTION_STREAM_INTENTS_SQL = assistant_jobs.QUESTION_INTENTS_SQL
SHEET_SEGMENTS_STREAM_SQL = (
    "SELECT row_id, " + ", ".join(f"v.{c}" for c in CLUSTER_FEATURES) + f", cluster FROM ({model_jobs.KMEANS_REPEATABLE_SQL}) k "
    f"JOIN ({feed_jobs.PREPARE_VEHICLES_SQL}) v USING (row_id)"
)
