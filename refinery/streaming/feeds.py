"""Streaming ingest and enrichment of the client feeds.

Feeds are read with ``readStream`` and their fixed schemas; files may arrive
in any order. Sinks are exactly-once: file sinks keep a commit log that
readers honour, and table updates made from ``foreachBatch`` are committed as new table
versions keyed by the batch. Progress lives in a checkpoint folder, so a stopped query
restarted on the same folders resumes without losing or repeating rows. Late rows of
earlier snapshots are ordinary rows here: nothing is keyed on event time, so no watermark
drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.allocate import client_shares, client_sums
from refinery.operators.conform import CONFORMED_COLUMNS, FEED_A_FIELDS, FEED_B_FIELDS, conform, union_feeds
from refinery.operators.enrich import dated_rate_join, flag_lookup, size_band, convert_amount
from refinery.operators.quality import unconverted_rows
from refinery.plans.bronze import BRONZE_LAYER
from refinery.plans.silver import ENRICHED_COLUMNS
from refinery.sources.feeds import FEED_A_SCHEMA, FEED_B_SCHEMA, INPUT_FILES, with_row_key
from refinery.sources.storage import TableStore

FEEDS = {"feed_a": (FEED_A_SCHEMA, "Source1"), "feed_b": (FEED_B_SCHEMA, "Source2")}
# Batches after which a table that each of them adds to is merged, so that readers never open many folders.
MERGE_EVERY = 50


def feed_stream(spark: SparkSession, folder: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw rows of one feed as a stream, with the fixed all-text schema.

    A micro-batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    schema, _ = FEEDS[feed]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{INPUT_FILES[feed]}")


def run_available(writer, name: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in the checkpoint."""
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def ingest_feed(spark: SparkSession, folder: str, feed: str, store: TableStore, progress: str = "ingest", files_per_batch: int | None = None) -> DataFrame:
    """Append a feed's rows to its bronze table as they arrive; return the table's rows.

    A batch load may have filled the table before. Each batch is added under its number in the stream called
    ``progress``, so one that is delivered again after a stop adds nothing.
    """
    schema, table = FEEDS[feed]
    stream = feed_stream(spark, folder, feed, files_per_batch).select(*schema.fieldNames())

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, BRONZE_LAYER, table, f"{progress}-{batch_id:09d}")

    run_available(stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{store.root}/_checkpoints/{progress}_{table}"))
    return store.read(BRONZE_LAYER, table)


def conformed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds as one stream of conformed rows with their source tag and row key."""
    a = conform(with_row_key(feed_stream(spark, folder, "feed_a"), "a", "row_id"), FEED_A_FIELDS, keep=["_src", "_rk"])
    b = conform(with_row_key(feed_stream(spark, folder, "feed_b"), "b"), FEED_B_FIELDS, keep=["_src", "_rk"])
    return union_feeds(a, b)


def enriched_stream(spark: SparkSession, folder: str, rates: DataFrame, flags: DataFrame) -> DataFrame:
    """Arriving feed rows conformed and enriched as in the silver build (rate and flag fan-out),
    joined to the static lookups, plus the ``_rowkey`` used by the allocation."""
    rated = dated_rate_join(conformed_stream(spark, folder), rates, keep_rate_id=True)
    converted = rated.withColumn("AmountEUR", convert_amount()).drop("ExchangeRate")
    banded = size_band(flag_lookup(converted, flags))
    key = F.xxhash64(F.col("_rk"), F.coalesce(F.col("_rate_id"), F.lit("")))
    return banded.select(*ENRICHED_COLUMNS, key.alias("_rowkey"), "_src")


def enrich_to_table(spark: SparkSession, folder: str, rates: DataFrame, flags: DataFrame, sink_root: str) -> DataFrame:
    """Append enriched rows to the enriched table as they arrive; return its 14 columns."""
    path = f"{sink_root}/stream/enriched"
    s = enriched_stream(spark, folder, rates, flags)
    run_available(s.writeStream.format("parquet").option("checkpointLocation", f"{sink_root}/_checkpoints/enriched").option("path", path))
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def unconverted_to_table(spark: SparkSession, folder: str, rates: DataFrame, sink_root: str) -> DataFrame:
    """Write every arriving non-euro row that passes through unconverted to its own table."""
    path = f"{sink_root}/stream/unconverted"
    rated = dated_rate_join(conformed_stream(spark, folder), rates)
    flagged = unconverted_rows(rated).select(*CONFORMED_COLUMNS)
    run_available(flagged.writeStream.format("parquet").option("checkpointLocation", f"{sink_root}/_checkpoints/unconverted").option("path", path))
    return spark.read.parquet(path)


def snapshot_totals(spark: SparkSession, folder: str, rates: DataFrame, store: TableStore) -> DataFrame:
    """Running row counts and euro totals per (source, snapshot), updated per micro-batch.

    The state holds one entry per (source, snapshot) pair; each batch's complete result is
    committed as a new version of the totals table.
    """
    rated = dated_rate_join(conformed_stream(spark, folder), rates)
    converted = rated.withColumn("AmountEUR", convert_amount())
    totals = converted.groupBy("SourceSystem", "SnapshotDate").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("AmountEUR").alias("eur_total")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "stream", "snapshot_totals")

    run_available(
        totals.writeStream.outputMode("complete").foreachBatch(commit).option("checkpointLocation", f"{store.root}/_checkpoints/snapshot_totals")
    )
    return store.read("stream", "snapshot_totals")


def _latest(log: DataFrame, *keys: str) -> DataFrame:
    """What the last batch that touched a key says of it, with the number of that batch."""
    said = F.struct(*[c for c in log.columns if c not in keys])
    return log.groupBy(*keys).agg(F.max_by(said, "batch").alias("_said")).select(*keys, "_said.*")


def live_allocation(rows: DataFrame, store: TableStore, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Keep each group's secured euro amount and capped allocation current as enriched ``rows`` stream in.

    The sums of each client of a group live in the stream's state, spread over all tasks however large a group is.
    A micro-batch adds the new sums of its own clients to the table ``stream.client_sums``, and then the new totals
    of its own groups to ``stream.group_allocation``, taken from all clients of these: a late, lower client number
    changes the shares of later ones. Nothing is written of other groups. A replayed batch says the same again.
    Every ``merge_every`` batches, what was added is merged into a new version of each table.
    """
    secured_eur, allocated = F.sum("secured_eur").alias("secured_eur"), F.sum("secured_amount").alias("allocated")

    def add(said: DataFrame, batch_id: int, table: str, *keys: str) -> DataFrame:
        store.add(said.withColumn("batch", F.lit(batch_id).cast("long")), "stream", table, f"{batch_id:09d}")
        if (batch_id + 1) % merge_every == 0:
            store.write(_latest(store.read("stream", table), *keys), "stream", table)
        return store.read("stream", table)

    def update(batch: DataFrame, batch_id: int) -> None:
        log = add(batch, batch_id, "client_sums", "ClientGroup", "ClientNumber")
        changed = log.where(F.col("batch") == batch_id).select(F.col("ClientGroup").alias("_changed")).distinct()
        of_changed = log.join(changed, F.col("ClientGroup").eqNullSafe(F.col("_changed")), "left_semi")
        shares = client_shares(_latest(of_changed, "ClientGroup", "ClientNumber").drop("batch"))
        add(shares.groupBy("ClientGroup").agg(secured_eur, allocated), batch_id, "group_allocation", "ClientGroup")

    progress = f"{store.root}/_checkpoints/live_allocation"
    run_available(client_sums(rows).writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", progress))
    return _latest(store.read("stream", "group_allocation"), "ClientGroup").drop("batch")


def group_allocation(spark: SparkSession, folder: str, rates: DataFrame, flags: DataFrame, store: TableStore) -> DataFrame:
    """The :func:`live_allocation` of both feeds."""
    return live_allocation(enriched_stream(spark, folder, rates, flags), store)
