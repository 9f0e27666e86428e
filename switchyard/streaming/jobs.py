"""Structured Streaming jobs of the monitor.

Each ``start_*`` function wires a streaming plan over a stream of records
(``feed_stream``) and starts it, with its checkpoint under ``checkpoint``
and its result tables under ``out``. Restarting with the same checkpoint
resumes where it stopped, and every sink write is keyed by the micro-batch id,
so a retried batch rewrites rather than duplicates.

Records may arrive late, out of order or again. Jobs whose results this could
change pass each micro-batch through ``sinks.each_new``, which leaves out only
what an earlier batch had, and merge the rest into what they keep in tables.

The functions named like queries take a folder of stored tables, replay them with
``trigger(availableNow=True)`` and return the final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schema as SC
from ..operators import alerts as A
from ..operators import catalog as C
from ..operators import queues as Q
from ..operators import records as R
from ..operators import series as SR
from ..functions.scalar import interval_micros, slot_start_micros
from ..session import run_folder
from ..sources import capture as CAP
from . import sinks
from . import state as ST
from .tables import PartTable, WindowTable

# The tables of current rows that the monitors keep, and their folders.
RESULT_TABLES = {
    "queue_summary": "summary", "error_totals": "totals", "traffic_snapshot": "snapshot",
    "interface_catalog": "interfaces", "device_catalog": "devices",
}

# ---- sources ---------------------------------------------------------------


def table_glob(tables_dir: str, name: str) -> str:
    """A path a file stream source accepts for one stored table file.

    File sources read folders or globs; a one-character class turns the
    table's file name into a glob that matches only that file.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records arriving as Parquet files under ``path`` (folder or glob), oldest file first."""
    r = spark.readStream.schema(SC.RECORD)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _writer(df: DataFrame, name: str, checkpoint: str, trigger: dict, mode: str = "update"):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{checkpoint}/{name}")
        .trigger(**trigger)
    )


def _trigger(trigger: dict | None, default: str) -> dict:
    return trigger if trigger is not None else {"processingTime": default}


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for every query (``availableNow`` runs end by themselves) and raises the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---- rows of the queue jobs ----------------------------------


def queue_state_rows(records: DataFrame) -> DataFrame:
    """Queue samples (kind 's') and speed versions (kind 'v') of one stream, keyed by interface."""
    samples = R.sample_entries(records, {"depth": "stats.queue_stats.queue_depth"}).select(
        "interface", F.lit("s").alias("kind"), "seq", F.col("pos").cast("long").alias("pos"), "timestamp", "ts",
        F.coalesce("depth", F.lit(0)).alias("queue_depth"), F.lit(None).cast("long").alias("speed"),
    )
    versions = R.interface_announcements(records, {"speed": "status.link.speed"}).select(
        "interface", F.lit("v").alias("kind"), "seq", F.col("pos").cast("long").alias("pos"),
        F.lit(None).cast("long").alias("timestamp"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("long").alias("queue_depth"), "speed",
    )
    return samples.unionByName(versions)


# ---- catalogs ----------------------------------------------------------------


def start_catalog_refresh(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Latest announcement per device and per interface, upserted every trigger.

    The largest ``(seq, pos)`` wins, which repeated deliveries and retries cannot change.
    """

    def update(rows: DataFrame, batch_id: int) -> None:
        devices = rows.where(R.is_device_announcement()).select(
            F.col("system.name").alias("name"), "seq", F.lit(-1).alias("pos"), F.col("system").alias("message")
        )
        ST.update_catalog(devices, f"{out}/devices", batch_id)
        interfaces = R.entries(rows, R.is_interface_announcement(), None).select(
            F.col(f"{R.ENTRY}.name").alias("name"), "seq", "pos", F.col(R.ENTRY).alias("message")
        )
        ST.update_catalog(interfaces, f"{out}/interfaces", batch_id)

    # Samples carry nothing for the catalogs.
    announced = records.where(~R.is_sample())
    return _writer(announced, "catalog", checkpoint, _trigger(trigger, "1 second")).foreachBatch(update).start()


def read_interface_catalog(spark: SparkSession, out: str) -> DataFrame:
    latest = PartTable(spark, f"{out}/interfaces").read()
    return C.interface_columns(latest.select(F.col("name").alias("interface"), "seq", F.col("message").alias(R.ENTRY)))


def read_device_catalog(spark: SparkSession, out: str) -> DataFrame:
    latest = PartTable(spark, f"{out}/devices").read()
    return C.device_columns(latest.select(F.col("name").alias("device"), "seq", F.col("message").alias("system")))


# ---- queue jobs --------------------------------------------------------------


def start_queue_summary(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-interface queue summary with delays, upserted every trigger."""
    return _writer(queue_state_rows(records), "summary", checkpoint, _trigger(trigger, "1 second")).foreachBatch(
        sinks.each_new(f"{out}/summary", ST.update_summary)
    ).start()


def start_queue_monitor(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """The queue summary and the catalogs, upserted every trigger."""
    return [start_queue_summary(records, out, checkpoint, trigger), start_catalog_refresh(records, out, checkpoint, trigger)]


def start_stream_latency(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every queue sample priced at the speed known when it arrived, appended per micro-batch."""
    return _writer(queue_state_rows(records), "latency", checkpoint, _trigger(trigger, "1 second")).foreachBatch(
        sinks.each_new(f"{out}/latency", ST.append_latency)
    ).start()


def read_latency(spark: SparkSession, out: str) -> DataFrame:
    """Every sample once, with the speed that all announcements so far give it."""
    return sinks.read_latest(spark, f"{out}/latency", ["seq", "pos"])


def start_latency_alerts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Alerts on queueing delay, each appended once; ``records`` arrive in the order of ``seq``."""
    return _writer(A.delay_rows(records), "alerts", checkpoint, _trigger(trigger, "1 second")).foreachBatch(
        lambda rows, batch_id: ST.append_alerts(rows, f"{out}/alerts", batch_id)
    ).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised and cleared so far."""
    through = PartTable(spark, f"{out}/alerts_state").batch()
    return spark.read.parquet(f"{out}/alerts").where(F.col("batch_id") <= through).drop("batch_id")


def start_stream_queue_series(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Last 300 depths, delays and running averages per interface, upserted every trigger."""
    return _writer(queue_state_rows(records), "queue_series", checkpoint, _trigger(trigger, "1 second")).foreachBatch(
        sinks.each_new(f"{out}/queue_series", ST.update_queue_series)
    ).start()


def start_stream_top_interfaces(records: DataFrame, out: str, checkpoint: str, k: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Top-k interfaces by deepest queue, re-ranked and replaced on every trigger.

    The aggregation keeps one row per interface (largest depth, latest
    speed; both unaffected by repeated deliveries) in ``complete`` mode;
    each trigger ranks that dimension-sized table with a top-k.
    """
    rows = queue_state_rows(records)
    is_v = F.col("kind") == "v"
    agg = rows.groupBy("interface").agg(
        F.max(F.when(~is_v, F.col("queue_depth"))).alias("max_depth"),
        F.max_by(F.when(is_v, F.struct("speed")), F.when(is_v, F.struct("seq", "pos"))).alias("v"),
    )

    def rank(df: DataFrame, batch_id: int) -> None:
        per_if = df.where(F.col("max_depth").isNotNull()).select(
            "interface", "max_depth", Q.latency_us("max_depth", "v.speed").alias("latency_us")
        )
        top = per_if.orderBy(F.col("max_depth").desc(), F.col("interface").asc()).limit(k)
        w = Window.orderBy(F.col("max_depth").desc(), F.col("interface").asc())
        ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), "interface", "max_depth", "latency_us")
        sinks.write_batch(ranked, f"{out}/ranking", batch_id)

    return _writer(agg, "ranking", checkpoint, _trigger(trigger, "1 second"), "complete").foreachBatch(rank).start()


def _sliding_table(spark: SparkSession, out: str, length: str, slide: str, lateness: str) -> WindowTable:
    return WindowTable(
        spark, f"{out}/sliding", ["interface"], lambda slots: SR.windows_from_slots(slots, length, slide), interval_micros(length), interval_micros(lateness)
    )


def start_stream_sliding_depth_sum(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, length: str = "5 minutes", slide: str = "1 second", lateness: str = "1 day"
) -> StreamingQuery:
    """Sliding-window depth sums per interface, appended once ``lateness`` has passed since the window.

    What is open is kept as one row per interface and second, not one per
    window, which would be 300 times as many. Every sample counts, however late.
    """

    def add(rows: DataFrame, path: str, batch_id: int) -> None:
        _sliding_table(rows.sparkSession, out, length, slide, lateness).add(SR.slot_sums(rows.where("kind = 's'"), slide), batch_id)

    return _writer(queue_state_rows(records), "slots", checkpoint, _trigger(trigger, "1 second")).foreachBatch(
        sinks.each_new(f"{out}/sliding", add)
    ).start()


def read_sliding(spark: SparkSession, out: str, length: str = "5 minutes", slide: str = "1 second") -> DataFrame:
    """All windows so far, finished or not; ``length`` and ``slide`` are those that the stream has."""
    return _sliding_table(spark, out, length, slide, "1 day").read()


# ---- traffic jobs ------------------------------------------------------------


def start_stream_error_totals(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running all-history error totals per interface, upserted every trigger.

    Every record counts once, however late it arrives.
    """
    e = R.sample_entries(records, {
        "rxcrcerr": "stats.traffic_stats.rxcrcerr",
        "txdroppkt": "stats.traffic_stats.txdroppkt",
        "rxdroppkt": "stats.traffic_stats.rxdroppkt",
    }).where(F.col("rxcrcerr").isNotNull())

    def add(rows: DataFrame, path: str, batch_id: int) -> None:
        sums = rows.groupBy("interface").agg(
            F.sum("rxcrcerr").alias("total_rx_crc_errors"),
            F.sum(F.coalesce("txdroppkt", F.lit(0))).alias("total_tx_drops"),
            F.sum(F.coalesce("rxdroppkt", F.lit(0))).alias("total_rx_drops"),
        )
        ST.add_totals(sums, path, batch_id)

    return _writer(e, "totals", checkpoint, _trigger(trigger, "5 seconds")).foreachBatch(
        sinks.each_new(f"{out}/totals", add)
    ).start()


def _traffic_rows(records: DataFrame) -> DataFrame:
    fields = {m: f"stats.traffic_stats.{m}" for m in SC.TRAFFIC_METRICS}
    t = R.sample_entries(records, fields).where(F.col("txdroppkt").isNotNull())
    return t.select(
        "seq", F.col("pos").cast("long").alias("pos"), "ts", "interface",
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in SC.TRAFFIC_METRICS],
    )


def _traffic_windows(spark: SparkSession, out: str, every: str, lateness: str) -> WindowTable:
    def windows(sums: DataFrame) -> DataFrame:
        return sums.select(F.timestamp_micros("slot").alias("window_start"), "interface", *SC.TRAFFIC_SUM_NAMES)

    return WindowTable(spark, f"{out}/windows", ["interface"], windows, interval_micros(every), interval_micros(lateness))


def start_traffic_monitor(
    records: DataFrame, out: str, checkpoint: str, every: str = "5 seconds", trigger: dict | None = None, lateness: str = "1 day"
) -> list[StreamingQuery]:
    """Nine sums per interface and event-time window, the latest-window snapshot, and error totals.

    Windows are appended once ``lateness`` has passed since them; rows that come
    later still are added when the windows are read.
    """

    def add(rows: DataFrame, path: str, batch_id: int) -> None:
        slot = slot_start_micros(F.unix_micros("ts"), interval_micros(every)).alias("slot")
        sums = rows.groupBy("interface", slot).agg(*[F.sum(m).alias(n) for m, n in zip(SC.TRAFFIC_METRICS, SC.TRAFFIC_SUM_NAMES)]).persist()
        _traffic_windows(rows.sparkSession, out, every, lateness).add(sums, batch_id)
        ST.update_snapshot(sums.withColumn("window_start", F.timestamp_micros("slot")), f"{out}/snapshot", batch_id)
        sums.unpersist()

    q1 = _writer(_traffic_rows(records), "windows", checkpoint, _trigger(trigger, "5 seconds")).foreachBatch(
        sinks.each_new(f"{out}/windows", add)
    ).start()
    q2 = start_stream_error_totals(records, out, checkpoint, trigger)
    return [q1, q2]


def read_traffic_windows(spark: SparkSession, out: str, every: str = "5 seconds") -> DataFrame:
    """All window sums so far, finished or not."""
    return _traffic_windows(spark, out, every, "1 day").read()


def start_stream_traffic_series(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Last 300 raw values of each traffic chart per interface, upserted every trigger."""
    return _writer(_traffic_rows(records), "traffic_series", checkpoint, _trigger(trigger, "5 seconds")).foreachBatch(
        sinks.each_new(f"{out}/traffic_series", ST.update_traffic_series)
    ).start()


# ---- capture ingest ----------------------------------------------------------


def capture_listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New capture files landing in ``folder``, as a binary-file listing stream."""
    r = spark.readStream.format("binaryFile").option("pathGlobFilter", "*.bin")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder).withColumnRenamed("modificationTime", "modification_time")


# Bytes of captures handed to a Python worker at once (or one longer file). Each core of an
# executor has a worker that holds a few such batches.
CAPTURE_BATCH_BYTES = 8 << 20


def start_capture_ingest(listing: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decodes capture files as they arrive; appends frames and decoded records per micro-batch."""
    frames = CAP.decode_frames(listing)

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        sinks.write_batch(df, f"{out}/frames", batch_id)
        sinks.write_batch(CAP.records_table(df), f"{out}/records", batch_id)
        df.unpersist()

    writer = _writer(frames, "capture", checkpoint, _trigger(trigger, "10 seconds"), "append").foreachBatch(write)
    # A query keeps the settings that its session has when it starts.
    conf, name = listing.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(name)
    conf.set(name, str(CAPTURE_BATCH_BYTES))
    try:
        return writer.start()
    finally:
        conf.set(name, before)


# ---- whole-table replays -----------------------------------------------------


def _replay(spark: SparkSession, job: str):
    root = run_folder(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


ONCE = {"availableNow": True}


def queue_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "queue_monitor")
    await_all(start_queue_monitor(feed_stream(spark, table_glob(tables_dir, "queue_feed")), out, ck, ONCE))
    return PartTable(spark, f"{out}/summary").read()


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "catalog_refresh")
    both = feed_stream(spark, table_glob(tables_dir, "queue_feed")).unionByName(
        feed_stream(spark, table_glob(tables_dir, "traffic_feed"))
    )
    await_all([start_catalog_refresh(both, out, ck, ONCE)])
    return read_interface_catalog(spark, out)


def device_catalog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device catalog as the refreshing stream keeps it."""
    out, ck = _replay(spark, "device_catalog_stream")
    both = feed_stream(spark, table_glob(tables_dir, "queue_feed")).unionByName(
        feed_stream(spark, table_glob(tables_dir, "traffic_feed"))
    )
    await_all([start_catalog_refresh(both, out, ck, ONCE)])
    return read_device_catalog(spark, out)


def stream_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "stream_latency")
    await_all([start_stream_latency(feed_stream(spark, table_glob(tables_dir, "queue_feed")), out, ck, ONCE)])
    return read_latency(spark, out)


def latency_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert that the queue feed raises and clears."""
    out, ck = _replay(spark, "latency_alerts")
    await_all([start_latency_alerts(feed_stream(spark, table_glob(tables_dir, "queue_feed")), out, ck, ONCE)])
    return read_alerts(spark, out)


def stream_queue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "stream_queue_series")
    await_all([start_stream_queue_series(feed_stream(spark, table_glob(tables_dir, "queue_feed")), out, ck, ONCE)])
    return PartTable(spark, f"{out}/queue_series").read()


def stream_top_interfaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "stream_top_interfaces")
    await_all([start_stream_top_interfaces(feed_stream(spark, table_glob(tables_dir, "queue_feed")), out, ck, 3, ONCE)])
    return sinks.read_last_batch(spark, f"{out}/ranking")


def stream_sliding_depth_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "stream_sliding_depth_sum")
    await_all([start_stream_sliding_depth_sum(feed_stream(spark, table_glob(tables_dir, "queue_feed")), out, ck, trigger=ONCE)])
    return read_sliding(spark, out)


def stream_error_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "stream_error_totals")
    await_all([start_stream_error_totals(feed_stream(spark, table_glob(tables_dir, "traffic_feed")), out, ck, trigger=ONCE)])
    return PartTable(spark, f"{out}/totals").read()


def traffic_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "traffic_monitor")
    await_all(start_traffic_monitor(feed_stream(spark, table_glob(tables_dir, "traffic_feed")), out, ck, trigger=ONCE))
    return read_traffic_windows(spark, out)


def traffic_monitor_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest window per interface as the traffic stream keeps it."""
    out, ck = _replay(spark, "traffic_monitor_snapshot")
    await_all(start_traffic_monitor(feed_stream(spark, table_glob(tables_dir, "traffic_feed")), out, ck, trigger=ONCE))
    return PartTable(spark, f"{out}/snapshot").read()


def stream_traffic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _replay(spark, "stream_traffic_series")
    await_all([start_stream_traffic_series(feed_stream(spark, table_glob(tables_dir, "traffic_feed")), out, ck, ONCE)])
    return PartTable(spark, f"{out}/traffic_series").read()


def capture_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the stored capture-file listing as a stream of arriving files."""
    out, ck = _replay(spark, "capture_stream_ingest")
    listing = spark.readStream.schema(
        "path string, modification_time timestamp, length bigint, content binary"
    ).parquet(table_glob(tables_dir, "capture_files"))
    await_all([start_capture_ingest(listing, out, ck, ONCE)])
    return CAP.frame_results(spark.read.parquet(f"{out}/frames").drop("batch_id"))


def compact_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the monitors over both feeds, compacts the five tables they keep, and counts what these then store."""
    out, ck = _replay(spark, "compact_result_tables")
    queue, traffic = (feed_stream(spark, table_glob(tables_dir, f"{feed}_feed")) for feed in ("queue", "traffic"))
    summary = start_queue_summary(queue, out, ck, ONCE)
    await_all([summary, *start_traffic_monitor(traffic, out, ck, trigger=ONCE), start_catalog_refresh(queue.unionByName(traffic), out, ck, ONCE)])
    return compact_tables(spark, out)


def compact_tables(spark: SparkSession, out: str) -> DataFrame:
    """Compacts the monitors' tables under ``out``: (table_name, n_rows). Streams and readers may go on meanwhile."""
    rows = [(name, PartTable(spark, f"{out}/{folder}").compact()) for name, folder in RESULT_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, n_rows long")
