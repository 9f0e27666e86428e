"""Batch jobs over a folder of stored telemetry tables.

Each job takes a Spark session and the folder holding the tables
(``queue_feed``, ``traffic_feed``, ``capture_files``, ``route_requests``
as Parquet) and returns its result as a DataFrame. Jobs that produce files
(text logs, archives, exports) write them under the session's checkpoint
folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import catalog as C
from .operators import changes as CH
from .operators import export as X
from .operators import health as H
from .operators import queues as Q
from .operators import records as R
from .operators import reports as RP
from .operators import series as S
from .operators import traffic as T
from .operators.archive import archive_samples
from .session import checkpoint_root, run_folder
from .sources import feeds


def _qf(spark: SparkSession, d: str) -> DataFrame:
    return feeds.queue_feed(spark, d)


def _tf(spark: SparkSession, d: str) -> DataFrame:
    return feeds.traffic_feed(spark, d)


# ---- records -------------------------------------------------------------


def record_kinds(spark: SparkSession, d: str) -> DataFrame:
    return R.record_kinds(_qf(spark, d), _tf(spark, d))


def interface_rows(spark: SparkSession, d: str) -> DataFrame:
    return R.interface_rows(_qf(spark, d), _tf(spark, d))


def queue_samples(spark: SparkSession, d: str) -> DataFrame:
    return R.queue_samples(_qf(spark, d)).drop("timestamp")


def traffic_samples(spark: SparkSession, d: str) -> DataFrame:
    return R.traffic_samples(_tf(spark, d)).drop("timestamp")


def error_samples(spark: SparkSession, d: str) -> DataFrame:
    return R.error_samples(_tf(spark, d)).drop("timestamp")


def traffic_long(spark: SparkSession, d: str) -> DataFrame:
    return R.traffic_long(R.traffic_samples(_tf(spark, d)))


def announcement_log(spark: SparkSession, d: str) -> DataFrame:
    return R.announcement_log(_qf(spark, d), _tf(spark, d))


# ---- catalog -------------------------------------------------------------


def device_catalog(spark: SparkSession, d: str) -> DataFrame:
    return C.device_catalog(_qf(spark, d), _tf(spark, d))


def interface_catalog(spark: SparkSession, d: str) -> DataFrame:
    return C.interface_catalog(_qf(spark, d), _tf(spark, d))


def device_list(spark: SparkSession, d: str) -> DataFrame:
    return C.device_list(_qf(spark, d), _tf(spark, d))


def device_interfaces(spark: SparkSession, d: str, device: str | None = None) -> DataFrame:
    return C.device_interfaces(device_catalog(spark, d), device)


def device_detail(spark: SparkSession, d: str, device: str | None = None) -> DataFrame:
    return C.device_detail(device_catalog(spark, d), device)


def interface_detail(spark: SparkSession, d: str, interface: str | None = None) -> DataFrame:
    return C.interface_detail(interface_catalog(spark, d), interface)


def speed_history(spark: SparkSession, d: str) -> DataFrame:
    return C.speed_history(R.speed_versions(_qf(spark, d)))


def clean_request_names(spark: SparkSession, d: str) -> DataFrame:
    return C.clean_request_names(feeds.route_requests(spark, d))


def interface_lookup(spark: SparkSession, d: str) -> DataFrame:
    return C.interface_lookup(feeds.route_requests(spark, d), interface_catalog(spark, d))


def device_json(spark: SparkSession, d: str) -> DataFrame:
    return X.device_json(_qf(spark, d), _tf(spark, d))


def interface_json(spark: SparkSession, d: str) -> DataFrame:
    return X.interface_json(_qf(spark, d), _tf(spark, d))


# ---- queues --------------------------------------------------------------


def _q(spark: SparkSession, d: str, dedupe: bool = True) -> DataFrame:
    return R.queue_samples(_qf(spark, d), dedupe=dedupe)


def _v(spark: SparkSession, d: str) -> DataFrame:
    return R.speed_versions(_qf(spark, d))


def queue_current(spark: SparkSession, d: str) -> DataFrame:
    return Q.queue_current(_q(spark, d, dedupe=False))


def queue_max(spark: SparkSession, d: str) -> DataFrame:
    return Q.queue_max(_q(spark, d, dedupe=False))


def queue_min(spark: SparkSession, d: str) -> DataFrame:
    return Q.queue_min(_q(spark, d, dedupe=False))


def queue_avg(spark: SparkSession, d: str) -> DataFrame:
    return Q.queue_avg(_q(spark, d))


def queue_summary(spark: SparkSession, d: str) -> DataFrame:
    return Q.queue_summary(_q(spark, d))


def queue_stats_json(spark: SparkSession, d: str) -> DataFrame:
    return Q.queue_stats_json(queue_summary(spark, d))


def latency_summary(spark: SparkSession, d: str) -> DataFrame:
    return Q.latency_summary(_q(spark, d), _v(spark, d))


def sample_latency(spark: SparkSession, d: str) -> DataFrame:
    return Q.sample_latency(_q(spark, d), _v(spark, d))


def top_interfaces(spark: SparkSession, d: str, k: int = 3) -> DataFrame:
    return Q.top_interfaces(_q(spark, d, dedupe=False), _v(spark, d), k)


def top_interfaces_by_latency(spark: SparkSession, d: str, k: int = 3) -> DataFrame:
    return Q.top_interfaces_by_latency(_q(spark, d, dedupe=False), _v(spark, d), k)


def top_interfaces_per_device(spark: SparkSession, d: str, k: int = 3) -> DataFrame:
    return Q.top_interfaces_per_device(_q(spark, d, dedupe=False), _v(spark, d), k)


def top_history(spark: SparkSession, d: str, k: int = 3, every: str = "1 second") -> DataFrame:
    return Q.top_history(_q(spark, d, dedupe=False), _v(spark, d), k, every)


def top_labels(spark: SparkSession, d: str) -> DataFrame:
    return Q.top_labels(top_history(spark, d))


def metric_lines(spark: SparkSession, d: str, label: str = "Maximum status :") -> DataFrame:
    """Writes one text line per interface with its maximum depth, and returns the lines."""
    lines = Q.metric_lines(queue_max(spark, d), "max_depth", label)
    path = run_folder(spark, "metric_lines")
    lines.write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# ---- traffic -------------------------------------------------------------


def _t(spark: SparkSession, d: str, dedupe: bool = True) -> DataFrame:
    return R.traffic_samples(_tf(spark, d), dedupe=dedupe)


def traffic_window_sums(spark: SparkSession, d: str, every: str = "5 seconds") -> DataFrame:
    return T.traffic_window_sums(_t(spark, d), every)


def tx_drop_windows(spark: SparkSession, d: str, label: str = "Transmit drops :") -> DataFrame:
    """Transmit drops per 5-second window; also writes one text line per window and interface."""
    path = run_folder(spark, "tx_drop_windows")
    T.tx_drop_windows(_t(spark, d)).write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    T.window_lines(windows, "tx_drops", label).write.text(f"{path}/lines")
    return windows


def error_totals(spark: SparkSession, d: str) -> DataFrame:
    return T.error_totals(R.error_samples(_tf(spark, d)))


def traffic_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return T.traffic_snapshot(T.traffic_window_sums(_t(spark, d)))


# ---- series --------------------------------------------------------------


def depth_series(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N) -> DataFrame:
    return S.depth_series(_q(spark, d, dedupe=False), n)


def latency_series(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N) -> DataFrame:
    return S.latency_series(_q(spark, d, dedupe=False), _v(spark, d), n)


def running_avg_series(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N, every: str = "1 second") -> DataFrame:
    return S.running_avg_series(_q(spark, d), n, every)


def series_points(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N) -> DataFrame:
    return S.series_points(depth_series(spark, d, n), running_avg_series(spark, d, n))


def drop_series(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N) -> DataFrame:
    return S.drop_series(_t(spark, d, dedupe=False), n)


def pps_series(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N) -> DataFrame:
    return S.pps_series(_t(spark, d, dedupe=False), n)


def bps_series(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N) -> DataFrame:
    return S.bps_series(_t(spark, d, dedupe=False), n)


def packet_series(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N) -> DataFrame:
    return S.packet_series(_t(spark, d, dedupe=False), n)


def crc_series(spark: SparkSession, d: str, n: int | None = S.DEFAULT_N) -> DataFrame:
    return S.crc_series(_t(spark, d, dedupe=False), n)


def sliding_depth_sum(spark: SparkSession, d: str, length: str = "5 minutes", slide: str = "1 second") -> DataFrame:
    return S.sliding_depth_sum(_q(spark, d, dedupe=False), length, slide)


# ---- roll-ups and exports ------------------------------------------------


def interface_health(spark: SparkSession, d: str) -> DataFrame:
    return H.interface_health(_q(spark, d), R.error_samples(_tf(spark, d)), interface_catalog(spark, d))


def device_rollup(spark: SparkSession, d: str) -> DataFrame:
    return H.device_rollup(_q(spark, d), R.error_samples(_tf(spark, d)))


def dashboard_documents(spark: SparkSession, d: str) -> DataFrame:
    """Every read-route document for every device and interface (not written)."""
    qf, tf = _qf(spark, d), _tf(spark, d)
    q_all = R.queue_samples(qf, dedupe=False)
    q = R.queue_samples(qf)
    v = R.speed_versions(qf)
    devices = C.device_catalog(qf, tf)
    return X.dashboard_documents(
        devices=devices.select("device"),
        device_docs=X.device_json(qf, tf),
        interface_docs=X.interface_json(qf, tf),
        device_ports=C.device_interfaces(devices),
        queue_docs=Q.queue_stats_json(Q.queue_summary(q)),
        depth=S.depth_series(q_all),
        running_avg=S.running_avg_series(q),
        latency=S.latency_series(q_all, v),
        labels=Q.top_labels(Q.top_history(q_all, v)),
        snapshot=T.traffic_snapshot(T.traffic_window_sums(R.traffic_samples(tf))),
        totals=T.error_totals(R.error_samples(tf)),
        traffic_charts=S.traffic_series(R.traffic_samples(tf, dedupe=False)),
    )


def dashboard_export(spark: SparkSession, d: str) -> DataFrame:
    """Writes every route document as JSON lines partitioned by route, and returns them."""
    path = run_folder(spark, "dashboard_export")
    dashboard_documents(spark, d).write.partitionBy("route").json(path)
    return spark.read.json(path, schema="device string, interface string, json string, route string")


def sample_archive(spark: SparkSession, d: str) -> DataFrame:
    """Archives both feeds' sample entries by day and returns entry counts per day and feed.

    Each folder of tables has one lasting archive, in which a later run replaces the days it writes.
    """
    source = hashlib.sha256(d.rstrip("/").encode()).hexdigest()[:16]
    return archive_samples(_qf(spark, d), _tf(spark, d), f"{checkpoint_root(spark)}/sample_archive/{source}")


# ---- capture files -------------------------------------------------------


def capture_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Decodes every capture file once, writes the frame table and the records table, returns frames.

    The frame table (every frame, errors included) is written first; the
    records table in the feed schema and the returned per-frame result are
    both read from it, so the files are decoded once.
    """
    from .sources import capture as CAP

    path = run_folder(spark, "capture_ingest")
    listing = feeds.capture_files(spark, d)
    CAP.decode_frames(listing).write.parquet(f"{path}/frames")
    frames = spark.read.parquet(f"{path}/frames")
    CAP.records_table(frames).write.parquet(f"{path}/records")
    return CAP.frame_results(frames)


def capture_error_report(spark: SparkSession, d: str) -> DataFrame:
    from .sources import capture as CAP

    listing = feeds.capture_files(spark, d)
    return CAP.error_report(CAP.decode_frames(listing), listing)


def capture_queue_summary(spark: SparkSession, d: str) -> DataFrame:
    from .sources import capture as CAP

    listing = feeds.capture_files(spark, d).where(F.col("path").contains("/captures/queue/"))
    return CAP.queue_summary_from_frames(CAP.decode_frames(listing))


def request_responses(spark: SparkSession, d: str) -> DataFrame:
    """Every logged request answered with its route's document as of the request time."""
    from .operators import responses as RS

    return RS.request_responses(feeds.route_requests(spark, d), _qf(spark, d), _tf(spark, d))


# ---- changes over time ----------------------------------------------------


def congestion_episodes(spark: SparkSession, d: str) -> DataFrame:
    """When each interface's queue was congested, how long and how deep."""
    return CH.congestion_episodes(R.queue_samples(_qf(spark, d)), _qf(spark, d))


def inventory_changes(spark: SparkSession, d: str) -> DataFrame:
    """Every field that changed between announcements of a device or interface."""
    return CH.inventory_changes(_qf(spark, d), _tf(spark, d))


# ---- reports ----------------------------------------------------------------


def capacity_report(spark: SparkSession, d: str) -> DataFrame:
    """How full each link was in each hour, with drops and queueing."""
    return RP.capacity_report(_qf(spark, d), _tf(spark, d))


def link_availability(spark: SparkSession, d: str) -> DataFrame:
    """How long each link was up or down on each day, and how often it failed."""
    return RP.link_availability(_qf(spark, d), _tf(spark, d))


def inventory_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Interfaces on which device lists, announcements and samples disagree."""
    return RP.inventory_reconciliation(_qf(spark, d), _tf(spark, d))
