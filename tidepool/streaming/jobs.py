"""End-to-end streaming jobs over the feed tables.

Every job takes ``(spark, tables_dir)`` plus optional ``root`` (its working
folder; a new one under ``spark.checkpoint.dir`` by default), ``once``
(bounded run: process everything present, then stop) and
``max_files_per_trigger`` (an upper bound on each micro-batch, which also bounds
what one key's stateful step sees at a time). Each job reads its feed
as a file stream, checkpoints progress and state, writes through sinks that
commit with the checkpoint, and returns its output read back from the sink.
Running it again with the same ``root`` resumes where it stopped.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.text import space_tokens
from tidepool.functions.time import floor_ms, floor_ts, parse_day_first
from tidepool.operators.joins import listed_before
from tidepool.operators.ordered import Scan, continued, merged_totals, running, running_totals
from tidepool.operators.windows import merged_spans, not_late, sliding_starts_ms
from tidepool.plans import fraud, market
from tidepool.plans.fraud import ALARMED, LOST, TXNS
from tidepool.plans.posts import counted_posts, tokens
from tidepool.plans.sales import SALES, kept_sales
from tidepool.plans.staff import EXCLUSIONS, STAFF
from tidepool.sources.posts import parse_posts
from tidepool.sources.stamps import stamp_ingestion
from tidepool.sources.tables import read_table
from tidepool.sources.topic_log import topic_stream
from tidepool.streaming.io import (BatchLog, earlier_batches, file_stream, job_dirs, next_batch_id, previous_batch,
                                   read_batches, run, start_batches, start_file_sink, table_stream, use_rocksdb_state,
                                   write_batch)
from tidepool.streaming.processors import CountBatches

NUMBERS, POSTS = "number_feed", "post_feed"


def sales_running_stats(spark: SparkSession, tables_dir: str, root: str | None = None,
                        once: bool = True,
                        max_files_per_trigger: int | None = None, emit: str = "each") -> DataFrame:
    """Per month and after every sale: running sum, min, max and the sales holding the extremes.

    ``emit="latest"`` writes only each month's figures after its last sale of a
    micro-batch, which bounds the output by months rather than sales.

    Writes five folders (``sum``, ``min``, ``min_row``, ``max``, ``max_row``)
    plus ``stats`` with every figure, one commit per micro-batch.
    """
    d = job_dirs(spark, "sales_running_stats", root)
    feed = kept_sales(table_stream(spark, tables_dir, SALES, max_files_per_trigger)).select(
        "seq", "month", F.col("profit").cast("bigint").alias("value"))
    value, seq = F.col("value"), F.col("seq")
    scans = [Scan("running_sum", "sum", value), Scan("low", "min", F.struct("value", "seq")),
             Scan("high", "max", F.struct("value", (-seq).alias("before"), "seq"))]
    parts = {"sum": ["seq", "month", "running_sum"], "min": ["seq", "month", "running_min"],
             "min_row": ["seq", "month", "min_seq"], "max": ["seq", "month", "running_max"],
             "max_row": ["seq", "month", "max_seq"]}

    def deliver(figures: DataFrame, batch_id: int) -> None:
        batch = figures.select(
            "seq", "month", "running_sum", F.col("low.value").cast("int").alias("running_min"),
            F.col("high.value").cast("int").alias("running_max"), F.col("low.seq").alias("min_seq"),
            F.col("high.seq").alias("max_seq")).persist()
        outputs = {"stats": batch, **{name: batch.select(*cols) for name, cols in parts.items()}}
        # Six independent writes of one cached batch, submitted as concurrent jobs.
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            done = [pool.submit(write_batch, df, os.path.join(d["out"], name), batch_id)
                    for name, df in outputs.items()]
            for future in done:
                future.result()
        batch.unpersist()

    run(_running_figures(feed, ["seq"], scans, ["month"], d, once, emit, deliver))
    return read_batches(spark, os.path.join(d["out"], "stats"))


def _rows_so_far() -> Scan:
    return Scan("n", "count", F.lit(1))


def _running_figures(feed: DataFrame, order: list[str], scans: list[Scan], keys: list[str], dirs: dict[str, str],
                     once: bool, emit: str, deliver=None, name: str = "running") -> StreamingQuery:
    """Start a stream of running figures per key that go on from batch to batch.

    Each micro-batch runs through the parallel ordered scan, so a key with a large
    share of the feed is spread over many tasks, and goes on from the totals
    that earlier batches left under ``totals``. ``deliver(figures, batch_id)`` takes the
    rows with their figures, or with ``emit="latest"`` each key's last row; by default
    they are written to ``out/<name>``.
    """
    if emit not in ("each", "latest"):
        raise ValueError("emit must be 'each' or 'latest'")
    folder = os.path.join(dirs["root"], "totals", name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        figures = _go_on(batch, order, scans, keys, folder, batch_id)
        if emit == "latest":
            rest = [c for c in figures.columns if c not in order and c not in keys]
            last = F.max_by(F.struct(*order, *rest), F.struct(*order)).alias("last")
            figures = figures.groupBy(*keys).agg(last).select(*[c if c in keys else f"last.{c}" for c in figures.columns])
        if deliver is None:
            write_batch(figures, os.path.join(dirs["out"], name), batch_id)
        else:
            deliver(figures, batch_id)
        batch.unpersist()

    return start_batches(feed, handle, os.path.join(dirs["checkpoint"], name), once)


def _go_on(batch: DataFrame, order: list[str], scans: list[Scan], keys: list[str], folder: str, batch_id: int) -> DataFrame:
    """Running figures of ``batch`` after those of earlier batches, whose totals are in ``folder``."""
    totals = running_totals(batch, order, scans, keys)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in totals.schema)
    log = BatchLog(batch.sparkSession, folder, schema, lambda rows: merged_totals(rows, scans, keys))
    log.add(totals, batch_id)
    return continued(batch, order, scans, keys, log.before(batch_id))


def headcount_monitor(spark: SparkSession, tables_dir: str, root: str | None = None,
                      once: bool = True,
                      max_files_per_trigger: int | None = None, emit: str = "each") -> DataFrame:
    """Running headcount per department from the roster stream, skipping listed employees.

    The exclusion list is a lookup table (a stream-static anti join). Running
    counts ``(seq, dept, n)`` are appended to ``out/running`` (every row, or
    with ``emit="latest"`` each department's last count per micro-batch); the
    result is the latest count per department.
    """
    d = job_dirs(spark, "headcount_monitor", root)
    excluded = read_table(spark, tables_dir, EXCLUSIONS).select("emp_id")
    kept = table_stream(spark, tables_dir, STAFF, max_files_per_trigger).join(excluded, "emp_id", "left_anti")
    run(_running_figures(kept.select("seq", "dept"), ["seq"], [_rows_so_far()], ["dept"], d, once, emit))
    return read_batches(spark, os.path.join(d["out"], "running")).groupBy("dept").agg(F.max("n").alias("headcount"))


def post_trend_monitor(spark: SparkSession, tables_dir: str, root: str | None = None,
                       once: bool = True,
                       max_files_per_trigger: int | None = None, emit: str = "each") -> DataFrame:
    """Running counts of English climate posts per app label and hour, from the raw JSON stream.

    Rows that are not one JSON object are set aside in ``out/rejects``;
    running counts ``(seq, source, hour, n)`` go to ``out/running``. The
    result is the latest count per label and hour.
    """
    d = job_dirs(spark, "post_trend_monitor", root)
    raw = table_stream(spark, tables_dir, POSTS, max_files_per_trigger)
    posts, rejects = parse_posts(raw)
    set_aside = start_file_sink(rejects, os.path.join(d["out"], "rejects"),
                                os.path.join(d["checkpoint"], "rejects"), once=once)
    run(_running_figures(counted_posts(posts), ["seq"], [_rows_so_far()], ["source", "hour"], d, once, emit))
    run(set_aside)
    return read_batches(spark, os.path.join(d["out"], "running")).groupBy("source", "hour").agg(F.max("n").alias("posts"))


def count_batch_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                       once: bool = True, size: int = 10,
                       max_files_per_trigger: int | None = None) -> tuple[DataFrame, dict[str, str]]:
    """The ten-reading group sums as a checkpointed stream; returns (output, folders)."""
    use_rocksdb_state(spark)
    d = job_dirs(spark, "count_batches", root)
    feed = table_stream(spark, tables_dir, NUMBERS, max_files_per_trigger).where(F.col("value").isNotNull()).select(
        "seq", "key", "value")
    groups = feed.groupBy("key").transformWithStateInPandas(
        CountBatches(size), "key long, batch long, sum long, last_seq long", "Append", "None")
    run(start_file_sink(groups, d["out"], d["checkpoint"], once=once))
    return spark.read.parquet(d["out"]), d


def resumable_batch_sum(spark: SparkSession, tables_dir: str, root: str | None = None,
                        once: bool = True) -> DataFrame:
    """Full groups of ten readings per key, from a stream that resumes after any stop."""
    return count_batch_stream(spark, tables_dir, root, once)[0]


def read_tails(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each key's open group (rows since its last full group) read from the job's checkpoint."""
    state = (spark.read.format("statestore").option("stateVarName", "tail").load(checkpoint))
    return state.select(F.col("key.key").alias("key"), F.col("value.tail_sum").alias("tail_sum"),
                        F.col("value.tail_rows").alias("tail_rows"))


def tail_of(spark: SparkSession, checkpoint: str, key: int) -> DataFrame:
    """The open group of one key, looked up in the checkpointed state."""
    return read_tails(spark, checkpoint).where(F.col("key") == key)


def state_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per key, the running sum since its last reset, read from the stream's state store."""
    _, d = count_batch_stream(spark, tables_dir, root)
    return read_tails(spark, d["checkpoint"])


def stream_file_sink(spark: SparkSession, tables_dir: str, root: str | None = None,
                     once: bool = True, max_records_per_file: int = 100_000,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings appended as ``seq,key,epoch_ms,value`` text lines to rolling part files.

    A new part file starts every micro-batch and whenever one reaches
    ``max_records_per_file`` lines; only files committed in the sink's log
    are read back.
    """
    d = job_dirs(spark, "stream_file_sink", root)
    feed = table_stream(spark, tables_dir, NUMBERS, max_files_per_trigger)
    lines = feed.select(F.concat_ws(",", F.col("seq").cast("string"), F.col("key").cast("string"),
                                    F.col("epoch_ms").cast("string"),
                                    F.coalesce(F.col("value").cast("string"), F.lit(""))).alias("value"))
    run(start_file_sink(lines, d["out"], d["checkpoint"], fmt="text", once=once,
                        options={"maxRecordsPerFile": str(max_records_per_file)}))
    return spark.read.text(d["out"]).select(F.col("value").alias("line"))


def buffered_sink(spark: SparkSession, tables_dir: str, root: str | None = None,
                  once: bool = True, threshold: int = 1000,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver readings in files of at most ``threshold`` rows; each batch's remainder is flushed.

    Every micro-batch is written to its own folder, replaced if the batch is
    replayed, so a restart loses and repeats nothing.
    """
    d = job_dirs(spark, "buffered_sink", root)
    feed = table_stream(spark, tables_dir, NUMBERS, max_files_per_trigger)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("seq", "key", "epoch_ms", "value"), d["out"], batch_id,
                    options={"maxRecordsPerFile": str(threshold)})

    run(start_batches(feed, deliver, d["checkpoint"], once))
    return read_batches(spark, d["out"])


def topic_ingest(spark: SparkSession, topic_dir: str, root: str | None = None, once: bool = True,
                 until: dict[int, int] | None = None) -> DataFrame:
    """Keep every message of a topic (see :mod:`tidepool.sources.topic_log`) once, unchanged.

    A later run with the same ``root`` goes on after the last committed offsets. ``until`` stops
    a run at an offset per partition.
    """
    d = job_dirs(spark, "topic_ingest", root)
    run(start_file_sink(topic_stream(spark, topic_dir, until), d["out"], d["checkpoint"], once=once))
    return spark.read.parquet(d["out"])


def topic_token_counts(spark: SparkSession, topic_dir: str, root: str | None = None, once: bool = True,
                       until: dict[int, int] | None = None) -> DataFrame:
    """Running count of every token of a topic's messages, per partition and over all of them.

    Messages are split at single spaces. Returns one row per token: ``partition``, ``msg_offset``,
    ``pos``, ``token``, ``n_in_partition`` and ``n``. Counts follow the offsets within a partition; between partitions
    they follow the order of arrival in micro-batches. Runs stop and resume as in :func:`topic_ingest`.
    """
    d = job_dirs(spark, "topic_token_counts", root)
    feed = topic_stream(spark, topic_dir, until).select(
        "partition", "msg_offset", F.posexplode(space_tokens(F.col("value"))).alias("pos", "token"))
    order = ["msg_offset", "partition", "pos"]

    def count(batch: DataFrame, batch_id: int) -> None:
        counted = batch.persist()
        for name, keys in (("n_in_partition", ["partition", "token"]), ("n", ["token"])):
            figures = _go_on(counted, order, [Scan(name, "count", F.lit(1))], keys, os.path.join(d["root"], "totals", name), batch_id)
            counted = figures.persist()
        write_batch(counted, d["out"], batch_id)
        counted.unpersist()
        batch.unpersist()

    run(start_batches(feed, count, d["checkpoint"], once))
    return read_batches(spark, d["out"])


#: What the fraud monitor remembers of a transaction for its 10-second windows.
SEEN = "seq long, customer_id string, txn_id string, city string, arrival_ts timestamp"


def card_fraud_monitor(spark: SparkSession, tables_dir: str, root: str | None = None,
                       once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """The four fraud rules over the transaction stream, appended to ``out/alerts`` per micro-batch.

    Watch-list and lost-card hits need only the batch. For velocity and city
    changes the batch is joined by the earlier transactions of the customers
    and 10-second arrival windows that it touches, and the batch rules run over both,
    so results don't depend on how the feed is cut or where a run stopped.
    Every alert is appended once. A velocity alert has no count there, since later transactions of
    its window still raise it: counts are kept in ``counts`` and joined to the returned rows.
    """
    d = job_dirs(spark, "card_fraud_monitor", root)
    out, of_window = os.path.join(d["out"], "alerts"), ["customer_id", "window_start"]
    seen = BatchLog(spark, os.path.join(d["root"], "seen"), SEEN)
    counts = BatchLog(spark, os.path.join(d["root"], "counts"), "customer_id string, window_start timestamp, n long",
                      lambda rows: rows.groupBy(*of_window).agg(F.max("n").alias("n")))
    feed = table_stream(spark, tables_dir, TXNS, max_files_per_trigger)
    alarmed, lost = read_table(spark, tables_dir, ALARMED), read_table(spark, tables_dir, LOST)
    size = F.expr("INTERVAL 10 SECONDS")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = batch.select("seq", "customer_id", "txn_id", "city", "arrival_ts")
        window = floor_ts(F.col("arrival_ts"), 10).alias("w")
        touched = new.select(F.col("customer_id").alias("c"), window).distinct()
        first, last = new.agg(F.min(window), F.max(window)).first()
        earlier = seen.before(batch_id).where(
            (F.col("arrival_ts") >= F.lit(first)) & (F.col("arrival_ts") < F.lit(last) + size))
        same = F.col("customer_id").eqNullSafe(F.col("c")) & (floor_ts(F.col("arrival_ts"), 10) == F.col("w"))
        earlier = earlier.join(touched, same, "left_semi").persist()
        context, nothing = earlier.unionByName(new), F.lit(None)
        busy = fraud.velocity(context).persist()
        known = fraud.velocity(earlier).select(*[F.col(c).alias(f"known_{c}") for c in of_window])
        fresh = busy.join(known, F.col("customer_id").eqNullSafe(F.col("known_customer_id")) &
                          (F.col("window_start") == F.col("known_window_start")), "left_anti")
        found = [(fraud.watchlist_hits(batch, alarmed), "alarmed_customer", "seq", "txn_id", nothing, nothing),
                 (fraud.lost_card_hits(batch, lost), "lost_card", "seq", "txn_id", nothing, nothing),
                 (fresh, "velocity", "first_seq", "first_txn_id", nothing, F.col("window_start")),
                 (fraud.city_changes(context).join(new.select("seq"), "seq", "left_semi"), "city_change", "seq",
                  "txn_id", F.col("changes"), nothing)]
        rows = [df.select(F.lit(rule).alias("rule"), F.col(seq).alias("seq"), "customer_id", F.col(txn).alias("txn_id"),
                          n.cast("bigint").alias("n"), w.cast("timestamp").alias("window_start"))
                for df, rule, seq, txn, n, w in found]
        write_batch(reduce(DataFrame.unionByName, rows), out, batch_id)
        counts.add(busy.select(*of_window, F.col("n").cast("bigint").alias("n")), batch_id)
        seen.add(new, batch_id)
        for df in (busy, earlier, batch):
            df.unpersist()

    run(start_batches(feed, deliver, d["checkpoint"], once))
    alerts = read_batches(spark, out)
    latest = counts.fold(counts.all()).select(*[F.col(c).alias(f"of_{c}") for c in of_window], F.col("n").alias("latest"))
    same = F.col("customer_id").eqNullSafe(F.col("of_customer_id")) & (F.col("window_start") == F.col("of_window_start"))
    return alerts.join(latest, same, "left").select("rule", "seq", "customer_id", "txn_id", F.coalesce("n", "latest").alias("n"))


def watch_folder(spark: SparkSession, folder: str, glob: str = "*.parquet", fmt: str = "parquet",
                 schema=None, root: str | None = None, once: bool = True,
                 interval: str = "10 seconds", max_files_per_trigger: int | None = None) -> DataFrame:
    """Take each file of ``folder`` whose name matches ``glob`` once; read once or keep polling.

    ``once`` processes what is there and stops; otherwise the folder is polled
    every ``interval`` until the returned query is stopped. Files seen before
    a restart are never taken again (they are listed in the checkpoint).
    """
    d = job_dirs(spark, "watched_directory", root)
    stream = file_stream(spark, folder, fmt, schema, glob, max_files_per_trigger)
    query = start_file_sink(stream, d["out"], d["checkpoint"], once=once, interval=interval)
    if not once:
        return query
    run(query)
    return spark.read.parquet(d["out"])


def _mark_batches(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str, once: bool,
                  also=None) -> StreamingQuery:
    """Start the stage that adds ``max_before_ms`` (highest ``ts_ms`` of earlier rows, by ``seq``).

    Each micro-batch is marked with the parallel ordered scan, seeded with the
    mark that the batch before it left. Marked rows
    and the log are written per batch id, to ``out/marked`` and
    ``out/high_water``, and replaced on replay. ``also``, if given, is called with
    each marked batch, its id, and the marks before and after it.
    """
    marked_dir, log_dir = os.path.join(out, "marked"), os.path.join(out, "high_water")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prior = previous_batch(spark, log_dir, "mark long", batch_id).agg(F.max("mark")).first()[0]
        marked = running(batch, "seq", [Scan("__mb", "max", F.col("ts_ms"))], inclusive=False,
                         ranges="count")
        seed = F.lit(prior).cast("long")
        marked = marked.select(*batch.columns, F.greatest(F.col("__mb"), seed).alias("max_before_ms"))
        write_batch(marked, marked_dir, batch_id)
        top = batch.agg(F.max("ts_ms")).first()[0]
        mark = max([m for m in (prior, top) if m is not None], default=None)
        if also is not None:
            done = spark.read.schema(marked.schema).parquet(os.path.join(marked_dir, f"batch_id={batch_id}"))
            also(done, batch_id, prior, mark)
        write_batch(spark.createDataFrame([(mark,)], "mark long"), log_dir, batch_id)
        batch.unpersist()

    return start_batches(feed, deliver, checkpoint, once)


def market_monitor(spark: SparkSession, tables_dir: str, root: str | None = None,
                   once: bool = True, threshold_pct: float = 5.0,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Price ticks stream to typed ticks, one-minute bars and five-minute large-move alerts.

    Every micro-batch is marked with the high-water mark of earlier valid ticks
    (arrival order, all symbols); ticks that do not parse go raw to
    ``out/rejects``, and late ones (window end at or before the mark) reach no
    report. Each batch appends to ``out/bars`` and ``out/alerts`` the windows that the
    mark has passed, which no later tick can change, and hands on the open ones and the last
    closed one of each symbol. Returns all alerts so far, those of still open
    windows included; these stay open for the next run.
    """
    d = job_dirs(spark, "market_monitor", root)
    out = d["out"]
    ticks = table_stream(spark, tables_dir, market.TICKS, max_files_per_trigger)
    stamp = parse_day_first(F.col("trade_date"), F.col("trade_time"))
    valid = stamp.isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    feed = ticks.withColumn("ts_ms", F.when(valid, F.unix_millis(stamp)))

    def report(batch: DataFrame, batch_id: int, prior: int | None, mark: int | None) -> None:
        write_batch(batch.where("ts_ms is null").select(*ticks.columns), os.path.join(out, "rejects"), batch_id)
        marked = batch.where("ts_ms is not null").withColumn("ts", F.timestamp_millis("ts_ms")).withColumnRenamed(
            "max_before_ms", "max_before")
        for name, (size_s, finish) in _reports(threshold_pct).items():
            going = os.path.join(d["root"], "going", name)
            parts = market.window_parts(market.in_window(marked, size_s))
            windows = market.merged(parts.unionByName(previous_batch(spark, going, market.PARTS, batch_id))).persist()
            end = F.unix_millis("window_start") + size_s * 1000
            passed = end <= mark if mark is not None else F.lit(False)
            write_batch(finish(windows).where(passed & (end > F.lit(prior or 0))), os.path.join(out, name), batch_id)
            # The next window of a symbol is compared with its last one.
            last = windows.where(passed).groupBy("symbol").agg(F.max_by(F.struct(*windows.columns), "window_start").alias("w")).select("w.*")
            write_batch(windows.where(~passed).unionByName(last), going, batch_id)
            windows.unpersist()

    run(_mark_batches(spark, feed, out, d["checkpoint"], once, report))
    return _market_report(spark, d["root"], "alerts", threshold_pct)


def _reports(threshold_pct: float) -> dict:
    """Window seconds of each market report, and what makes it from merged windows."""
    return {"bars": (60, market.bars_of), "alerts": (300, lambda parts: market.moves_of(parts, threshold_pct))}


def _market_report(spark: SparkSession, root: str, name: str, threshold_pct: float = 5.0) -> DataFrame:
    size_s, finish = _reports(threshold_pct)[name]
    out, going = os.path.join(root, "out"), os.path.join(root, "going", name)
    batches = next_batch_id(spark, going)
    mark = previous_batch(spark, os.path.join(out, "high_water"), "mark long", batches).agg(F.max("mark")).first()[0] or 0
    still_open = F.unix_millis("window_start") + size_s * 1000 > mark
    return read_batches(spark, os.path.join(out, name)).unionByName(
        finish(previous_batch(spark, going, market.PARTS, batches)).where(still_open))


def market_bars(spark: SparkSession, root: str) -> DataFrame:
    """The one-minute bars of :func:`market_monitor` under ``root``, open windows included."""
    return _market_report(spark, root, "bars")


def evolving_lookup(spark: SparkSession, tables_dir: str, root: str | None = None,
                    once: bool = True,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Roster rows kept unless an exclusion entry for the employee has a smaller ``seq``.

    Two streams: exclusion entries are appended to the lookup under ``entries``,
    and every roster batch is joined with the lookup as it then stands; kept
    rows ``(seq, emp_id, dept)`` are appended to ``out``. A bounded run takes the
    entries first. Entries that land after the roster rows they exclude are
    applied to the returned rows.
    """
    d = job_dirs(spark, "evolving_lookup", root)
    listed = os.path.join(d["root"], "entries")
    entries = table_stream(spark, tables_dir, EXCLUSIONS, max_files_per_trigger).select("emp_id", F.col("seq").alias("since"))
    roster = table_stream(spark, tables_dir, STAFF, max_files_per_trigger).select("seq", "emp_id", "dept")

    def unlisted(rows: DataFrame) -> DataFrame:
        known = earlier_batches(spark, listed, "emp_id string, since long", 1 << 62)
        return listed_before(rows, known, "emp_id", "seq", "since", strict=True, keep=False)

    updates = start_batches(entries, lambda batch, k: write_batch(batch, listed, k),
                            os.path.join(d["checkpoint"], "entries"), once)
    if once:
        run(updates)
    run(start_batches(roster, lambda batch, k: write_batch(unlisted(batch), d["out"], k),
                      os.path.join(d["checkpoint"], "roster"), once))
    return unlisted(read_batches(spark, d["out"]))


#: A roster row as the lookup jobs keep it.
ROSTER_ROW = "seq long, emp_id string, dept string"


def evolving_lookup_stream(spark: SparkSession, tables_dir: str, root: str | None = None, once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Roster rows that no exclusion entry of a smaller ``seq`` names, from two feeds read side by side.

    A roster row is judged once the exclusion feed has reached its ``seq``; until then it lies
    under ``waiting``, where it is written once and read once. So a row in ``out`` is
    never taken back, however the feeds are cut into deliveries, as long as each is in
    ``seq`` order. The entries are kept as the first ``seq`` of each employee.

    Returns all kept rows so far. Rows that still wait are judged by the entries that there are,
    and stay open for the next run.
    """
    d = job_dirs(spark, "evolving_lookup_stream", root)
    waiting, reached = os.path.join(d["root"], "waiting"), os.path.join(d["root"], "reached")
    listed = BatchLog(spark, os.path.join(d["root"], "entries"), "emp_id string, since long",
                      lambda rows: rows.groupBy("emp_id").agg(F.min("since").alias("since")))
    roster = table_stream(spark, tables_dir, STAFF, max_files_per_trigger).select("seq", "emp_id", "dept", F.lit(False).alias("entry"))
    entries = table_stream(spark, tables_dir, EXCLUSIONS, max_files_per_trigger).select("seq", "emp_id", "dept", F.lit(True).alias("entry"))

    def unlisted(rows: DataFrame, batches: int) -> DataFrame:
        return listed_before(rows, listed.before(batches), "emp_id", "seq", "since", strict=True, keep=False)

    def mark_before(batch_id: int) -> int:
        mark = previous_batch(spark, reached, "mark long", batch_id).agg(F.max("mark")).first()[0]
        return -1 << 63 if mark is None else mark

    def judge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        listed.add(batch.where("entry").groupBy("emp_id").agg(F.min("seq").alias("since")), batch_id)
        prior, top = mark_before(batch_id), batch.where("entry").agg(F.max("seq")).first()[0]
        mark = prior if top is None else max(prior, top)
        rows = batch.where("not entry").drop("entry")
        write_batch(rows.where(F.col("seq") > mark), waiting, batch_id)
        ready = rows.where(F.col("seq") <= mark)
        if mark > prior:
            ready = ready.unionByName(earlier_batches(spark, waiting, ROSTER_ROW, batch_id).where(
                (F.col("seq") > prior) & (F.col("seq") <= mark)))
        write_batch(unlisted(ready, batch_id + 1), d["out"], batch_id)
        write_batch(spark.createDataFrame([(mark,)], "mark long"), reached, batch_id)
        batch.unpersist()

    run(start_batches(roster.unionByName(entries), judge, d["checkpoint"], once))
    batches = next_batch_id(spark, reached)
    rest = earlier_batches(spark, waiting, ROSTER_ROW, batches).where(F.col("seq") > mark_before(batches))
    return earlier_batches(spark, d["out"], ROSTER_ROW, batches).unionByName(unlisted(rest, batches))


def running_token_count(spark: SparkSession, tables_dir: str, root: str | None = None,
                        once: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count per token of the post texts, consumed as a message stream.

    Messages are parsed, split at single spaces and counted per token in
    (offset, position) order; counts survive stops through the checkpoint.
    """
    d = job_dirs(spark, "running_token_count", root)
    posts, _ = parse_posts(table_stream(spark, tables_dir, POSTS, max_files_per_trigger))
    run(_running_figures(tokens(posts), ["seq", "pos"], [_rows_so_far()], ["token"], d, once, "each"))
    return read_batches(spark, os.path.join(d["out"], "running"))


def ingestion_time(spark: SparkSession, tables_dir: str, root: str | None = None, once: bool = True,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stamp each reading once with the time it entered the job, as ``ingest_ts``.

    A stamp is committed with its row, so a later run with the same ``root`` stamps
    only readings that have landed since.
    """
    d = job_dirs(spark, "ingestion_time", root)
    feed = table_stream(spark, tables_dir, NUMBERS, max_files_per_trigger)
    run(start_file_sink(stamp_ingestion(feed), d["out"], d["checkpoint"], once=once))
    return spark.read.parquet(d["out"])


#: One firing of a window: its result as it then stood.
FIRING = "window_ms long, firing long, total long, n_rows long"


def allowed_lateness(spark: SparkSession, tables_dir: str, root: str | None = None,
                     once: bool = True, size_ms: int = 5000,
                     allowance_ms: int = 10_000,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-second event-time sums where rows up to ``allowance_ms`` late still update their window.

    Runs :func:`allowed_lateness_updates` and returns the last result of each window.
    """
    fired = allowed_lateness_updates(spark, tables_dir, root, once, size_ms, allowance_ms, max_files_per_trigger)
    return fired.groupBy("window_start", "window_end").agg(
        F.max_by(F.struct("total", "n_rows"), "firing").alias("last")).select("window_start", "window_end", "last.*")


def allowed_lateness_updates(spark: SparkSession, tables_dir: str, root: str | None = None,
                             once: bool = True, size_ms: int = 5000, allowance_ms: int = 10_000,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Every result that a five-second event-time window gives while late readings still reach it.

    A window fires once for all readings that are on time, as soon as an event time at or
    after its end has arrived. Each reading up to ``allowance_ms`` late then fires it again,
    in ``seq`` order. Firings are appended to ``out/updates``. Sums of late readings go through the
    parallel ordered scan, so a window that holds most of a micro-batch is not one task's work,
    and go on from the windows that the batch before handed on: those that readings can still reach.

    Returns ``window_start``, ``window_end``, ``firing`` (1, 2, ... per window), ``total`` and ``n_rows`` so far.
    Windows that are still open give their first firing too; they stay open for the next run.
    """
    d = job_dirs(spark, "allowed_lateness", root)
    updates, going = os.path.join(d["out"], "updates"), os.path.join(d["root"], "going")
    feed = table_stream(spark, tables_dir, NUMBERS, max_files_per_trigger).withColumn("ts_ms", F.col("epoch_ms"))
    end, before = F.col("window_ms") + size_ms, F.col("max_before_ms")
    scans = [Scan("firing", "count", F.lit(1)), Scan("total", "sum", F.col("value")), Scan("n_rows", "count", F.lit(1))]
    figures = [F.max("firing").alias("firing"), F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows")]

    def report(batch: DataFrame, batch_id: int, prior: int | None, mark: int) -> None:
        rows = batch.withColumn("window_ms", floor_ms(F.col("epoch_ms"), size_ms))
        on_time = not_late(end, before)
        # No reading is on time any more once a late one has come, so this is each window's first firing.
        first = rows.where(on_time).groupBy("window_ms").agg(
            F.lit(1).cast("long").alias("firing"), F.sum("value").alias("total"), F.count("*").alias("n_rows"))
        windows = first.unionByName(previous_batch(spark, going, FIRING, batch_id)).groupBy("window_ms").agg(*figures).persist()
        late = rows.where(~on_time & not_late(end + allowance_ms, before)).select("seq", "window_ms", "value").persist()
        again = continued(late, ["seq"], scans, ["window_ms"], windows).select("window_ms", "firing", "total", "n_rows")
        closing = (end <= mark) & (end > F.lit(prior)) if prior is not None else end <= mark
        write_batch(windows.where(closing).unionByName(again), updates, batch_id)
        sums = late.groupBy("window_ms").agg(F.count("*").alias("firing"), F.sum("value").alias("total"), F.count("*").alias("n_rows"))
        after = windows.unionByName(sums).groupBy("window_ms").agg(F.sum("firing").alias("firing"), *figures[1:])
        write_batch(after.where(end + allowance_ms > mark), going, batch_id)
        windows.unpersist()
        late.unpersist()

    run(_mark_batches(spark, feed, d["out"], d["checkpoint"], once, report))
    batches = next_batch_id(spark, going)
    mark = previous_batch(spark, os.path.join(d["out"], "high_water"), "mark long", batches).agg(F.max("mark")).first()[0] or 0
    fired = earlier_batches(spark, updates, FIRING, 1 << 62).unionByName(previous_batch(spark, going, FIRING, batches).where(end > mark))
    return fired.select(F.timestamp_millis("window_ms").alias("window_start"), F.timestamp_millis(end).alias("window_end"),
                        "firing", "total", "n_rows")


#: Length and step of the readings' windows, and the gap that ends a burst of them, in milliseconds.
TUMBLING_MS, SLIDING_MS, SLIDE_MS, BURST_GAP_MS = 5000, 4000, 2000, 1000
#: A window or burst of readings that is still open.
SPAN = "first long, last long, total long, n_rows long"


def reading_window_monitor(spark: SparkSession, tables_dir: str, root: str | None = None, once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-second windows, sliding four-second windows and bursts of event time, side by side.

    Readings too late for their five-second window go to ``out/late``. A window is appended to
    ``out/tumbling``, ``out/sliding`` or ``out/session`` once, when no later reading can be on
    time for it; until then it is handed from micro-batch to micro-batch, and bursts that a
    reading connects grow together. So a batch reads and writes only its own readings and the
    few windows still open, however long the stream has run.

    Returns ``report``, ``window_start``, ``window_end``, ``total`` and ``n_rows`` of all windows
    so far, those still open included; these stay open for the next run.
    """
    d = job_dirs(spark, "reading_window_monitor", root)
    feed = table_stream(spark, tables_dir, NUMBERS, max_files_per_trigger).withColumn("ts_ms", F.col("epoch_ms"))
    ms, before = F.col("epoch_ms"), F.col("max_before_ms")
    sums = {"total": F.sum, "n_rows": F.sum}

    def windows(spans: DataFrame) -> DataFrame:
        return spans.groupBy("first").agg(F.max("last").alias("last"), *[f(c).alias(c) for c, f in sums.items()])

    # Per report: the start of each window of a reading, its length, what merges parts of
    # windows, and how long after ``last`` no reading can join any more.
    reports = {"tumbling": (F.array(floor_ms(ms, TUMBLING_MS)), TUMBLING_MS, windows, TUMBLING_MS),
               "sliding": (sliding_starts_ms(ms, SLIDING_MS, SLIDE_MS), SLIDING_MS, windows, SLIDING_MS),
               "session": (F.array(ms), BURST_GAP_MS, lambda spans: merged_spans(spans, BURST_GAP_MS, sums), 2 * BURST_GAP_MS)}

    def report(batch: DataFrame, batch_id: int, prior: int | None, mark: int) -> None:
        late = batch.withColumn("start", floor_ms(ms, TUMBLING_MS)).where(~not_late(F.col("start") + TUMBLING_MS, before))
        write_batch(late.select("seq", "key", "epoch_ms", "value", F.timestamp_millis("start").alias("window_start")),
                    os.path.join(d["out"], "late"), batch_id)
        for name, (starts, size, merge, closes) in reports.items():
            still_open = os.path.join(d["root"], "open", name)
            new = batch.select(F.explode(starts).alias("first"), "value", before).where(not_late(F.col("first") + size, before))
            new = new.groupBy("first").agg(F.max("first").alias("last"), F.sum("value").alias("total"), F.count("*").alias("n_rows"))
            spans = merge(new.unionByName(previous_batch(spark, still_open, SPAN, batch_id))).persist()
            done = F.col("last") + closes <= mark
            write_batch(_window_rows(spans.where(done), size), os.path.join(d["out"], name), batch_id)
            write_batch(spans.where(~done), still_open, batch_id)
            spans.unpersist()

    run(_mark_batches(spark, feed, d["out"], d["checkpoint"], once, report))
    found = []
    for name, (_, size, _, _) in reports.items():
        still_open = os.path.join(d["root"], "open", name)
        rest = previous_batch(spark, still_open, SPAN, next_batch_id(spark, still_open))
        rows = _window_rows(rest, size)
        closed = earlier_batches(spark, os.path.join(d["out"], name), WINDOW_ROW, 1 << 62)
        found.append(closed.unionByName(rows).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, found)


WINDOW_ROW = "window_start timestamp, window_end timestamp, total long, n_rows long"


def _window_rows(spans: DataFrame, size_ms: int) -> DataFrame:
    return spans.select(F.timestamp_millis("first").alias("window_start"), F.timestamp_millis(F.col("last") + size_ms).alias("window_end"), "total", "n_rows")


#: Length and step of the sales' windows, and the gap that ends a burst of sales, in microseconds.
ARRIVAL_US, ARRIVAL_SLIDE_US, ARRIVAL_GAP_US = 2_000_000, 1_000_000, 1_000_000
#: A window of sales as it stood after micro-batch ``revision``; ``gone`` if another one absorbed it.
SALES_WINDOW = ("month string, first long, last long, head struct<seq: bigint, category: string, product: string>, "
                "profit_sum long, n_rows long, revision long, gone boolean")


def sales_window_monitor(spark: SparkSession, tables_dir: str, root: str | None = None, once: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Two-second, sliding two-second and burst windows of arrival time per month, side by side.

    No sale is ever late: one that belongs to an old window revises it, and one that lies between
    two bursts joins them. Each report has a folder under ``out`` to which a micro-batch appends the
    windows that it has changed, and of every window the newest revision counts. The month's
    totals at every fifth sale are appended to ``out/fifth_sales``.

    Returns ``report``, ``month``, ``window_start``, ``window_end``, ``category`` and ``product`` of the window's
    first sale, ``profit_sum`` and ``n_rows`` for all windows so far.
    """
    d = job_dirs(spark, "sales_window_monitor", root)
    feed = kept_sales(table_stream(spark, tables_dir, SALES, max_files_per_trigger)).select(
        "seq", "month", F.unix_micros("arrival_ts").alias("us"), F.col("profit").cast("bigint").alias("profit"),
        F.struct("seq", "category", "product").alias("head"))
    us, figures = F.col("us"), {"head": F.min, "profit_sum": F.sum, "n_rows": F.sum}

    def windows(spans: DataFrame) -> DataFrame:
        return spans.groupBy("month", "first").agg(F.max("last").alias("last"), *[f(c).alias(c) for c, f in figures.items()])

    # Per report: the start of each window of a sale, its length, and what merges parts of windows.
    reports = {"tumbling": (F.array(floor_ms(us, ARRIVAL_US)), ARRIVAL_US, windows),
               "sliding": (sliding_starts_ms(us, ARRIVAL_US, ARRIVAL_SLIDE_US), ARRIVAL_US, windows),
               "session": (F.array(us), ARRIVAL_GAP_US, lambda spans: merged_spans(spans, ARRIVAL_GAP_US, figures, ["month"]))}
    logs = {name: BatchLog(spark, os.path.join(d["out"], name), SALES_WINDOW, _newest) for name in reports}
    totals = [Scan("n", "count", F.lit(1)), Scan("profit_sum", "sum", F.col("profit")), Scan("first_sale", "min", F.col("head"))]

    def report(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, (starts, size, merge) in reports.items():
            new = batch.select("month", F.explode(starts).alias("first"), "head", "profit").groupBy("month", "first").agg(
                F.max("first").alias("last"), F.min("head").alias("head"), F.sum("profit").alias("profit_sum"), F.count("*").alias("n_rows"))
            _revise(logs[name], new, merge, size, batch_id)
        counted = _go_on(batch, ["seq"], totals, ["month"], os.path.join(d["root"], "totals"), batch_id)
        write_batch(counted.where("n % 5 = 0").select("month", "n", "seq", "first_sale.category", "first_sale.product", "profit_sum"),
                    os.path.join(d["out"], "fifth_sales"), batch_id)
        batch.unpersist()

    run(start_batches(feed, report, d["checkpoint"], once))
    found = [_newest(logs[name].all()).where("not gone").select(
        F.lit(name).alias("report"), "month", F.timestamp_micros("first").alias("window_start"),
        F.timestamp_micros(F.col("last") + size).alias("window_end"), "head.category", "head.product", "profit_sum", "n_rows")
        for name, (_, size, _) in reports.items()]
    return reduce(DataFrame.unionByName, found)


def _newest(windows: DataFrame) -> DataFrame:
    """The newest revision of every window."""
    last = F.max_by(F.struct(*windows.columns), "revision").alias("w")
    return windows.groupBy("month", "first").agg(last).select("w.*")


def _revise(log: BatchLog, new: DataFrame, merge, reach: int, batch_id: int) -> None:
    """Merge ``new`` windows with those in ``log`` that they can touch, and log what has changed."""
    new = new.persist()
    low, high = new.agg(F.min("first"), F.max("last")).first()
    near = (F.col("last") >= F.lit(low) - reach) & (F.col("first") <= F.lit(high) + reach)
    known = _newest(log.before(batch_id).where(near)).where("not gone").drop("revision", "gone").persist()
    merged = merge(known.unionByName(new)).persist()
    same = ["month", "first", "n_rows"]
    changed = merged.join(known.select(*same), same, "left_anti").withColumn("gone", F.lit(False))
    absorbed = known.join(merged.select("month", "first"), ["month", "first"], "left_anti").withColumn("gone", F.lit(True))
    log.add(changed.unionByName(absorbed).withColumn("revision", F.lit(batch_id).cast("long")), batch_id)
    for df in (merged, known, new):
        df.unpersist()
