"""Streaming versions of the feed jobs.

Every query reads its feed as a stream of Parquet files and keeps its progress in a checkpoint, so
it can be stopped and restarted without repeating or losing rows. Each batch writes its outputs to a
new folder and commits it with a marker (``BatchStore``), so a batch run again after a failure is a
no-op. Repeated deliveries, however late, are known by bitmaps of the ids seen (``SeenIds``).

* ``start_change_feed_dedup``: each change once; read them with ``read_changes``.
* ``start_notify_stream``: score notifications (stream-static lookups); read them with ``read_outbox``.
* ``start_access_log_stream``: request decisions from the login and request feeds. A
  request whose login has not arrived yet is held back until it does, however late.
  ``read_access_decisions`` gives the answer for all rows read so far: what is still held
  back is decided while reading, as if its login did not exist.
* ``start_change_log_stream``: the whole feed applied batch by batch to the five tables,
  each batch seeing the tables the previous batch committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators.access import (REQUEST_COLUMNS, SESSION_LIFETIME, credential, decide_requests,
                                        hot_credentials, login_outcomes, session_claims)
from registrar.operators.changes import next_id_of, parse_changes, store_ingested
from registrar.operators.common import lookup_join, materialize
from registrar.operators.notify import notify_writes
from registrar.plans.change_log import apply_change_log
from registrar.sources.tables import FEED_SCHEMAS, RECORD_TABLES, struct_of
from registrar.sources.versions import RANGE_BITS, RangedTable
from registrar.streaming.seen import SeenIds, part_of
from registrar.streaming.store import BatchStore


def read_feed_stream(spark: SparkSession, folder: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed (changes, logins or requests) as a stream of the Parquet files that appear
    anywhere under ``folder``."""
    reader = (spark.readStream.schema(struct_of(FEED_SCHEMAS[feed]))
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _each_batch(spark: SparkSession, stream: DataFrame, state: str, work: Callable[[BatchStore, DataFrame, str], dict]):
    """Run ``work(store, batch, folder)`` on every batch and commit what it returns."""
    store = BatchStore(spark, f"{state}/batches")

    def run(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_id):
            return
        folder = store.new_folder(batch_id)
        batch.persist()
        try:
            store.commit(batch_id, {"folder": folder} | work(store, batch, folder))
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True).start())


def start_change_feed_dedup(spark: SparkSession, source: str, state: str, **kw):
    """Keep each distinct change (by seq) once, in batches committed under ``state``."""
    def work(store: BatchStore, batch: DataFrame, folder: str) -> dict:
        seqs = SeenIds(store, "seqs")
        new = seqs.first_time(batch, "seq")
        new.write.parquet(f"{folder}/changes")
        return {"outputs": ["changes"], "parts": {"seqs": seqs.add(new, "seq", folder)}}

    return _each_batch(spark, read_feed_stream(spark, source, "changes", **kw), state, work)


def read_changes(spark: SparkSession, state: str) -> DataFrame | None:
    """All changes read so far by ``start_change_feed_dedup`` (None before the first batch)."""
    return BatchStore(spark, f"{state}/batches").read_all("changes")


def start_notify_stream(spark: SparkSession, source: str, state: str,
                        users: DataFrame, students: DataFrame, scores: DataFrame, **kw):
    """Append the outbox rows of the score writes in the change stream, in batches committed under
    ``state``."""
    def work(store: BatchStore, batch: DataFrame, folder: str) -> dict:
        seqs = SeenIds(store, "seqs")
        new = seqs.first_time(batch, "seq")
        notify_writes(materialize(parse_changes(new)), users, students, scores).write.parquet(f"{folder}/outbox")
        return {"outputs": ["outbox"], "parts": {"seqs": seqs.add(new, "seq", folder)}}

    return _each_batch(spark, read_feed_stream(spark, source, "changes", **kw), state, work)


def read_outbox(spark: SparkSession, state: str) -> DataFrame | None:
    """All outbox rows that ``start_notify_stream`` committed (None before the first batch)."""
    return BatchStore(spark, f"{state}/batches").read_all("outbox")


# Access decisions

_EVENT_COLUMNS = [("kind", "string"), ("id", "bigint"), ("ts", "timestamp_ntz"),
                  ("username", "string"), ("password_ok", "boolean"),
                  ("auth_header", "string"), ("method", "string"), ("resource", "string"),
                  ("query", "string")]


def _as_events(df: DataFrame, kind: str, key: str) -> DataFrame:
    cols = []
    for name, typ in _EVENT_COLUMNS:
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name == "id":
            cols.append(F.col(key).alias("id"))
        elif name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(cols)


_HELD = "request_id bigint, ts timestamp_ntz, auth_header string, method string, resource string, query string"


def _decide_batch(store: BatchStore, folder: str, logins_b: DataFrame, requests_b: DataFrame, users: DataFrame) -> dict:
    """Decide the batch's requests, and those held back earlier whose login is in this batch.

    Only requests that cite a login not seen yet are held back. Whether a login was seen is kept in
    bitmaps, so a request that replays an old session is final at once, without reading old logins.
    Requests held back lie in parts by the login they cite, and a batch only reads the parts of its
    own logins."""
    spark, seen, requests = store.spark, SeenIds(store, "login_ids"), SeenIds(store, "request_ids")
    login_outcomes(seen.first_time(logins_b, "attempt_id"), users).write.parquet(f"{folder}/logins")
    arrived = spark.read.parquet(f"{folder}/logins")
    requests_b = requests.first_time(requests_b, "request_id")
    parts = {"login_ids": seen.add(arrived, "attempt_id", folder),
             "request_ids": requests.add(requests_b, "request_id", folder)}

    earlier = store.read_all("logins")
    first, last = requests_b.agg(F.min("ts"), F.max("ts")).first()
    logins = arrived
    if earlier is not None and first is not None:
        # Only a session open at some request's time can admit it, so older logins are not read.
        first, last = (F.lit(str(t)).cast("timestamp_ntz") for t in (first, last))
        logins = arrived.unionByName(earlier.where(
            (F.col("ts") >= first - F.expr(SESSION_LIFETIME)) & (F.col("ts") <= last)))
    hot = hot_credentials(requests_b)
    decided = materialize(decide_requests(requests_b, session_claims(logins), hot))
    cited = materialize(decided.where("credential IS NOT NULL").select("credential").distinct())
    known = seen.among(cited, "credential").union(
        cited.join(arrived, F.col("credential") == F.col("attempt_id"), "left_semi"))
    decided = lookup_join(decided, known, "credential", "seen_id", "left", hot).withColumn(
        "final", F.col("credential").isNull() | F.col("seen_id").isNotNull())

    waiting = store.read_parts("held", _HELD, parts["login_ids"]).withColumn("cites", credential("auth_header"))
    freed = waiting.join(arrived, F.col("cites") == F.col("attempt_id"), "left_semi").drop("cites")
    decisions = decided.where("final").select(REQUEST_COLUMNS).unionByName(
        decide_requests(freed, session_claims(arrived)).select(REQUEST_COLUMNS))
    decisions.write.parquet(f"{folder}/decisions")
    held = requests_b.join(decided.where("NOT final").select("request_id", "credential"), "request_id")
    parts["held"] = store.write_parts(held.select("*", part_of("credential")).drop("credential"), f"{folder}/held")
    return {"outputs": ["logins", "decisions"], "parts": parts}


def start_access_log_stream(spark: SparkSession, logins_source: str, requests_source: str,
                            users: DataFrame, state: str, **kw):
    """Decide requests as logins and requests arrive. Decisions are committed per batch
    under ``state``; read them with ``read_access_decisions``."""
    events = _as_events(read_feed_stream(spark, logins_source, "logins", **kw), "login", "attempt_id").unionByName(
        _as_events(read_feed_stream(spark, requests_source, "requests", **kw), "request", "request_id"))

    def work(store: BatchStore, batch: DataFrame, folder: str) -> dict:
        logins = batch.where("kind = 'login'").select(F.col("id").alias("attempt_id"), "ts", "username", "password_ok")
        requests = batch.where("kind = 'request'").select(
            F.col("id").alias("request_id"), "ts", "auth_header", "method", "resource", "query")
        return _decide_batch(store, folder, logins, requests, users)

    return _each_batch(spark, events, state, work)


def read_access_decisions(spark: SparkSession, state: str) -> DataFrame | None:
    """One decision for every request read so far (None before the first batch). A request whose
    login has not arrived is decided without it, here and not for good: once the login has
    arrived, the stream decides it anew."""
    store = BatchStore(spark, f"{state}/batches")
    decisions = store.read_all("decisions")
    if decisions is None:
        return None
    held = store.read_parts("held", _HELD).join(decisions.select("request_id"), "request_id", "left_anti")
    return decisions.unionByName(
        decide_requests(held, session_claims(store.read_all("logins"))).select(REQUEST_COLUMNS))


# Whole change feed

# Tables a batch can change, by the entities its changes name: a students change also
# reaches accounts (new accounts, renames) and scores (delete cascade).
_REACHES = {"students": ("students", "users", "scores"), "scores": ("scores",),
            "courses": ("courses",), "semesters": ("semesters",)}


def _current_tables(marker: dict | None, first: dict[str, DataFrame]) -> dict[str, RangedTable]:
    """The tables as of a commit marker, which names the folder of every range of ids written so far."""
    paths = marker["paths"] if marker else {}
    bits = marker["range_bits"] if marker else RANGE_BITS
    return {n: RangedTable(first[n], paths.get(n), bits) for n in RECORD_TABLES}


def start_change_log_stream(spark: SparkSession, source: str, tables: dict[str, DataFrame],
                            state: str, range_bits: int = RANGE_BITS, **kw):
    """Apply the change stream batch by batch to the five tables, starting from ``tables``.

    Outcomes and table versions are committed per batch under ``state``. A batch writes only the
    ranges of ``2 ** range_bits`` ids (see ``RangedTable``) in which it adds, updates or removes
    rows; all others keep their files. The first batch decides the size of the ranges."""
    def work(store: BatchStore, batch: DataFrame, folder: str) -> dict:
        seqs = SeenIds(store, "seqs")
        new = store_ingested(parse_changes(seqs.unseen(batch, "seq")))
        prev = store.last() or {"paths": {}, "range_bits": range_bits,
                                "next_ids": {n: next_id_of(tables[n]) for n in RECORD_TABLES}}
        versions, next_ids = _current_tables(prev, tables), dict(prev["next_ids"])
        current = [versions[n].read() for n in ("students", "users", "semesters", "courses", "scores")]
        res = apply_change_log(*current, batch, next_ids=next_ids, ingested=new)
        res.outcomes.write.parquet(f"{folder}/outcomes")
        entities = {r["entity"] for r in new.select("entity").distinct().collect()}
        for n in {t for e in entities for t in _REACHES.get(e, ())}:
            versions[n] = versions[n].replace(res.tables[n], res.changed_ids[n](), f"{folder}/{n}")
        added = (spark.read.parquet(f"{folder}/outcomes")
                 .where((F.col("op") == "insert") & (F.col("status") == 200))
                 .groupBy("entity").count().collect())
        for r in added:
            next_ids[r["entity"]] += r["count"]
            if r["entity"] == "students":
                next_ids["users"] += r["count"]
        return {"outputs": ["outcomes"], "range_bits": prev["range_bits"], "next_ids": next_ids,
                "paths": {n: v.paths for n, v in versions.items()}, "parts": {"seqs": seqs.add(new, "seq", folder)}}

    return _each_batch(spark, read_feed_stream(spark, source, "changes", **kw), state, work)


def read_change_log_state(spark: SparkSession, state: str, initial: dict[str, DataFrame]):
    """(outcomes so far, current tables) of a change-log stream."""
    store = BatchStore(spark, f"{state}/batches")
    tables = {n: v.read() for n, v in _current_tables(store.last(), initial).items()}
    return store.read_all("outcomes"), tables
