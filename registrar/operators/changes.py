"""The applied-write feed: parsing it, and applying its changes to a table set-at-a-time.

A change is one row of the feed: ``seq`` gives the order of application, ``entity`` names
the table, ``op`` is insert, update or delete, ``target_id`` names the row of an update or
delete, and ``body`` is a JSON object of column assignments.

Applying N changes one at a time is reproduced without a loop. Every id has a lifetime:
it is born before the feed (a row of the table) or at the insert that creates it, and it
dies at the first delete after its birth (or at an outside event such as a cascade). An
update or delete is checked against that lifetime, which gives its status, and each
column of a surviving row takes the value of the last successful update that names it.
All of this is joins and aggregates keyed by id; the only ordered scan is the
consecutive numbering of inserts, done in bounded buckets (``number_in_order``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.columns import read_as
from registrar.operators.common import (broadcast_if_small, hot_keys, lookup_join,
                                        materialize, number_in_order, once_per_key, stored)
from registrar.session import work_folder

# Writable columns of each entity and the type each body value must be readable as.
ENTITY_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "scores": [("student_id", "bigint"), ("semester_id", "bigint"),
               ("subject_name", "string"), ("score", "double")],
    "students": [("student_code", "string"), ("full_name", "string"), ("major", "string")],
    "courses": [("semester_id", "bigint"), ("teacher_id", "bigint"), ("name", "string")],
    "semesters": [("name", "string"), ("start_date", "date")],
}

OPS = ("insert", "update", "delete")

# Largest per-id change summary (or set of targeted ids) that is broadcast rather than
# joined with a shuffle of the table.
BROADCAST_ROWS = 500_000

# The next JSON number outside of quotes, and the text before it.
BARE_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\[\s\S])*+")*+)'
               r'(-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])')

INGESTED_COLUMNS = ["seq", "ts", "entity", "op", "target_id", "fields", "usable", "error"]
OUTCOME_COLUMNS = ["seq", "op", "target_id", "status", "new_id"]


def _parse_body(df: DataFrame, body: str, out: str) -> DataFrame:
    """Add ``out``: the JSON object text of ``body`` as a map of key to value text (strings
    unquoted, numbers as written, other values as JSON text, JSON null as NULL); NULL when the
    text is not exactly one JSON object. When a key repeats, the last value wins.

    The JSON reader would write numbers anew (``7.50`` as ``7.5``). So every number outside of
    quotes is first made a string, marked with the body's hash, and the marks are taken off again.

    It also stops after the first complete value. So the body is read as the first element of
    an array whose second one holds the body's hash: text that ends the array or adds elements
    cannot also give that hash.

    The parse runs once per row into a column; the repeated-key pass only touches maps
    that have a repeated key.
    """
    b = F.col(body)
    end = F.xxhash64(b).cast("string")
    mark = F.concat(F.lit("#"), end, F.lit("#"))
    marked = F.regexp_replace(b, F.lit(BARE_NUMBER), F.concat(F.lit('$1"'), mark, F.lit('$2"')))
    both = F.from_json(F.concat(F.lit("["), marked, F.lit(',{"end":"'), end, F.lit('"}]')),
                       "array<map<string,string>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    df = df.withColumn("_both", F.when(b.rlike(r"^\s*\{"), both))
    whole = (F.size("_both") == 2) & (F.try_element_at(F.get("_both", 1), F.lit("end")) == end)
    def as_written(_key, value):
        inner = F.regexp_replace(value, F.concat(F.lit('"'), mark, F.lit('([^"]*)"')), F.lit("$1"))
        return F.when(F.left(value, F.lit(1)).isin("{", "["), inner).otherwise(F.replace(value, mark, F.lit("")))

    df = df.withColumn("_raw", F.when(whole, F.transform_values(F.get("_both", 0), as_written))).drop("_both")
    raw = F.col("_raw")
    keys = F.map_keys(raw)
    entries = F.map_entries(raw)
    last_of_key = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
        lambda x: x["key"] == e["key"]))
    unique = F.size(keys) == F.size(F.array_distinct(keys))
    return (df.withColumn(out, F.when(raw.isNull() | unique, raw)
                          .otherwise(F.map_from_entries(last_of_key)))
              .drop("_raw"))


def field(fields: Column, name: str) -> Column:
    """The text a body assigns to ``name`` (NULL when absent or JSON null)."""
    return F.try_element_at(fields, F.lit(name))


def names(fields: Column, name: str) -> Column:
    """Whether a body names ``name`` at all (an explicit JSON null counts)."""
    return F.coalesce(F.map_contains_key(fields, F.lit(name)), F.lit(False))


def _column_types(entity_columns: dict[str, list[tuple[str, str]]]) -> Column:
    """Literal map: entity -> (column -> type name)."""
    return F.create_map(*[x for e, cols in entity_columns.items() for x in (
        F.lit(e), F.create_map(*[y for c, t in cols for y in (F.lit(c), F.lit(t))]))])


def _unreadable(value: Column, type_name: Column) -> Column:
    """A non-null value text that cannot be read as the named type."""
    return value.isNotNull() & (
        ((type_name == "bigint") & read_as(value, "bigint").isNull())
        | ((type_name == "double") & read_as(value, "double").isNull())
        | ((type_name == "date") & read_as(value, "date").isNull()))


def ingest_changes(changes: DataFrame,
                   entity_columns: dict[str, list[tuple[str, str]]] = ENTITY_COLUMNS) -> DataFrame:
    """One row per distinct seq with the body parsed into ``fields`` and whether it can be applied.

    ``usable`` is always true for deletes. An insert or update is unusable when its body
    is missing, not a JSON object or empty; names ``id`` or a column the entity does not
    have; or gives a non-null value that cannot be read as the column's type. A students
    insert must also give a non-null ``student_code``. ``error`` says why; ``fields`` is
    NULL for deletes and unusable changes.
    """
    return parse_changes(once_per_key(changes, "seq"), entity_columns)


def parse_changes(changes: DataFrame,
                  entity_columns: dict[str, list[tuple[str, str]]] = ENTITY_COLUMNS) -> DataFrame:
    """``ingest_changes`` for a feed that holds each change once."""
    df = _parse_body(changes, "body", "_m")
    mc = F.col("_m")
    types = F.try_element_at(_column_types(entity_columns), F.col("entity"))
    unknown = F.array_sort(F.filter(F.map_keys(mc),
                                    lambda k: ~F.coalesce(F.map_contains_key(types, k),
                                                          F.lit(False))))
    bad = F.filter(F.map_entries(mc),
                   lambda e: _unreadable(e["value"], F.try_element_at(types, e["key"])))
    op = F.col("op")
    missing_code = ((F.col("entity") == "students") & (op == "insert")
                    & field(mc, "student_code").isNull())
    error = (F.when(op == "delete", F.lit(None).cast("string"))
              .when(types.isNull(), F.lit("unknown entity"))
              .when(~op.isin(list(OPS)), F.lit("unknown op"))
              .when(mc.isNull(), F.lit("body is not a JSON object"))
              .when(F.size(mc) == 0, F.lit("body is empty"))
              .when(F.map_contains_key(mc, F.lit("id")), F.lit("id cannot be set"))
              .when(F.size(unknown) > 0,
                    F.concat(F.lit("unknown column: "), F.array_join(unknown, ", ")))
              .when(F.size(bad) > 0,
                    F.concat(F.element_at(bad, 1)["key"], F.lit(" is not a valid "),
                             F.try_element_at(types, F.element_at(bad, 1)["key"])))
              .when(missing_code, F.lit("student_code is required")))
    # Spark moves a filter on computed columns below their computation and repeats it there, with a
    # parse of the body wherever it is named. It moves no filter below a generated column.
    checked = F.struct(error.alias("error"), mc.alias("_fields"))
    return (df.select("seq", "ts", "entity", "op", "target_id", F.inline(F.array(checked)))
              .withColumn("usable", F.col("error").isNull())
              .withColumn("fields", F.when(F.col("usable") & (op != "delete"), F.col("_fields")))
              .select(*INGESTED_COLUMNS))


def next_id_of(table: DataFrame) -> int:
    """max(id) + 1 of a table, or 1 when it is empty (one small aggregate job)."""
    top = table.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def next_ids_of(tables: dict[str, DataFrame]) -> dict[str, int]:
    """``next_id_of`` for several tables in one job (a union of one-row aggregates)."""
    parts = [df.agg(F.max("id").alias("top")).select(F.lit(n).alias("name"), "top")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["name"]: 1 if r["top"] is None else int(r["top"]) + 1 for r in out.collect()}


def feed_stats(ingested: DataFrame) -> dict[str, tuple[int, int]]:
    """Per entity: (number of changes, scan depth of their seq range), in one job."""
    from registrar.operators.common import DEFAULT_BUCKET_WIDTH, _toward_zero
    out = {}
    for r in ingested.groupBy("entity").agg(F.count(F.lit(1)).alias("n"),
                                            F.min("seq").alias("lo"),
                                            F.max("seq").alias("hi")).collect():
        lo, hi, depth = r["lo"], r["hi"], 1
        while hi - lo + 1 > DEFAULT_BUCKET_WIDTH:
            lo, hi = (_toward_zero(lo, DEFAULT_BUCKET_WIDTH),
                      _toward_zero(hi, DEFAULT_BUCKET_WIDTH))
            depth += 1
        out[r["entity"]] = (r["n"], depth)
    return out


class EntityResult:
    """Result of applying one entity's changes: a status per change and the new table.

    The new table is planned on first use, so a job that only needs the statuses does
    not pay for it.
    """

    def __init__(self, outcomes: DataFrame, inserted: DataFrame, lifetimes: DataFrame,
                 deaths: DataFrame, applied_updates: DataFrame, find_changed, build_table):
        self.outcomes = outcomes                # seq, op, target_id, status, new_id
        self.inserted = inserted                # seq, target_id, fields, new_id of each usable insert
        self.lifetimes = lifetimes              # id, birth (NULL: before the feed)
        self.deaths = deaths                    # id, death: the seq of the change that removed it
        self.applied_updates = applied_updates  # seq, target_id, fields that took effect
        self._find_changed = find_changed
        self._build_table = build_table
        self._changed = self._table = None

    def _per_id(self) -> DataFrame:
        if self._changed is None:
            self._changed = self._find_changed()
        return self._changed

    @property
    def changed_ids(self) -> DataFrame:
        """The ids of all rows that were added, updated or removed."""
        return self._per_id().select("id").unionByName(self.inserted.select(F.col("new_id").alias("id")))

    @property
    def table(self) -> DataFrame:
        """The new table, columns in the old table's order."""
        if self._table is None:
            self._table = self._build_table(self._per_id())
        return self._table


class EntityChanges:
    """Applies the changes of one entity to its table, as if one at a time in seq order.

    ``ingested`` is ``ingest_changes`` output already restricted to the entity. Extra
    deaths (id, death seq) from outside this entity, such as a cascade, can be added when
    the result is built. With ``store_steps``, each step is written once, for jobs that use several
    of the results; without it, each result computes the steps it needs.
    """

    def __init__(self, table: DataFrame, ingested: DataFrame, entity: str,
                 next_id: int | None = None, change_count: int | None = None,
                 scan_depth: int | None = None, store_steps: bool = False):
        self.table = table
        self.store_steps = store_steps
        self.entity = entity
        self.columns = [(c, t) for c, t in ENTITY_COLUMNS[entity] if c in table.columns]
        ch = ingested.select("seq", "op", "target_id", "fields", "usable")
        self.next_id = next_id_of(table) if next_id is None else int(next_id)
        self.inserts = ch.where(F.col("op") == "insert")
        self.scan_depth = scan_depth
        self.inserted = self._step(number_in_order(self.inserts.where("usable").select("seq", "target_id", "fields"),
                                                   "seq", self.next_id, depth=scan_depth), "inserted")
        self.targeted = ch.where(F.col("op").isin("update", "delete"))
        if change_count is None:
            change_count = ch.count()
        # Lookups of rows that are changed very often are dealt over several tasks.
        self.hot_targets = hot_keys(self.targeted, "target_id", fraction=0.1)
        touched = (self.targeted.where(F.col("target_id").isNotNull())
                   .select(F.col("target_id").alias("id")).distinct())
        touched = (F.broadcast(touched) if change_count <= BROADCAST_ROWS
                   else broadcast_if_small(touched, BROADCAST_ROWS))
        existing = (table.select("id").join(touched, "id", "left_semi")
                    .withColumn("birth", F.lit(None).cast("bigint")))
        created = (self.inserted.select(F.col("new_id").alias("id"), F.col("seq").alias("birth"))
                   .join(touched, "id", "left_semi"))
        self.lifetimes = self._step(existing.unionByName(created), "lifetimes")

    def _step(self, df: DataFrame, label: str) -> DataFrame:
        return stored(df, f"{self.entity}-{label}") if self.store_steps else df

    def own_deaths(self) -> DataFrame:
        """(id, death): the first delete of each id after its birth."""
        dels = (self.targeted.where((F.col("op") == "delete") & F.col("target_id").isNotNull())
                .select(F.col("target_id").alias("id"), "seq"))
        return (dels.join(self.lifetimes, "id")
                    .where(F.col("birth").isNull() | (F.col("seq") > F.col("birth")))
                    .groupBy("id").agg(F.min("seq").alias("death")))

    def result(self, extra_deaths: DataFrame | None = None) -> EntityResult:
        deaths = self.own_deaths()
        if extra_deaths is not None:
            deaths = (deaths.unionByName(extra_deaths.select("id", "death"))
                      .groupBy("id").agg(F.min("death").alias("death")))
        deaths = self._step(deaths, "deaths")
        life = self.lifetimes.join(deaths, "id", "left")
        seq, birth, death = F.col("seq"), F.col("birth"), F.col("death")
        exists = F.col("_known").isNotNull()
        alive = (exists & (birth.isNull() | (seq > birth)) & (death.isNull() | (seq < death)))
        status = (F.when(~F.col("usable"), F.lit(500))
                   .when(F.col("op") == "update", F.when(alive, 200).otherwise(404))
                   .otherwise(F.when(exists & (seq == death), 200).otherwise(404)))
        known = life.withColumn("_known", F.lit(True)).withColumnRenamed("id", "_tid")
        t = self._step(lookup_join(self.targeted, known, "target_id", "_tid", "left", self.hot_targets)
                       .select("seq", "op", "target_id", "fields", status.cast("int").alias("status")), "statuses")
        targeted_out = t.select("seq", "op", "target_id", "status",
                                F.lit(None).cast("bigint").alias("new_id"))
        added = self.inserted.select("seq", F.lit("insert").alias("op"), "target_id", F.lit(200).alias("status"), "new_id")
        refused = self.inserts.where("NOT usable").select("seq", "op", "target_id", F.lit(500).alias("status"),
                                                          F.lit(None).cast("bigint").alias("new_id"))
        outcomes = added.unionByName(refused).unionByName(targeted_out)

        applied = t.where((F.col("op") == "update") & (F.col("status") == 200))
        patch_aggs = [F.max_by(F.struct(field(F.col("fields"), c).alias("v")),
                               F.when(names(F.col("fields"), c), F.col("seq"))).alias(f"_p_{c}")
                      for c, _ in self.columns]
        patches = (applied.groupBy(F.col("target_id").alias("id")).agg(*patch_aggs)
                   if patch_aggs else applied.select(F.col("target_id").alias("id")).distinct())
        return EntityResult(outcomes=outcomes, inserted=self.inserted,
                            lifetimes=self.lifetimes, deaths=deaths,
                            applied_updates=applied.select("seq", "target_id", "fields"),
                            find_changed=lambda: materialize(deaths.join(patches, "id", "full_outer")),
                            build_table=self._new_table)

    def _new_table(self, per_id: DataFrame) -> DataFrame:
        # One row per id that dies or changes: bounded by the changes (plus cascade
        # victims), not by the table. Written once, then broadcast when small enough so
        # the table streams through a map-side join instead of being shuffled.
        per_id = broadcast_if_small(per_id, BROADCAST_ROWS)
        types = dict(self.table.dtypes)
        new_rows = self.inserted.select(
            [F.col("new_id").alias("id")]
            + [(read_as(field(F.col("fields"), c), dict(self.columns)[c]).cast(types[c])
                if c in dict(self.columns) else F.lit(None).cast(types[c])).alias(c)
               for c in self.table.columns if c != "id"])
        rows = self.table.unionByName(new_rows)
        patched = rows.join(per_id, "id", "left").where(F.col("death").isNull())
        typed = dict(self.columns)
        out_cols = []
        for c in self.table.columns:
            if c in typed:
                p = F.col(f"_p_{c}")
                out_cols.append(F.when(p.isNotNull(), read_as(p["v"], typed[c]).cast(types[c]))
                                 .otherwise(F.col(c)).alias(c))
            else:
                out_cols.append(F.col(c))
        return patched.select(out_cols)


def store_ingested(ingested: DataFrame) -> DataFrame:
    """The parsed feed, written once in a folder for each entity and op (``kind``). Jobs that follow
    several entities then read only the folders that each step needs."""
    known = F.col("entity").isin(list(ENTITY_COLUMNS)) & F.col("op").isin(list(OPS))
    kept = ingested.withColumn("kind", F.when(known, F.concat_ws("-", "entity", "op")).otherwise("other"))
    path = work_folder(ingested.sparkSession, "parsed-feed")
    kept.write.partitionBy("kind").parquet(path)
    return ingested.sparkSession.read.schema(kept.schema).parquet(path)


def entity_changes(ingested: DataFrame, entity: str, ops=OPS) -> DataFrame:
    """The ingested changes of one entity, restricted to the given ops."""
    if "kind" in ingested.columns:
        ingested = ingested.where(F.col("kind").isin([f"{entity}-{op}" for op in ops]))
    return ingested.where((F.col("entity") == entity) & F.col("op").isin(list(ops)))


def apply_changes(table: DataFrame, changes: DataFrame, entity: str, ops=OPS,
                  next_id: int | None = None) -> EntityResult:
    """Apply the feed's ``ops`` changes of ``entity`` to ``table`` (raw feed in)."""
    ing = materialize(entity_changes(ingest_changes(changes), entity, ops))
    count, depth = feed_stats(ing).get(entity, (0, 1))
    return EntityChanges(table, ing, entity, next_id, change_count=count,
                         scan_depth=depth).result()


def change_outcomes(table: DataFrame, changes: DataFrame, entity: str) -> DataFrame:
    """Status and new id of every change of ``entity``, applied one at a time in seq
    order: 500 unusable, 404 no such row at that moment, else 200."""
    return apply_changes(table, changes, entity).outcomes
