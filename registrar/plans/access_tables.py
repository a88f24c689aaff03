"""Sessions and request decisions stored once, for all reports on the access log.

Both tables are bucketed by session, so reports that need a request's session join them without
moving either. A session that is cited very often would fill one bucket: its requests are dealt over
several parts, its session row is repeated in each, and the part belongs to the bucket key.

The tables are registered in the session catalog; their files lie in a new folder under the session's
checkpoint folder, which a cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import access as A
from registrar.operators.common import copies_per_part, materialize, part_of
from registrar.session import work_folder


def store_access_tables(requests: DataFrame, logins: DataFrame, users: DataFrame, name: str,
                        buckets: int | None = None) -> None:
    """Write ``<name>_sessions`` and ``<name>_requests``. Fails if one of them exists.

    ``buckets`` defaults to the session's number of shuffle partitions; each bucket is one file."""
    spark = requests.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_folder(spark, "access-tables")
    hot = A.hot_credentials(requests)
    sessions = materialize(A.sessions_from(logins, users))
    decisions = A.decide_requests(requests, sessions, hot)
    parted = {
        "sessions": ("session_id", sessions.withColumn("part", F.explode(copies_per_part("session_id", hot)))),
        "requests": ("credential", decisions.withColumn("part", part_of("credential", F.xxhash64("request_id"), hot))),
    }
    for kind, (key, df) in parted.items():
        (df.repartition(buckets, key, "part").write.bucketBy(buckets, key, "part").sortBy(key, "part")
         .mode("errorifexists").option("path", f"{folder}/{kind}").saveAsTable(f"{name}_{kind}"))


def read_access_tables(spark: SparkSession, name: str) -> tuple[DataFrame, DataFrame]:
    """The stored decisions and sessions, for the reports in ``registrar.operators.access``."""
    return spark.table(f"{name}_requests"), spark.table(f"{name}_sessions")
