"""Academic-records analytics on Apache Spark.

Students, accounts, semesters, courses and scores are plain DataFrames. Writes arrive as a
feed of JSON change rows and are applied set-at-a-time; logins and API requests arrive as
feeds and are audited the same way. Every job is a DataFrame (or Structured Streaming)
plan built from built-in Spark operators, so Catalyst prunes columns, pushes filters into
the Parquet scans and plans the shuffles.

Layout:

* ``sources``    reading and writing tables (Parquet, JDBC, JSON) with their schemas;
* ``functions``  Column helpers shared by the jobs (number parsing, role rules, messages);
* ``operators``  the building blocks: reads, change application, accounts, access decisions,
  notifications and data-quality audits;
* ``plans``      end-to-end jobs that chain the operators over whole tables;
* ``streaming``  the same jobs over feeds read with Structured Streaming.
"""

from registrar.session import build_session, work_folder

__all__ = ["build_session", "work_folder"]
