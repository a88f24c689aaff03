"""Work on the marks table: import of mark sheets, one spelling per subject, standing of students."""

from __future__ import annotations

import re
import unicodedata
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from registrar.functions.columns import present
from registrar.operators.changes import next_id_of
from registrar.operators.common import (broadcast_if_small, hot_keys, lookup_join, materialize,
                                        number_in_order)

#: Characters with the Unicode property White_Space, as they stand in a pattern.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class SheetImport(NamedTuple):
    lines: DataFrame      # line, action, student_id, semester_id, score_id
    scores: DataFrame     # the whole marks table after the import
    rejected: DataFrame   # the refused lines of the sheet, with ``reason``


def _only_id(table: DataFrame, name: str, key: str, out: str) -> DataFrame:
    """(key, out): the id of the row with each text, for texts that exactly one row has. Other texts
    that occur get a NULL id."""
    return (table.where(present(name)).groupBy(F.col(name).alias(key))
            .agg(F.when(F.count(F.lit(1)) == 1, F.min("id")).alias(out)))


MARK = ["student_id", "semester_id", "subject_name"]


def _mark_key() -> Column:
    """The three columns of ``MARK`` as one text; both ids come first, so that no two marks share it."""
    return F.concat_ws("/", *MARK)


def import_mark_sheet(sheet: DataFrame, scores: DataFrame, students: DataFrame,
                      semesters: DataFrame) -> SheetImport:
    """Apply a sheet (line, student_code, semester_name, subject_name, score) to the marks table.

    Codes and names must fit exactly one row. Lines apply in ascending order: a mark that exists for the
    student, semester and subject is corrected (the one with the highest id if there are several), any
    other is added with the next free id and can be corrected by later lines. A line without a known
    student or semester, a subject or a mark is rejected. Importing a sheet again changes nothing.

    Lines are settled per mark, not one by one: only the first line of a new mark adds it, and the last
    line of a mark gives its value. Both are aggregates, so a mark that very many lines name is cheap.
    """
    def named(df, table, name, text, out):
        ids = _only_id(table, name, "_text", out).withColumn("_known", F.lit(True))
        return lookup_join(df, ids, text, "_text", "left", hot_keys(df, text)).drop("_text")

    sheet = materialize(sheet)  # read several times below
    found = named(sheet, students, "student_code", "student_code", "student_id").withColumnRenamed("_known", "_student")
    found = named(found, semesters, "name", "semester_name", "semester_id").withColumnRenamed("_known", "_semester")

    def unknown(what, text, known):
        return (F.when(~present(text), f"no {what}").when(F.col(known).isNull(), f"unknown {what}")
                .otherwise(f"several fit the {what}"))

    reason = (F.when(F.col("student_id").isNull(), unknown("student code", "student_code", "_student"))
              .when(F.col("semester_id").isNull(), unknown("semester name", "semester_name", "_semester"))
              .when(F.col("subject_name").isNull(), "no subject").when(F.col("score").isNull(), "no mark"))
    found = materialize(found.withColumn("reason", reason).drop("_student", "_semester")
                        .withColumn("_mark", F.when(F.col("reason").isNull(), _mark_key())))

    # Grouped and joined by the columns themselves: the marks table is large, and texts made for
    # each of its rows, or kept in an aggregate, would have to be sorted.
    marks = (found.where(F.col("_mark").isNotNull()).groupBy(MARK)
             .agg(F.min("line").alias("first_line"), F.max_by("score", "line").alias("new_score")))
    held = (scores.select("id", *MARK).join(broadcast_if_small(marks.select(MARK)), MARK, "left_semi")
            .groupBy(MARK).agg(F.max("id").alias("held_id")))
    marks = materialize(marks.join(held, MARK, "left"))
    added = number_in_order(marks.where(F.col("held_id").isNull()), "first_line", next_id_of(scores), "score_id")
    settled = materialize(added.unionByName(marks.where(F.col("held_id").isNotNull())
                                            .withColumn("score_id", F.col("held_id"))))

    by_mark = settled.select(_mark_key().alias("_settled"), "first_line", "held_id", "score_id")
    lines = lookup_join(found, by_mark, "_mark", "_settled", "left", hot_keys(found, "_mark"))
    adds = F.col("held_id").isNull() & (F.col("line") == F.col("first_line"))
    action = F.when(F.col("_mark").isNull(), "reject").when(adds, "insert").otherwise("update")
    report = lines.select("line", action.alias("action"), "student_id", "semester_id", "score_id")

    corrected = broadcast_if_small(settled.where(F.col("held_id").isNotNull())
                                   .select(F.col("score_id").alias("_id"), "new_score"))
    kept = (scores.join(corrected, scores["id"] == F.col("_id"), "left")
            .withColumn("score", F.coalesce("new_score", "score")).select(scores.columns))
    new = settled.where(F.col("held_id").isNull()).select(
        F.col("score_id").alias("id"), "student_id", "semester_id", "subject_name", F.col("new_score").alias("score"))
    return SheetImport(report, kept.unionByName(new, allowMissingColumns=True),
                       found.where(F.col("reason").isNotNull()).select(*sheet.columns, "reason"))


@F.pandas_udf(StructType().add("clean", StringType()).add("folded", StringType()))
def _clean_name(names: pd.Series) -> pd.DataFrame:
    """Each name in NFC with single inner spaces, and the same in lower case."""
    space = re.compile(f"[{WHITE_SPACE}]+")
    clean = names.map(lambda n: space.sub(" ", unicodedata.normalize("NFC", n)).strip(" "))
    return pd.DataFrame({"clean": clean, "folded": clean.str.lower()})


def unify_subject_names(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(subject_name, unified_name, entries) for each distinct name, and the marks table with unified names.

    Names that differ only in case, white space or Unicode form mean one subject. It takes the clean
    spelling that most marks have, or the lowest of equally frequent ones. Marks are counted per name
    first, so only distinct names pass through Python and the choice of a spelling.
    """
    counted = (scores.where(F.col("subject_name").isNotNull()).groupBy("subject_name")
               .agg(F.count(F.lit(1)).alias("entries")))
    named = materialize(counted.withColumn("_n", _clean_name("subject_name")).select("subject_name", "entries", "_n.*"))
    spelling = (named.groupBy("folded", "clean").agg(F.sum("entries").alias("n"))
                .groupBy("folded").agg(F.min_by("clean", F.struct(-F.col("n"), F.col("clean"))).alias("unified_name")))
    report = materialize(named.join(spelling, "folded").select("subject_name", "unified_name", "entries"))
    names = broadcast_if_small(report.select(F.col("subject_name").alias("_name"), "unified_name"))
    unified = (scores.join(names, scores["subject_name"] == F.col("_name"), "left")
               .withColumn("subject_name", F.col("unified_name")).select(scores.columns))
    return report, unified


def semester_standing(scores: DataFrame, students: DataFrame, semesters: DataFrame) -> DataFrame:
    """Per student and semester: number and mean of valid marks (0 to 10), the mean of the student's
    semester before, and the rank by mean among the students of the same major.

    Ranks are found among the distinct means of a semester and major, each with its number of students,
    so that the largest major is not sorted student by student in one task.
    """
    terms = F.broadcast(semesters.where(F.col("start_date").isNotNull())
                        .select(F.col("id").alias("semester_id"), "start_date"))
    means = (scores.where(F.col("score").between(0, 10)).groupBy("student_id", "semester_id")
             .agg(F.count(F.lit(1)).alias("marks"), F.avg("score").alias("mean_score"))
             .join(terms, "semester_id")
             .join(students.select(F.col("id").alias("student_id"), "major"), "student_id"))
    group = F.to_json(F.struct("semester_id", "major", "mean_score"))
    means = materialize(means.withColumn("previous_mean", F.lag("mean_score").over(
        Window.partitionBy("student_id").orderBy("start_date", "semester_id"))).withColumn("_group", group))
    peers = Window.partitionBy("semester_id", "major")
    higher = peers.orderBy(F.desc("mean_score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (means.groupBy("_group", "semester_id", "major", "mean_score").agg(F.count(F.lit(1)).alias("n"))
             .select(F.col("_group").alias("_ranked"),
                     (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("rank_in_major"),
                     F.sum("n").over(peers).alias("students_in_major")))
    return (lookup_join(means, ranks, "_group", "_ranked", "inner", hot_keys(means, "_group"))
            .select("student_id", "semester_id", "major", "marks", "mean_score", "previous_mean",
                    "rank_in_major", "students_in_major"))


SEMESTER_STANDING_SQL = """
    WITH means AS (
        SELECT sc.student_id, sc.semester_id, st.major, se.start_date, count(*) AS marks, avg(sc.score) AS mean_score
        FROM scores sc JOIN students st ON st.id = sc.student_id JOIN semesters se ON se.id = sc.semester_id
        WHERE sc.score BETWEEN 0 AND 10 AND se.start_date IS NOT NULL
        GROUP BY ALL)
    SELECT student_id, semester_id, major, marks, mean_score,
           lag(mean_score) OVER (PARTITION BY student_id ORDER BY start_date, semester_id) AS previous_mean,
           rank() OVER (PARTITION BY semester_id, major ORDER BY mean_score DESC) AS rank_in_major,
           count(*) OVER (PARTITION BY semester_id, major) AS students_in_major
    FROM means
"""
