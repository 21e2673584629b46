"""Trainee activity log: clamped scores, action sequences and repeats.

A trainee's events are ordered by ``event_ts``, then ``event_id``. Each
action moves a score that starts at 0 and is clamped to 0..10 after every
event; a score of 8 or more passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import sequences as S
from starloom.sources.tables import read_table

# Points per action, and which part of the course it belongs to.
ACTION_DELTAS = {"visit_lecture": 1, "do_homework": 2, "miss_lecture": -1, "miss_homework": -2}
LECTURE_ACTIONS = ["visit_lecture", "miss_lecture"]
HOMEWORK_ACTIONS = ["do_homework", "miss_homework"]
SCORE_MIN, SCORE_MAX, PASS_MARK = 0, 10, 8


def action_delta(action):
    """Score change of an action (0 for an unknown action)."""
    out = F.lit(0)
    for name, d in ACTION_DELTAS.items():
        out = F.when(action == name, F.lit(d)).otherwise(out)
    return out


def ordered_events(events: DataFrame) -> DataFrame:
    """Events with a global ordinal following (trainee, time, event id)."""
    return S.order_rows(events.select("trainee_id", "event_ts", "event_id", "action"),
                        ["trainee_id"], ["event_ts", "event_id"])


def score_events(events: DataFrame) -> DataFrame:
    """Final score, points per kind, pass flag and shortfall per trainee."""
    ordered = ordered_events(events)
    delta = action_delta(F.col("action"))
    totals = events.groupBy("trainee_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("action").isin(LECTURE_ACTIONS), action_delta(F.col("action")))
              .otherwise(0)).cast("long").alias("lecture_points"),
        F.sum(F.when(F.col("action").isin(HOMEWORK_ACTIONS), action_delta(F.col("action")))
              .otherwise(0)).cast("long").alias("homework_points"))
    scores = S.clamped_fold(ordered, "trainee_id", "_ord", delta, SCORE_MIN, SCORE_MAX)
    return (totals.join(scores, "trainee_id")
            .select("trainee_id", "events", "lecture_points", "homework_points",
                    F.col("value").cast("int").alias("score"),
                    (F.col("value") >= PASS_MARK).alias("passed"),
                    F.greatest(F.lit(PASS_MARK) - F.col("value"), F.lit(0)).cast("int").alias("short_by")))


def trainee_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped final score per trainee, with points per kind and pass flag."""
    return score_events(read_table(spark, data_dir, "trainee_events"))


def trainee_action_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trainee's actions in event order, duplicates kept."""
    ordered = ordered_events(read_table(spark, data_dir, "trainee_events"))
    return S.ordered_values(ordered, "trainee_id", "_ord", "action")


TRAINEE_ACTION_SEQUENCE_SQL = """
SELECT trainee_id, list(action ORDER BY event_ts, event_id) AS actions
FROM trainee_events GROUP BY trainee_id
"""


def trainee_first_repeated_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trainee, the action whose second occurrence comes first."""
    ordered = ordered_events(read_table(spark, data_dir, "trainee_events"))
    return S.first_repeat(ordered, "trainee_id", "_ord", "action")


TRAINEE_FIRST_REPEATED_ACTION_SQL = """
WITH o AS (
  SELECT trainee_id, action,
         row_number() OVER (PARTITION BY trainee_id ORDER BY event_ts, event_id) AS pos,
         row_number() OVER (PARTITION BY trainee_id, action ORDER BY event_ts, event_id) AS nth
  FROM trainee_events)
SELECT t.trainee_id, s.action FROM (SELECT DISTINCT trainee_id FROM trainee_events) t
LEFT JOIN (SELECT trainee_id, arg_min(action, pos) AS action FROM o WHERE nth = 2 GROUP BY trainee_id) s
  ON s.trainee_id = t.trainee_id
"""

TRAINEE_SCORES_SQL = """
WITH RECURSIVE o AS (
  SELECT trainee_id, row_number() OVER (PARTITION BY trainee_id ORDER BY event_ts, event_id) AS pos,
         CASE action WHEN 'visit_lecture' THEN 1 WHEN 'do_homework' THEN 2
                     WHEN 'miss_lecture' THEN -1 WHEN 'miss_homework' THEN -2 ELSE 0 END AS d,
         action
  FROM trainee_events),
run(trainee_id, pos, score) AS (
  SELECT trainee_id, 0, 0 FROM (SELECT DISTINCT trainee_id FROM o)
  UNION ALL
  SELECT o.trainee_id, o.pos, least(greatest(run.score + o.d, 0), 10)
  FROM run JOIN o ON o.trainee_id = run.trainee_id AND o.pos = run.pos + 1),
fin AS (SELECT trainee_id, arg_max(score, pos) AS score FROM run GROUP BY trainee_id)
SELECT o.trainee_id, count(*) AS events,
       sum(CASE WHEN action IN ('visit_lecture', 'miss_lecture') THEN d ELSE 0 END) AS lecture_points,
       sum(CASE WHEN action IN ('do_homework', 'miss_homework') THEN d ELSE 0 END) AS homework_points,
       CAST(fin.score AS INTEGER) AS score, fin.score >= 8 AS passed,
       CAST(greatest(8 - fin.score, 0) AS INTEGER) AS short_by
FROM o JOIN fin ON fin.trainee_id = o.trainee_id
GROUP BY o.trainee_id, fin.score
"""
