"""The weekly anomaly report as each Monday would have shown it, from the comments crawled by then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .anomaly import zscore_anomalies
from .scoring import Classifier
from .series import MIN_SUPPORT, emotion_aggregates, ratio_rows


def arrivals(scored: DataFrame, clf: Classifier) -> DataFrame:
    """Support and emotion weights by section, week and ``report``, the first Monday whose report holds the comments.

    That is the first Monday after both the crawl (in UTC) and the comments' week.
    """
    crawled = F.to_date(F.to_utc_timestamp("crawled_at", F.current_timezone()))
    monday = F.to_date(F.date_trunc("week", F.greatest(crawled, F.col("comment_week"))))
    rows = scored.withColumn("week_start", F.col("comment_week")).withColumn("report", F.date_add(monday, 7))
    return emotion_aggregates(rows, clf, ["section_code", "week_start", "report"])


def replay_alarms(arrived: DataFrame, last: dt.date, clf: Classifier, min_support: int = MIN_SUPPORT) -> DataFrame:
    """For every section, emotion and week: what its first report said, the first alarm, and what is known today.

    ``arrived`` comes from ``arrivals`` and ``last`` is its latest report, after which nothing changes.  Each report's
    counts are running sums over the arrivals, so comments are counted once however many reports there are; rows grow
    with the calendar alone.
    """
    week = ["section_code", "week_start"]
    sums = ["support", *[f"w_{i}" for i in range(clf.n_classes)]]
    mondays = F.explode(F.sequence(F.date_add("week_start", 7), F.lit(last), F.expr("interval 7 days")))
    grid = arrived.select(*week).distinct().select(*week, mondays.alias("report"))
    so_far = Window.partitionBy(*week).orderBy("report").rowsBetween(Window.unboundedPreceding, 0)
    known = (grid.join(arrived, [*week, "report"], "left")
             .select(*week, "report", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums])
             .where(F.col("support") >= min_support))
    series = ["section_code", "emotion", "report"]
    flagged = zscore_anomalies(ratio_rows(known, clf, ["section_code", "report"]), "ratio", series)
    first, final = F.col("report") == F.date_add("week_start", 7), F.col("report") == F.lit(last)
    alarm = F.col("is_anomaly")
    return (flagged.groupBy("section_code", "emotion", "week_start").agg(
        F.max(F.when(first, F.col("ratio"))).alias("first_ratio"), F.coalesce(F.bool_or(first & alarm), F.lit(False)).alias("first_alarm"),
        F.min(F.when(alarm, F.col("report"))).alias("alarm_at"), F.max(F.when(final, F.col("ratio"))).alias("final_ratio"),
        F.coalesce(F.bool_or(final & alarm), F.lit(False)).alias("final_alarm")).where("final_ratio is not null"))
