"""Where a driver in any area should work in each of the next hours to earn the most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.operators.forecast import area_number
from cabcast.operators.trips import keep_billed_below
from cabcast.plans import history as HP
from cabcast.plans.forecast import area_forecast
from cabcast.sources.store import TableStore, default_store_root

STEPS = 8
# Predictions that rest on fewer past hours than this count as no income.
LEAST_HOURS = 2
# A drive of an hour or more leaves no time to work.
LONGEST_DRIVE = 60.0


def area_drives(trips: DataFrame) -> DataFrame:
    """(comm_pick, to, drive): the median minutes of trips between two different areas, if under an hour."""
    pair = keep_billed_below(trips).where("dur > 1").select(
        area_number(F.col("comm_pick")).alias("comm_pick"), area_number(F.col("comm_drop")).alias("to"), "dur").where("comm_pick <> to")
    return pair.groupBy("comm_pick", "to").agg((F.median("dur") / 60).alias("drive")).where(F.col("drive") < LONGEST_DRIVE)


def first_times(predictions: DataFrame, steps: int = STEPS) -> DataFrame:
    """(time, step) of the first ``steps`` forecast times; a forecast has a few dozen."""
    times = predictions.select("time").distinct().orderBy("time").limit(steps)
    return times.select("time", (F.row_number().over(Window.orderBy("time")) - 1).alias("step"))


def hourly_pay(predictions: DataFrame, times: DataFrame, steps: int = STEPS, least_hours: int = LEAST_HOURS) -> DataFrame:
    """(comm_pick, pay): each area's predicted income per cab-hour in every step, 0 where it is unknown or thinly founded."""
    income = F.when(F.col("avged_over") >= least_hours, F.col("d_hr_cab"))
    known = predictions.join(times, "time", "left").groupBy("comm_pick").agg(
        *[F.max(F.when(F.col("step") == k, income)).alias(f"_{k}") for k in range(steps)])
    return known.select("comm_pick", F.array(*[F.coalesce(f"_{k}", F.lit(0.0)) for k in range(steps)]).alias("pay"))


def best_areas(pay: DataFrame, drives: DataFrame, steps: int = STEPS) -> DataFrame:
    """(comm_pick, step, income, next_area) for a cab in any area before any step.

    ``income`` is the most that can be earned from this step to the last, and
    ``next_area`` where to work now for that: in the same area or after a
    drive, which shortens the hour.  Of equally good areas, staying comes
    first, then the smallest number.

    Worked out from the last step back.  Each step joins the drives between
    areas with one row per area, which carries the steps after it.
    """
    areas = pay.select("comm_pick")
    moves = drives.join(areas, "comm_pick", "left_semi").join(areas.withColumnRenamed("comm_pick", "to"), "to", "left_semi").select(
        "comm_pick", "to", "drive").unionByName(areas.select("comm_pick", F.col("comm_pick").alias("to"), F.lit(0.0).alias("drive")))
    later = F.array().cast("array<struct<step:int,income:double,next_area:int>>")
    plan = pay.select(F.col("comm_pick").alias("to"), "pay", F.lit(0.0).alias("income"), later.alias("later"))
    stays = F.col("comm_pick") == F.col("to")
    for step in reversed(range(steps)):
        total = F.col("pay")[step] * (1 - F.col("drive") / 60) + F.col("income")
        best = moves.join(plan, "to").groupBy("comm_pick").agg(
            F.max(F.struct(total.alias("income"), stays, (-F.col("to")).alias("to"))).alias("best"),
            F.max(F.when(stays, F.struct("pay", "later"))).alias("own"))
        now = F.struct(F.lit(step).alias("step"), F.col("best.income").alias("income"), (-F.col("best.to")).alias("next_area"))
        plan = best.select(
            F.col("comm_pick").alias("to"), "own.pay", "best.income", F.concat("own.later", F.array(now)).alias("later"))
    return plan.select(F.col("to").alias("comm_pick"), F.inline("later"))


def shift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best area to work in for each of the next eight hours, from any area, driving time included."""
    store = TableStore(spark, default_store_root(spark, "shift_plan"))
    # Both are used in every step and hold a row per area and hour, or per pair of areas.
    store.replace({
        "predictions": area_forecast(spark, data_dir).where("crit is not null").select("comm_pick", "time", "d_hr_cab", "avged_over"),
        "drives": area_drives(HP.trip_objects(HP.load_trips(spark, data_dir)))})
    predictions = store.read("predictions")
    times = first_times(predictions)
    plan = best_areas(hourly_pay(predictions, times), store.read("drives"))
    return plan.join(times, "step").select("comm_pick", "step", "time", "income", "next_area")
