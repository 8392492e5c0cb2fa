"""Pay-side reports: salary versions, bonus targets and currency conversion.

``salary_history`` holds one row per salary version of an assignment,
``element_entries`` one row per entered value of a pay element, and
``currency_rates`` one daily rate per currency pair and rate type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phasekit.functions.dates import overlaps, valid_on
from phasekit.operators.temporal import (
    drop_sandwiched,
    flag_latest,
    keep_for_mode,
    latest_per_key,
    neighbours,
    newest_first_number,
)
from phasekit.plans.context import Plan, only_if_found
from phasekit.plans.workforce import assignments_in_plan
from phasekit.sources.tables import Tables

# Element and input that carry the target bonus rate.
TARGET_ELEMENT = "Bonus Target"
TARGET_INPUT = "Target Rate"
# Rate type used to restate salaries.
RATE_TYPE = "Corporate"
# Salary versions of this assignment type are excluded from phasing.
EXCLUDED_SALARY_TYPE = "O"

RATE_TYPE_DECIMAL = T.DecimalType(18, 10)
SALARY_KEY = ["person_id", "assignment_id"]


def is_rate(value: Column | str) -> Column:
    """True for text that is a number without a sign, such as 10 or 12.5, between
    any spaces."""
    return F.trim(value).rlike(r"\A[0-9]+(\.[0-9]+)?\z")


def target_rate_history(tables: Tables) -> DataFrame:
    """Dated bonus target rates per person and assignment.

    An entry counts when its start lies in both its value interval and its own
    entry interval, and its person exists. The rate stays text, as entered.
    """
    # Each person once: a person has a row per name version (and re-sent
    # copies), which the distinct combines map-side before the semi-join.
    people = tables.narrow("persons", ["person_id"])
    ee = tables.get("element_entries")
    start = F.col("effective_start_date")
    return (
        ee.filter(
            (F.col("element_name") == TARGET_ELEMENT)
            & (F.col("input_name") == TARGET_INPUT)
            & start.between(F.col("value_start_date"), F.col("value_end_date"))
            & start.between(F.col("entry_start_date"), F.col("entry_end_date"))
        )
        .join(people, "person_id", "left_semi")
        .select(
            "person_id", "assignment_id", "element_entry_id",
            F.col("screen_entry_value").alias("target_rate"),
            start.alias("start_date"),
            F.col("entry_end_date").alias("end_date"),
        )
    )


def target_rate_at_start(tables: Tables, plan: Plan, targets: DataFrame) -> DataFrame:
    """Each plan-window version with the targets of its person valid on its start."""
    left = assignments_in_plan(tables, plan).select("assignment_id", "person_id", "effective_start_date")
    right = targets.select(
        F.col("person_id").alias("t_person_id"), "element_entry_id", "target_rate", "start_date", "end_date"
    )
    t = F.col("effective_start_date")
    return left.join(
        right,
        (F.col("person_id") == F.col("t_person_id")) & (F.col("start_date") <= t) & (t <= F.col("end_date")),
        "left",
    ).select("assignment_id", "person_id", "effective_start_date", "element_entry_id", "target_rate")


def salary_at_freeze(tables: Tables, plan: Plan) -> DataFrame:
    """Employee salary versions in force on the freeze date."""
    in_force = (F.col("assignment_type") == "E") & valid_on(F.lit(plan.freeze), "date_from", "date_to")
    return only_if_found(
        tables.get("salary_history", in_force).select("salary_id", "person_id", "assignment_id", "date_from", "date_to", "salary_amount", "currency_code"),
        plan,
    )


def salaries_in_window(tables: Tables, plan: Plan, paid_only: bool = False) -> DataFrame:
    """Salary versions that touch the plan window; with ``paid_only`` without those
    that do not count as pay."""
    where = overlaps("date_from", "date_to", plan.start, plan.end)
    return only_if_found(tables.get("salary_history", where & counts_as_pay() if paid_only else where), plan)


def counts_as_pay() -> Column:
    """False or NULL for salary versions of the excluded, or no, assignment type."""
    return F.col("assignment_type") != EXCLUDED_SALARY_TYPE


def salaries_overlapping_window(tables: Tables, plan: Plan) -> DataFrame:
    """Every plan-window version paired with every window salary version of
    the same assignment, whether or not the two overlap each other."""
    left = assignments_in_plan(tables, plan).select(
        "assignment_id", "person_id", "effective_start_date", "effective_end_date"
    )
    right = salaries_in_window(tables, plan).select(
        F.col("person_id").alias("s_person_id"), F.col("assignment_id").alias("s_assignment_id"),
        "salary_id", "date_from", "date_to", "salary_amount", "currency_code",
    )
    return left.join(
        right,
        (F.col("person_id") == F.col("s_person_id")) & (F.col("assignment_id") == F.col("s_assignment_id")),
        "left",
    ).select(
        "assignment_id", "person_id", "effective_start_date", "effective_end_date",
        "salary_id", "date_from", "date_to", "salary_amount", "currency_code",
    )


def salary_order() -> list[Column]:
    """Start, end (NULL last), then salary id: the order of an assignment's salary versions."""
    return [F.col("date_from").asc(), F.col("date_to").asc_nulls_last(), F.col("salary_id").asc()]


def salary_neighbours(tables: Tables) -> DataFrame:
    """Each salary version with its assignment's previous and next version."""
    sal = tables.get("salary_history")
    return neighbours(
        sal, SALARY_KEY, salary_order(),
        prev={"prev_date_from": "date_from", "prev_amount": "salary_amount"},
        nxt={"next_date_from": "date_from"},
    ).select("salary_id", "person_id", "assignment_id", "date_from", "salary_amount",
             "prev_date_from", "prev_amount", "next_date_from")


def flag_latest_salary(tables: Tables) -> DataFrame:
    """Y on the versions that start on their assignment's latest salary date."""
    return flag_latest(tables.get("salary_history"), SALARY_KEY, "date_from").select(
        "salary_id", "person_id", "assignment_id", "date_from", "currency_code", "is_latest"
    )


def past_salary_versions(tables: Tables, mode: str) -> DataFrame:
    """Campaign mode: every version except each assignment's newest; debug: all."""
    order = [F.col("date_from").desc(), F.col("date_to").desc_nulls_first(), F.col("salary_id").desc()]
    numbered = newest_first_number(tables.get("salary_history"), SALARY_KEY, order)
    return keep_for_mode(numbered, mode).select(
        "salary_id", "person_id", "assignment_id", "date_from", "date_to", "row_num"
    )


def drop_sandwiched_salaries(tables: Tables) -> DataFrame:
    """Older duplicate filter on salary versions, over the rows as delivered
    (exact copies are separate rows)."""
    sal = tables.raw("salary_history")
    rest = ["assignment_type", "salary_amount", "currency_code", "salary_reason_code", "last_update_date"]
    order = salary_order() + [F.col(c).asc_nulls_last() for c in rest]
    return drop_sandwiched(sal, SALARY_KEY, order, "date_from", "date_to")


def last_currency_for_assignment(tables: Tables) -> DataFrame:
    """Currency of each assignment's most recent salary version(s), with no
    date, type or freeze filter."""
    return (
        latest_per_key(
            tables.narrow("salary_history", ["person_id", "assignment_id", "date_from", "currency_code"]),
            SALARY_KEY, "date_from",
        )
        .select("person_id", "assignment_id", "currency_code")
        .distinct()
    )


def corporate_rates(tables: Tables) -> DataFrame:
    return tables.get("currency_rates").filter(F.col("conversion_type") == RATE_TYPE).select(
        F.col("from_currency").alias("rate_from"), F.col("to_currency").alias("rate_to"),
        F.col("conversion_date").alias("rate_day"), F.col("conversion_rate").alias("rate"),
    )


def with_conversion_rate(df: DataFrame, rates: DataFrame, source: str, target: str, day: str) -> DataFrame:
    """Adds ``conversion_rate``: 1 for the same currency or a zero rate, the
    daily rate otherwise, NULL when none is published that day."""
    joined = df.join(
        rates,
        (F.col(source) == F.col("rate_from")) & (F.col(target) == F.col("rate_to")) & (F.col(day) == F.col("rate_day")),
        "left",
    )
    one = F.lit(1).cast(RATE_TYPE_DECIMAL)
    rate: Column = (
        F.when(F.col(source) == F.col(target), one)
        .when(F.col("rate") == 0, one)
        .otherwise(F.col("rate"))
        .cast(RATE_TYPE_DECIMAL)
    )
    return joined.withColumn("conversion_rate", rate).drop("rate_from", "rate_to", "rate_day", "rate")


def convert_salaries(tables: Tables, salaries: DataFrame, current: DataFrame, last_currency: DataFrame) -> DataFrame:
    """Adds to salary versions their assignment's latest currency, the corporate rate
    to it on the current assignment's start date, and the amount restated with it.
    Each current start and latest currency of an assignment gives a row."""
    cur = current.select(F.col("assignment_id").alias("c_assignment_id"), F.col("effective_start_date").alias("rate_date"))
    last = last_currency.select(
        F.col("person_id").alias("l_person_id"), F.col("assignment_id").alias("l_assignment_id"),
        F.col("currency_code").alias("target_currency"),
    )
    paired = salaries.join(cur, F.col("assignment_id") == F.col("c_assignment_id")).join(
        last, (F.col("person_id") == F.col("l_person_id")) & (F.col("assignment_id") == F.col("l_assignment_id"))
    ).drop("c_assignment_id", "l_person_id", "l_assignment_id")
    return with_conversion_rate(paired, corporate_rates(tables), "currency_code", "target_currency", "rate_date").withColumn(
        "amount_converted", F.col("salary_amount") * F.col("conversion_rate"))


def convert_salary_versions(tables: Tables, plan: Plan, current: DataFrame, last_currency: DataFrame) -> DataFrame:
    """Plan-window salary versions restated in their assignment's latest
    currency, at the corporate rate of the current assignment's start date."""
    return convert_salaries(tables, salaries_in_window(tables, plan), current, last_currency).select(
        "salary_id", "person_id", "assignment_id", "date_from", "salary_amount", "currency_code",
        "target_currency", "rate_date", "conversion_rate", "amount_converted",
    )
