"""Pay reports for planning and reviewing a salary campaign."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.functions.dates import end_or_open, overlaps, valid_on
from phasekit.operators.filters import situation_group
from phasekit.operators.intervals import count_changes, days_where, running_counts, stretches
from phasekit.plans import pay, workforce
from phasekit.plans.context import Plan, cycles, only_if_found
from phasekit.sources.tables import Tables

ASSIGNMENT_KEY = ["person_id", "assignment_id"]
#: Group of people whose tier is in none of the named groups.
OTHER_GROUP = "OTHER"
BUDGET_CURRENCY = "EUR"
#: Months whose people one bit mask tells apart.
MASK_MONTHS = 60


def average_pay_in_plan(tables: Tables, plan: Plan) -> DataFrame:
    """Average salary of each assignment over the plan in its latest currency, each
    salary weighted by the days it was in force; NULL if one has no rate."""
    salaries = pay.salaries_in_window(tables, plan, paid_only=True).select(
        "salary_id", *ASSIGNMENT_KEY, "date_from", "date_to", "salary_amount", "currency_code")
    current = workforce.current_assignment(tables, plan).select("assignment_id", "effective_start_date").distinct()
    converted = pay.convert_salaries(tables, salaries, current, pay.last_currency_for_assignment(tables))
    days = F.greatest(F.lit(0), F.datediff(F.least(end_or_open("date_to"), F.lit(plan.end)),
                                           F.greatest("date_from", F.lit(plan.start))) + 1)
    amount = F.col("amount_converted").cast("decimal(31,12)") * days.cast("decimal(6,0)")
    return only_if_found(converted.groupBy(*ASSIGNMENT_KEY, "target_currency", "rate_date").agg(
        F.sum(days).alias("paid_days"), F.sum(amount).alias("amount"), F.count_if(F.col("amount_converted").isNull()).alias("unknown"),
    ).select(*ASSIGNMENT_KEY, "target_currency", "rate_date", "paid_days", F.when(
        F.col("unknown") == 0, F.try_divide(F.col("amount").cast("double"), F.col("paid_days").cast("double"))).alias("average_salary")), plan)


def review_outcome_by_cycle(tables: Tables) -> DataFrame:
    """What each plan cycle did to pay, per business unit and currency: salaries at its
    start and end of the assignments that were paid in that currency on both days.

    The dates of all cycles are read first. One pass over the salaries and one over the
    assignments then finds what was in force on any of them; cycles with equal dates
    share that work.
    """
    plans = cycles(tables)
    windows = sorted({(row.start_date, row.end_date) for row in plans})

    def on_days(df: DataFrame, start: str, end: str, days: list[Column]) -> DataFrame:
        """A row for each struct of ``days`` whose ``at`` the row's validity holds."""
        return df.select("*", F.inline(F.filter(F.array(*days), lambda d: valid_on(d["at"], start, end))))

    def day(number: int, at: dt.date, **more: bool) -> Column:
        return F.struct(F.lit(number).alias("cycle"), F.lit(at).alias("at"), *(F.lit(v).alias(k) for k, v in more.items()))

    if not windows:
        windows = [(dt.date(1900, 1, 1), dt.date(1900, 1, 1))]
    both = [day(k, at, at_end=at_end) for k, window in enumerate(windows) for at, at_end in zip(window, (False, True), strict=True)]
    salaries = on_days(tables.raw("salary_history").filter(pay.counts_as_pay()), "date_from", "date_to", both)
    # Of several salaries in force, the latest start counts, then the highest id.
    chosen = F.struct("date_from", "salary_id", "salary_amount", "currency_code")
    paid = salaries.groupBy(*ASSIGNMENT_KEY, "cycle").agg(
        F.max(F.when(~F.col("at_end"), chosen)).alias("first"), F.max(F.when(F.col("at_end"), chosen)).alias("last"),
    ).filter("first.currency_code = last.currency_code")
    ends = [day(k, window[1]) for k, window in enumerate(windows)]
    employed = on_days(tables.raw("assignment_versions").filter(workforce.active_employee()), "effective_start_date",
                       "effective_end_date", ends).select(*ASSIGNMENT_KEY, "business_unit_id", "cycle").distinct()
    before, after = F.col("first.salary_amount"), F.col("last.salary_amount")
    totals = employed.join(paid, [*ASSIGNMENT_KEY, "cycle"]).groupBy(
        "cycle", "business_unit_id", F.col("last.currency_code").alias("currency_code")).agg(
        F.count(F.lit(1)).alias("assignments"), F.count_if(after > before).alias("raised"),
        F.sum(before).alias("total_at_start"), F.sum(after).alias("total_at_end"))
    names = tables.spark.createDataFrame(
        [(row.plan_id, row.period_name, windows.index((row.start_date, row.end_date))) for row in plans],
        "plan_id long, period_name string, cycle int")
    rise = F.try_divide(100 * (F.col("total_at_end") - F.col("total_at_start")).cast("double"), F.col("total_at_start").cast("double"))
    return totals.join(names, "cycle").select(
        "plan_id", "period_name", "business_unit_id", "currency_code", "assignments", "raised", "total_at_start",
        "total_at_end", rise.alias("raise_pct"))


def campaign_budget_base(tables: Tables, plan: Plan, freeze: DataFrame, currency: str = BUDGET_CURRENCY) -> DataFrame:
    """Payroll that a salary campaign starts from: people, assignments and salaries at the
    freeze date per business unit and tier group, in one currency.

    A person with tiers in two groups counts once in each. ``unpriced`` counts
    assignments without a salary or with one that has no rate.
    """
    day = F.lit(plan.freeze)
    keys = [*ASSIGNMENT_KEY, "business_unit_id"]
    employed = tables.narrow("assignment_versions", keys,
                             workforce.active_employee() & valid_on(day, "effective_start_date", "effective_end_date"))
    salaries = pay.salary_at_freeze(tables, plan).select(*ASSIGNMENT_KEY, "salary_amount", "currency_code", F.lit(currency).alias("to"), day.alias("on"))
    priced = pay.with_conversion_rate(salaries, pay.corporate_rates(tables), "currency_code", "to", "on").groupBy(*ASSIGNMENT_KEY).agg(
        F.sum(F.col("salary_amount") * F.col("conversion_rate")).alias("amount"),
        F.count_if(F.col("conversion_rate").isNull()).alias("without_rate"))
    groups = freeze.select("person_id", situation_group("freeze_situation", OTHER_GROUP).alias("tier_group")).distinct()
    rows = employed.join(priced, ASSIGNMENT_KEY, "left").join(groups, "person_id", "left").withColumn(
        "tier_group", F.coalesce("tier_group", situation_group(F.lit(None).cast("string"), OTHER_GROUP)))
    # One row per person first, so that counting people needs no list of them.
    people = rows.groupBy("business_unit_id", "tier_group", "person_id").agg(
        F.count(F.lit(1)).alias("assignments"), F.count_if(F.coalesce("without_rate", F.lit(1)) > 0).alias("unpriced"),
        F.sum("amount").alias("amount"))
    return only_if_found(people.groupBy("business_unit_id", "tier_group").agg(
        F.count(F.lit(1)).alias("people"), F.sum("assignments").alias("assignments"), F.sum("unpriced").alias("unpriced"),
        F.sum("amount").cast("decimal(38,12)").alias("salary_total")), plan)


def in_force(stretches_of: DataFrame, versions: DataFrame, keys: list[str], start: str, end: str, chosen: Column, name: str) -> DataFrame:
    """Adds ``name``: of the versions in force on each stretch's first day, the greatest
    ``chosen`` struct; NULL without any. Versions must not change within a stretch."""
    theirs = versions.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col(start).alias("_start"), F.col(end).alias("_end"), chosen.alias(name))
    same = valid_on("day", "_start", "_end")
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return stretches_of.join(theirs, same, "left").groupBy(*stretches_of.columns).agg(F.max(name).alias(name))


def bonus_target_in_plan(tables: Tables, plan: Plan) -> DataFrame:
    """Bonus that each assignment earns on target over the plan, day by day.

    Days count while the assignment is employed and paid. Salary and target rate of a day
    are those in force with the latest start. The plan is cut where any of the three
    changes, and each stretch is priced once.
    """
    window = plan.start, plan.end
    employed = tables.narrow("assignment_versions", [*ASSIGNMENT_KEY, "effective_start_date", "effective_end_date"],
                             workforce.active_employee() & overlaps("effective_start_date", "effective_end_date", *window))
    # Intervals that look alike inside the window are one, the latest of them.
    clipped = [F.greatest("start", F.lit(plan.start)).alias("start"), F.least(end_or_open("end"), F.lit(plan.end)).alias("end")]
    salaries = tables.raw("salary_history").filter(pay.counts_as_pay() & overlaps("date_from", "date_to", *window)).select(
        *ASSIGNMENT_KEY, F.col("date_from").alias("start"), F.col("date_to").alias("end"),
        F.struct("date_from", "salary_id", "salary_amount", "currency_code").alias("pay"))
    salaries = salaries.groupBy(*ASSIGNMENT_KEY, *clipped).agg(F.max("pay").alias("pay"))
    targets = pay.target_rate_history(tables).filter(overlaps("start_date", "end_date", *window)).select(
        "person_id", F.col("start_date").alias("start"), F.col("end_date").alias("end"),
        F.struct("start_date", "element_entry_id", "target_rate").alias("target"))
    targets = targets.groupBy("person_id", *clipped).agg(F.max("target").alias("target"))

    changes = [
        count_changes(employed, ASSIGNMENT_KEY, "effective_start_date", "effective_end_date", *window, "employed"),
        count_changes(salaries, ASSIGNMENT_KEY, "start", "end", *window, "paid"),
        count_changes(targets.join(employed.select(*ASSIGNMENT_KEY).distinct(), "person_id"), ASSIGNMENT_KEY, "start", "end", *window, "targeted"),
    ]
    days = stretches(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes), ASSIGNMENT_KEY,
                     ["employed", "paid", "targeted"], plan.end).filter("employed > 0 AND paid > 0 AND days > 0").select(*ASSIGNMENT_KEY, "day", "days")
    days = in_force(days, salaries, ASSIGNMENT_KEY, "start", "end", F.col("pay"), "pay")
    days = in_force(days, targets, ["person_id"], "start", "end", F.col("target"), "target")
    has_rate = F.coalesce(pay.is_rate("target.target_rate"), F.lit(False))
    rate = F.when(has_rate, F.trim("target.target_rate").try_cast("double"))
    bonus = F.col("pay.salary_amount").cast("double") * rate / 100 * F.col("days")
    length = (plan.end - plan.start).days + 1
    return only_if_found(days.groupBy(*ASSIGNMENT_KEY, F.col("pay.currency_code").alias("currency_code")).agg(
        F.sum("days").cast("long").alias("paid_days"), days_where(has_rate).alias("target_days"),
        (F.coalesce(F.sum(bonus), F.lit(0.0)) / length).alias("bonus_amount")), plan)


def pay_against_peers(tables: Tables, plan: Plan) -> DataFrame:
    """Each salary at the freeze date against those of peers: employees of the same unit
    and contract who are paid in the same currency.

    Peers are counted by amount first. The median and the share of lower salaries follow
    from these counts, so a group may hold any number of people.
    """
    group = ["business_unit_id", "contract_type", "currency_code"]
    employed = tables.narrow("assignment_versions", [*ASSIGNMENT_KEY, "business_unit_id", "contract_type"],
                             workforce.active_employee() & valid_on(F.lit(plan.freeze), "effective_start_date", "effective_end_date"))
    rows = pay.salary_at_freeze(tables, plan).filter("salary_amount > 0").select(
        "salary_id", *ASSIGNMENT_KEY, "salary_amount", "currency_code").join(employed, ASSIGNMENT_KEY).select(
        "salary_id", *ASSIGNMENT_KEY, *group, "salary_amount").dropDuplicates(["salary_id", "business_unit_id", "contract_type"])
    amounts = rows.groupBy(*group, "salary_amount").agg(F.count(F.lit(1)).alias("equal"))
    amounts = running_counts(amounts, group, "salary_amount", "equal", F.floor(F.col("salary_amount") / 1000), "lower")
    sizes = amounts.groupBy(*group).agg(F.sum("equal").alias("peers"))
    amounts = _beside(amounts, sizes, group)
    # The middle places of n salaries in order; the same place twice if n is odd.
    middle = [F.max(F.when((F.col("lower") < place) & (place <= F.col("lower") + F.col("equal")), F.col("salary_amount")))
              for place in (F.expr("(peers + 1) div 2"), F.expr("peers div 2 + 1"))]
    medians = amounts.groupBy(*group).agg(((middle[0] + middle[1]) / 2).cast("double").alias("median_salary"))
    found = _beside(rows, _beside(amounts, medians, group), [*group, "salary_amount"])
    return only_if_found(found.select(
        "salary_id", *ASSIGNMENT_KEY, *group, "salary_amount", "peers", "median_salary",
        (F.col("salary_amount").cast("double") / F.col("median_salary")).alias("pay_ratio"),
        (F.col("lower") / F.col("peers")).alias("paid_less")), plan)


def _beside(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys of which NULLs are equal too."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return left.join(right, same).drop(*(f"_{k}" for k in keys))


def month_starts(plan: Plan) -> list[dt.date]:
    """First days of the calendar months that share a day with the plan, and of the next."""
    count = (plan.end.year - plan.start.year) * 12 + plan.end.month - plan.start.month + 1
    months = [plan.start.year * 12 + plan.start.month - 1 + k for k in range(count + 1)]
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def headcount_bridge(tables: Tables, plan: Plan) -> DataFrame:
    """People in each business unit at the start and end of every month of the plan, and
    how many joined, moved in from another unit, moved out or departed in between."""
    starts = month_starts(plan)
    parts = [_bridge(tables, starts[k:k + MASK_MONTHS + 1]) for k in range(0, len(starts) - 1, MASK_MONTHS)]
    return only_if_found(reduce(DataFrame.unionByName, parts), plan)


def _bridge(tables: Tables, starts: list[dt.date]) -> DataFrame:
    """The bridge between the days before each of ``starts``. Bit k of a mask tells
    whether someone is there on the day before ``starts[k]``."""
    eves = [start - dt.timedelta(days=1) for start in starts]
    where = (workforce.active_employee() & F.col("business_unit_id").isNotNull()
             & overlaps("effective_start_date", "effective_end_date", eves[0], eves[-1]))
    held = reduce(Column.bitwiseOR, (F.when(valid_on(F.lit(day), "effective_start_date", "effective_end_date"), F.lit(1 << k)).otherwise(
        F.lit(0)).cast("long") for k, day in enumerate(eves)))
    people = tables.raw("assignment_versions").filter(where).groupBy("person_id", "business_unit_id").agg(F.bit_or(held).alias("here"))
    anywhere = F.bit_or("here").over(Window.partitionBy("person_id"))
    months = F.explode(F.array(*(F.struct(F.lit(start).alias("month_start"), F.lit(1 << k).cast("long").alias("first"), F.lit(2 << k).cast("long").alias("last"))
                                 for k, start in enumerate(starts[:-1]))))

    def at(mask: str, bit: str) -> Column:
        return F.col(mask).bitwiseAND(F.col(f"month.{bit}")) != 0

    opening, closing = at("here", "first"), at("here", "last")
    return people.withColumn("anywhere", anywhere).withColumn("month", months).filter(opening | closing).groupBy(
        F.col("month.month_start").alias("month_start"), "business_unit_id").agg(
        F.count_if(opening).alias("opening"),
        F.count_if(~opening & closing & ~at("anywhere", "first")).alias("joined"),
        F.count_if(~opening & closing & at("anywhere", "first")).alias("moved_in"),
        F.count_if(opening & ~closing & at("anywhere", "last")).alias("moved_out"),
        F.count_if(opening & ~closing & ~at("anywhere", "last")).alias("departed"),
        F.count_if(closing).alias("closing"))
