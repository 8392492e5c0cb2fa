"""Assignment phasing: split each employee's plan year into phases.

A phase is a stretch of the plan year over which the person's state is
constant: business unit, FTE, contract, department, salary, management tier
and bonus target. The report gives each phase's corrected start and end, the
calendar days present and the salary restated in the currency of the
person's current assignment.

Pipeline (each step is one public function, and each is a DataFrame):

1. ``phasing_inputs``: plan window, tier history, freeze tiers, cohort,
   bonus targets and the cohort's plan-window assignment versions.
2. ``changes``: one candidate row per change of any kind (an assignment
   version, a tier, a salary version, a target version), enriched with the
   whole state as it stood on that day.
3. ``merge_timeline``: distinct union, minus rows that start the day after
   termination or end before the plan.
4. ``timeline_context``: neighbouring dates, next reason, last ends.
5. ``correct_dates``: plan clamps and transfer rules on start and end.
6. ``first_per_state_phases``: valid rows, reduced to the first of each state.
7. ``close_phases``: final end date and days present.
8. ``attach_current_assignment``: current assignment, its currency and rate.
9. ``report_phases``: numbering and the campaign/debug filter, then the rate
   (the report numbers the re-keyed phases before it looks the rate up).

Physical plan. Every large join and every window is keyed by person (one
person's history is short), so after the enrichment the data stays hash-
partitioned by ``person_id``: the distinct union and the windows of steps 4
to 7 run without a further exchange. The four change sources are unioned
before enrichment, so each dimension is joined once, not four times. Tier
and target fan-outs are pre-reduced to what the output can distinguish.
The number of partitions follows the size of the extracts, so a task sorts a
bounded number of rows. Reference tables (organisations, labels, rates) are small and fixed-size;
Spark broadcasts them under its size threshold and AQE re-checks at runtime.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasekit.functions.dates import open_date, overlaps, presence_days, valid_on
from phasekit.operators.partitions import spread
from phasekit.operators.temporal import DEBUG, check_mode, keep_for_mode
from phasekit.plans import pay, profiles, workforce
from phasekit.plans.context import Plan, only_if_found, resolve_plan
from phasekit.sources.loads import materialize
from phasekit.sources.tables import Tables

TRANSFER_IN = "MIG"
TRANSFER_OUT = "MOG"

# Candidate sources of the timeline.
ASSIGNMENT = "assignment"
SITUATION = "situation"
SALARY = "salary"
TARGET = "target"

# The timeline row, in report order.
TIMELINE_COLUMNS = (
    "person_number", "person_id", "assignment_id", "last_name", "first_name",
    "effective_start_date", "effective_end_date", "bu_name", "bu_id", "fte",
    "department_name", "contract", "situation", "freeze_situation", "reason_code",
    "target_rate", "salary_amount", "currency", "actual_termination_date",
)
# Columns that define a phase's state.
STATE = ("person_id", "bu_name", "fte", "contract", "department_name", "salary_amount", "situation", "target_rate")
# Every timeline column but the person and the two dates: the tie-breakers
# that make each window order total, hence the result deterministic.
REST = tuple(c for c in TIMELINE_COLUMNS if c not in ("person_id", "effective_start_date", "effective_end_date"))

REPORT_COLUMNS = (
    "person_number", "person_id", "assignment_id", "assignment_number", "last_name", "first_name",
    "bu_name", "bu_id", "fte", "contract", "department_name", "situation", "freeze_situation",
    "reason_code", "salary_amount_converted", "currency", "last_currency_for_assignment",
    "target_rate", "effective_start_date_corrected", "effective_end_date_adjusted",
    "presence_days", "freeze_date", "row_num",
)


@dataclasses.dataclass(frozen=True)
class PhasingParams:
    """Run parameters. Unset cohort filters select everyone.

    ``rules`` picks the closing rules: ``"v5"`` (current) or ``"v4"`` (older:
    no stretch of superseded phases, open last phases end at year end).

    ``targets`` picks how rows other than target changes read the bonus
    target: ``"overlap"`` attaches every target of the person that touches
    the plan window; ``"at_start"`` only the targets in force on the row's
    start.

    ``settings``, if given, must have a row for the run to cover anyone.
    """

    plan_name: str | None = None
    period_name: str | None = None
    business_units: Sequence[int] | None = None
    situation_groups: Sequence[str] | None = None
    person_pattern: str | None = "%"
    mode: str = DEBUG
    rules: str = "v5"
    targets: str = "overlap"
    settings: DataFrame | None = None


@dataclasses.dataclass
class PhasingInputs:
    tables: Tables
    plan: Plan
    params: PhasingParams
    history: DataFrame
    freeze: DataFrame
    cohort: DataFrame
    targets: DataFrame
    versions: DataFrame
    salaries: DataFrame
    #: Rows of the extracts whose changes make up the timeline.
    rows: int


def phasing_inputs(tables: Tables, params: PhasingParams = PhasingParams()) -> PhasingInputs:
    """Resolves the plan and builds the shared inputs of a run (step 1)."""
    check_mode(params.mode)
    if params.rules not in ("v5", "v4"):
        raise ValueError(f"unknown closing rules {params.rules!r}")
    if params.targets not in ("overlap", "at_start"):
        raise ValueError(f"unknown target join {params.targets!r}")
    plan = resolve_plan(tables, params.plan_name, params.period_name)
    # Each input below is read by several of the four change sources and by
    # the enrichment joins. Written to the shared folder, its de-duplication
    # shuffle and semi-joins run once, not once per reader. Spark's cache would
    # do so too, but it knows tables by their path alone and would serve the
    # next run old rows after an extract is replaced.
    history = materialize(profiles.situation_history(tables, plan), "history")
    freeze = profiles.freeze_situation(history)
    cohort = materialize(
        workforce.select_cohort(tables, freeze, params.business_units, params.situation_groups,
                                params.person_pattern, params.settings), "cohort"
    )
    targets = materialize(
        pay.target_rate_history(tables).filter(overlaps("start_date", "end_date", plan.start, plan.end)), "targets"
    )
    versions = materialize(workforce.plan_versions(tables, plan, cohort.select("person_id", "assignment_id")), "versions")
    salaries = materialize(
        pay.salaries_in_window(tables, plan, paid_only=True).select("person_id", "assignment_id", "date_from", "date_to", "salary_amount", "currency_code"), "salaries"
    )
    rows = tables.count_rows("assignment_versions", "salary_history", "element_entries", "profile_items")
    return PhasingInputs(tables, plan, params, history, freeze, cohort, targets, versions, salaries, rows)


def _anchor_columns(src: str, t: Column, t_end: Column, situation=None, amount=None, currency=None, target=None):
    """Columns of one candidate ("anchor") row: its source, the assignment
    version it belongs to, its start ``t`` and end, and its own value."""
    return [
        F.lit(src).alias("src"),
        "person_id", "assignment_id", "business_unit_id", "organization_id", "contract_type",
        "fte", "reason_code", "actual_termination_date",
        t.alias("t"), t_end.alias("t_end"),
        (situation if situation is not None else F.lit(None).cast("string")).alias("own_situation"),
        (amount if amount is not None else F.lit(None).cast("decimal(18,2)")).alias("own_amount"),
        (currency if currency is not None else F.lit(None).cast("string")).alias("own_currency"),
        (target if target is not None else F.lit(None).cast("string")).alias("own_target"),
    ]


def _version_at(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Each event (person_id, t, ...) with the person's plan-window versions
    valid on ``t``; events without one are dropped."""
    v = versions.select(
        F.col("person_id").alias("v_person_id"), "assignment_id", "business_unit_id", "organization_id",
        "contract_type", "fte", "reason_code", "actual_termination_date",
        F.col("effective_start_date").alias("v_start"), F.col("effective_end_date").alias("v_end"),
    )
    return events.join(
        v,
        (F.col("person_id") == F.col("v_person_id")) & valid_on(F.col("ev_t"), "v_start", "v_end"),
    )


def anchors(inputs: PhasingInputs) -> DataFrame:
    """The four candidate sources as one DataFrame of anchor rows."""
    plan, tables = inputs.plan, inputs.tables
    pe = F.lit(plan.end)
    v = inputs.versions

    by_assignment = v.select(*_anchor_columns(ASSIGNMENT, F.col("effective_start_date"), F.col("effective_end_date")))

    tiers = inputs.history.filter(F.col("situation_date") <= pe).select(
        "person_id", F.col("situation_date").alias("ev_t"), F.col("situation").alias("ev_situation")
    )
    by_situation = _version_at(tiers, v).select(
        *_anchor_columns(SITUATION, F.col("ev_t"), open_date(), situation=F.col("ev_situation"))
    )

    salaries = (
        inputs.salaries
        .select("person_id", F.col("date_from").alias("ev_t"), F.col("date_to").alias("ev_end"),
                F.col("salary_amount").alias("ev_amount"), F.col("currency_code").alias("ev_currency"))
    )
    by_salary = _version_at(salaries, v).select(
        *_anchor_columns(SALARY, F.col("ev_t"), F.col("ev_end"),
                         amount=F.col("ev_amount"), currency=F.col("ev_currency"))
    )

    targets = inputs.targets.select(
        "person_id", F.col("start_date").alias("ev_t"), F.col("end_date").alias("ev_end"),
        F.col("target_rate").alias("ev_target"),
    )
    by_target = _version_at(targets, v).select(
        *_anchor_columns(TARGET, F.col("ev_t"), F.col("ev_end"), target=F.col("ev_target"))
    )
    return by_assignment.unionByName(by_situation).unionByName(by_salary).unionByName(by_target)


def changes(inputs: PhasingInputs) -> DataFrame:
    """Candidate timeline rows of all four sources, each enriched with the
    state as it stood on its start ``t`` (step 2). Column ``src`` names the
    source.

    Enrichment per source, as the report defines it:

    * name: GLOBAL name valid on ``t``; required except for assignment rows;
    * tier: every tier dated on or before ``t`` (a tier row is its own);
    * salary: the version valid on ``t`` that touches the plan; target rows
      take every plan-window version of the assignment; salary rows their own;
    * target: every plan-window target of the person; target rows their own;
    * freeze tier, department, unit and contract label as of ``t``.
    """
    plan, tables = inputs.plan, inputs.tables
    t = F.col("t")
    src = F.col("src")
    a = anchors(inputs)

    sal = (
        inputs.salaries
        .select(F.col("person_id").alias("s_person_id"), F.col("assignment_id").alias("s_assignment_id"),
                F.col("date_from").alias("s_from"), F.col("date_to").alias("s_to"),
                F.col("salary_amount").alias("s_amount"), F.col("currency_code").alias("s_currency"))
    )
    with_salary = a.join(
        sal,
        (F.col("person_id") == F.col("s_person_id")) & (F.col("assignment_id") == F.col("s_assignment_id"))
        & (((src != SALARY) & (src != TARGET) & valid_on(t, "s_from", "s_to")) | (src == TARGET)),
        "left",
    )

    people = (
        tables.get("persons").filter(valid_on(F.lit(plan.freeze), "effective_start_date", "effective_end_date"))
        .select(F.col("person_id").alias("p_person_id"), "person_number").distinct()
    )
    names = workforce.global_names(tables).select(
        F.col("person_id").alias("n_person_id"), "first_name", "last_name",
        F.col("effective_start_date").alias("n_start"), F.col("effective_end_date").alias("n_end"),
    )
    tier_firsts = inputs.history.groupBy("person_id", "situation").agg(
        F.min("situation_date").alias("h_first")
    ).select(F.col("person_id").alias("h_person_id"), F.col("situation").alias("h_situation"), "h_first")
    if inputs.params.targets == "overlap":
        plan_targets = (
            inputs.targets
            .select(F.col("person_id").alias("g_person_id"), F.col("target_rate").alias("g_target"))
            .distinct()
        )
        target_match = F.lit(True)
    else:
        plan_targets = inputs.targets.select(
            F.col("person_id").alias("g_person_id"), F.col("target_rate").alias("g_target"),
            F.col("start_date").alias("g_start"), F.col("end_date").alias("g_end"),
        )
        target_match = valid_on(t, "g_start", "g_end")
    freeze = inputs.freeze.select(F.col("person_id").alias("f_person_id"), "freeze_situation").distinct()

    enriched = (
        spread(with_salary, "person_id", inputs.rows)
        .join(people, F.col("person_id") == F.col("p_person_id"))
        .join(names, (F.col("person_id") == F.col("n_person_id")) & valid_on(t, "n_start", "n_end"), "left")
        .filter((src == ASSIGNMENT) | F.col("n_start").isNotNull())
        .join(tier_firsts,
              (F.col("person_id") == F.col("h_person_id")) & (F.col("h_first") <= t) & (src != SITUATION), "left")
        .join(plan_targets, (F.col("person_id") == F.col("g_person_id")) & (src != TARGET) & target_match, "left")
        .join(freeze, F.col("person_id") == F.col("f_person_id"), "left")
    )
    enriched = workforce.add_org_labels(enriched, tables, t)
    own = {SITUATION: "own_situation", SALARY: "own_amount", TARGET: "own_target"}
    return only_if_found(enriched.select(
        "src", "person_number", "person_id", "assignment_id", "last_name", "first_name",
        t.alias("effective_start_date"), F.col("t_end").alias("effective_end_date"),
        "bu_name", F.col("business_unit_id").alias("bu_id"), "fte", "department_name",
        F.col("contract_label").alias("contract"),
        F.when(src == SITUATION, F.col(own[SITUATION])).otherwise(F.col("h_situation")).alias("situation"),
        "freeze_situation", "reason_code",
        F.when(src == TARGET, F.col(own[TARGET])).otherwise(F.col("g_target")).alias("target_rate"),
        F.when(src == SALARY, F.col(own[SALARY])).otherwise(F.col("s_amount")).alias("salary_amount"),
        F.when(src == SALARY, F.col("own_currency")).otherwise(F.col("s_currency")).alias("currency"),
        "actual_termination_date",
    ), inputs.plan)


def merge_timeline(inputs: PhasingInputs, changed: DataFrame | None = None) -> DataFrame:
    """Distinct union of the candidate rows (step 3), without rows that start
    the day after termination or end before the plan start."""
    changed = changes(inputs) if changed is None else changed
    term = F.col("actual_termination_date")
    merged = changed.select(*TIMELINE_COLUMNS).distinct()
    return merged.filter(
        (term.isNull() | (F.date_add(term, 1) != F.col("effective_start_date")))
        & (F.col("effective_end_date") >= F.lit(inputs.plan.start))
    )


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _desc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in cols]


def _neighbour_order() -> list[Column]:
    return _asc(("effective_start_date", "effective_end_date") + REST)


def _last_end_order() -> list[Column]:
    return [F.col("effective_start_date").asc(), F.col("effective_end_date").desc()]

PHASE_ORDER_COLUMNS = ("effective_start_date_corrected", "effective_end_date_corrected",
                       "effective_start_date", "effective_end_date") + REST


def timeline_context(merged: DataFrame) -> DataFrame:
    """Adds previous end, next start, next reason, and the last end of the
    row's state and of its assignment (step 4)."""
    by_person = Window.partitionBy("person_id").orderBy(*_neighbour_order())
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    by_state = Window.partitionBy(*STATE).orderBy(*_last_end_order()).rowsBetween(*whole)
    by_assignment = Window.partitionBy("person_id", "assignment_id").orderBy(*_last_end_order()).rowsBetween(*whole)
    return merged.withColumns({
        "prev_end_date": F.lag("effective_end_date").over(by_person),
        "next_start_date": F.lead("effective_start_date").over(by_person),
        "next_reason_code": F.lead("reason_code").over(by_person),
        "last_end_of_state": F.last("effective_end_date").over(by_state),
        "last_end_of_assignment": F.last("effective_end_date").over(by_assignment),
    })


def correct_dates(context: DataFrame, plan: Plan) -> DataFrame:
    """Corrected start and end of every timeline row (step 5).

    Start: clamp to the plan start; a transfer in during the first quarter,
    without freeze tier, starts the day after the previous row ends, or at the
    year start when there is none. End: close open rows at the next change or
    the year end, stretch a late transfer out to the year end, and close
    overlapping rows. In each list the first matching rule wins.
    """
    ps, pe = F.lit(plan.start), F.lit(plan.end)
    eoy, boy = F.lit(plan.year_end), F.lit(plan.year_start)
    q1e, q3e = F.lit(plan.q1_end), F.lit(plan.q3_end)
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    nxt, prev_end = F.col("next_start_date"), F.col("prev_end_date")
    sit, fsit = F.col("situation"), F.col("freeze_situation")
    term = F.col("actual_termination_date")
    is_open = end == open_date()
    transfer_in_q1 = fsit.isNull() & (F.col("reason_code") == TRANSFER_IN) & (start <= q1e)

    start_c = (
        F.when(start < ps, ps)
        .when(start > pe, open_date())
        .when(transfer_in_q1 & prev_end.isNotNull(), F.date_add(prev_end, 1))
        .when(transfer_in_q1, boy)
        .otherwise(start)
    )
    end_c = (
        F.when(is_open & nxt.isNull() & fsit.isNotNull() & sit.isNotNull() & (fsit == sit), eoy)
        .when(is_open & nxt.isNotNull(), F.date_sub(nxt, 1))
        .when((end > pe) & is_open, eoy)
        .when(end > pe, ps)
        .when(end < ps, open_date())
        .when(fsit.isNull() & (F.col("next_reason_code") == TRANSFER_OUT) & (end > F.date_add(q3e, 1)), eoy)
        .when(fsit.isNotNull() & (F.date_sub(nxt, 1) == term), term)
        .when(end > nxt, F.date_sub(nxt, 1))
        .when(end.isNull(), F.date_sub(nxt, 1))
        .otherwise(end)
    )
    return context.withColumns({
        "effective_start_date_corrected": start_c,
        "effective_end_date_corrected": end_c,
        "actual_termination_date": F.coalesce(term, open_date()),
    })


def first_per_state_phases(corrected: DataFrame, plan: Plan) -> DataFrame:
    """Rows that start before termination and end on or after the plan start,
    reduced to the earliest row of each state (step 6). A return to an
    earlier state is not a new phase."""
    valid = corrected.filter(
        (F.col("effective_start_date_corrected") < F.col("actual_termination_date"))
        & (F.col("effective_end_date_corrected") >= F.lit(plan.start))
    )
    w = Window.partitionBy(*STATE).orderBy(*_asc(PHASE_ORDER_COLUMNS))
    return valid.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def close_phases(phases: DataFrame, plan: Plan, rules: str = "v5") -> DataFrame:
    """Final end date of each phase and the days present (step 7).

    v5 rules, first match wins: a year-end phase stays; a phase ending at the
    termination keeps that end when the person has a tier, or when both this
    phase and the next one have a later change; other leavers run to the year
    end; a phase whose assignment and state are both still open runs to the
    year end; otherwise the phase ends the day before the next one starts.
    v4 rules test only this phase's next change for leavers, have no open-
    state stretch, and end the last phase at the year end.
    """
    eoy = F.lit(plan.year_end)
    w = Window.partitionBy("person_id").orderBy(*_asc(PHASE_ORDER_COLUMNS))
    end_c, term = F.col("effective_end_date_corrected"), F.col("actual_termination_date")
    next_start_c = F.lead("effective_start_date_corrected").over(w)
    then_next = F.lead("next_start_date").over(w)
    leaver_end = (end_c == term) & (term != open_date())
    no_tier = F.col("situation").isNull()
    day_before_next = F.date_sub(next_start_c, 1)

    rule = F.when(end_c == eoy, eoy).when(leaver_end & F.col("situation").isNotNull(), end_c)
    if rules == "v5":
        rule = (
            rule.when(leaver_end & no_tier & F.col("next_start_date").isNotNull() & then_next.isNotNull(), end_c)
            .when(leaver_end & no_tier, eoy)
            .when((F.col("last_end_of_assignment") == open_date())
                  & (F.col("last_end_of_assignment") == F.col("last_end_of_state")), eoy)
            .otherwise(day_before_next)
        )
    else:
        rule = (
            rule.when(leaver_end & no_tier & F.col("next_start_date").isNotNull(), end_c)
            .when(leaver_end & no_tier, eoy)
            .when(next_start_c.isNull(), eoy)
            .otherwise(day_before_next)
        )
    closed = phases.withColumn("effective_end_date_adjusted", rule)
    return closed.withColumn(
        "presence_days", presence_days("effective_start_date_corrected", "effective_end_date_adjusted")
    )


def rekey_to_current(closed: DataFrame, inputs: PhasingInputs) -> DataFrame:
    """Re-keys each phase to the person's current assignment in the phase's
    unit, with that assignment's number, start (``c_start``) and latest
    salary currency. Phases without one are dropped; the phase's own
    assignment stays as ``phase_assignment_id``.

    The person and assignment columns of the result are the current
    assignment's, so the result stays hash-partitioned on them: numbering
    the phases per (person, assignment) afterwards needs no exchange.
    """
    tables, plan = inputs.tables, inputs.plan
    current = workforce.cohort_current_assignment(tables, plan, inputs.cohort).select(
        F.col("person_id").alias("c_person_id"), F.col("business_unit_id").alias("c_bu_id"),
        F.col("assignment_id").alias("c_assignment_id"), "assignment_number",
        F.col("effective_start_date").alias("c_start"),
    )
    last_currency = pay.last_currency_for_assignment(tables).select(
        F.col("person_id").alias("l_person_id"), F.col("assignment_id").alias("l_assignment_id"),
        F.col("currency_code").alias("last_currency_for_assignment"),
    )
    rekeyed = (
        closed.withColumnRenamed("assignment_id", "phase_assignment_id")
        .join(current, (F.col("person_id") == F.col("c_person_id")) & (F.col("bu_id") == F.col("c_bu_id")))
        .join(last_currency,
              (F.col("c_person_id") == F.col("l_person_id")) & (F.col("c_assignment_id") == F.col("l_assignment_id")),
              "left")
    )
    # person_id equals c_person_id after the inner join; keep the current
    # side's columns, on which the left join above partitioned the rows.
    return rekeyed.drop("person_id", "c_bu_id", "l_person_id", "l_assignment_id").withColumnsRenamed(
        {"c_person_id": "person_id", "c_assignment_id": "assignment_id"}
    )


def convert_to_last_currency(rekeyed: DataFrame, tables: Tables) -> DataFrame:
    """Adds the corporate rate from the phase's salary currency to the
    current assignment's latest currency on the current assignment's start
    date, and the salary restated with it.

    The rate table is fixed-size reference data: Spark broadcasts it under
    its size threshold (AQE re-checks the real size) and otherwise shuffles
    both sides on (currency pair, day), where AQE splits a day that holds
    many rows. It is the last join of the report, so phases are not moved
    again afterwards.
    """
    converted = pay.with_conversion_rate(
        rekeyed, pay.corporate_rates(tables), "currency", "last_currency_for_assignment", "c_start"
    )
    return converted.withColumn("salary_amount_converted", F.col("salary_amount") * F.col("conversion_rate"))


def attach_current_assignment(closed: DataFrame, inputs: PhasingInputs) -> DataFrame:
    """Re-keys each closed phase to the person's current assignment in the
    phase's unit, with that assignment's latest salary currency and the
    corporate rate on its start date (step 8). Phases without one are
    dropped."""
    return convert_to_last_currency(rekey_to_current(closed, inputs), inputs.tables)


def number_phases(rekeyed: DataFrame, plan: Plan) -> DataFrame:
    """``row_num``: 1 for each (current) assignment's newest phase."""
    order = [
        F.col("effective_start_date_corrected").desc_nulls_first(),
        F.col("effective_end_date_corrected").desc_nulls_first(),
        F.col("effective_start_date").desc_nulls_first(),
        F.col("effective_end_date").desc_nulls_first(),
    ] + _desc(tuple("phase_assignment_id" if c == "assignment_id" else c for c in REST)) + [
        # A current assignment can carry two numbers, or two latest
        # currencies: the order stays total over them.
        F.col("last_currency_for_assignment").asc_nulls_last(),
        F.col("assignment_number").asc_nulls_last(),
        F.col("c_start").asc_nulls_last(),
    ]
    w = Window.partitionBy("person_id", "assignment_id").orderBy(*order)
    return rekeyed.withColumns({
        "row_num": F.row_number().over(w),
        "freeze_date": F.lit(plan.freeze),
    })


def build_phases(inputs: PhasingInputs) -> dict[str, DataFrame]:
    """Every stage of a run, by name, for inspection or reuse."""
    plan = inputs.plan
    changed = changes(inputs)
    merged = materialize(merge_timeline(inputs, changed), "timeline")
    context = timeline_context(spread(merged, "person_id", inputs.rows))
    corrected = correct_dates(context, plan)
    first = first_per_state_phases(corrected, plan)
    closed = close_phases(first, plan, inputs.params.rules)
    rekeyed = rekey_to_current(closed, inputs)
    attached = convert_to_last_currency(rekeyed, inputs.tables)
    # Numbering and the mode filter read no rate, so they run before the
    # rate join, while the phases are still partitioned by person.
    numbered = number_phases(rekeyed, plan)
    report = convert_to_last_currency(keep_for_mode(numbered, inputs.params.mode), inputs.tables).select(
        *REPORT_COLUMNS
    )
    return {
        "changes": changed, "merge_timeline": merged, "timeline_context": context,
        "correct_dates": corrected, "first_per_state_phases": first, "close_phases": closed,
        "attach_current_assignment": attached, "report": report,
    }


def report_phases(tables: Tables, params: PhasingParams = PhasingParams()) -> DataFrame:
    """The phasing report: 23 columns, one row per phase (or per past phase
    in campaign mode)."""
    return build_phases(phasing_inputs(tables, params))["report"]

