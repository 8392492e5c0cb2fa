"""Talent-profile reports: management tiers and profile items by category.

Tiers ("situations") are stored in profile items of a few sections, in two
dated slots per item. Which section feeds which slot is decided by the
sections' French labels, looked up in ``code_labels`` rather than hard-coded
ids, so a run survives ids that differ between environments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasekit.operators.temporal import flag_latest, unpivot_slots
from phasekit.plans.context import Plan, only_if_found
from phasekit.sources.tables import Tables

LABEL_LANGUAGE = "F"
REPORT_LANGUAGE = "US"

# French section labels: slot 1 is read in the two management-circle sections,
# slot 2 in the group circle and the identified-staff section.
SLOT1_SECTIONS = ("Cercle dirigeants Groupe", "Cercle dirigeants Entités")
SLOT2_SECTIONS = ("Cercle dirigeants Groupe", "Personnel identifié")
TIER_SECTIONS = ("Cercle dirigeants Groupe", "Cercle dirigeants Entités", "Personnel identifié")

# English section labels of the two item reports.
ABSENCE_SECTION = "Absences"
CIRCLE_SECTION = "Management Circle Group"

CATEGORY_PREFIX = "ACCOMPLISHMENT_"


def section_labels(tables: Tables, language: str = LABEL_LANGUAGE) -> DataFrame:
    """(section id as digits, label) of every profile section in a language."""
    return tables.raw("code_labels").filter(
        (F.col("lookup_type") == "PROFILE_SECTION") & (F.col("language") == language)
    ).select(F.col("lookup_code").alias("section_code"), F.col("meaning").alias("section_label"))


def labelled_content_types(tables: Tables, language: str = LABEL_LANGUAGE) -> DataFrame:
    """Content-type codes (digits) that carry a label in ``language``."""
    return tables.raw("code_labels").filter(
        (F.col("lookup_type") == "CONTENT_TYPE") & (F.col("language") == language)
    ).select(F.col("lookup_code").alias("content_code")).distinct()


# The profile-item columns the tier reports read; equal item ids are whole
# copies, so the distinct values of these columns are the distinct items.
TIER_ITEM_COLUMNS = ["profile_item_id", "profile_id", "content_type_id", "section_id",
                     "attribute1", "attribute2", "attribute_date1", "attribute_date2"]


def tier_items(tables: Tables) -> DataFrame:
    """Distinct profile items, without their free-text columns."""
    return tables.narrow("profile_items", TIER_ITEM_COLUMNS)


def tier_slots_unpivot(tables: Tables) -> DataFrame:
    """One row per filled (tier, date) slot of every distinct profile item."""
    items = tier_items(tables)
    return unpivot_slots(
        items,
        ["profile_item_id", "profile_id", "section_id"],
        [(1, "attribute1", "attribute_date1"), (2, "attribute2", "attribute_date2")],
        value="situation",
        date="situation_date",
    ).select("profile_item_id", "profile_id", "section_id", F.col("slot").cast("int"),
             "situation", "situation_date")


def situation_history(tables: Tables, plan: Plan) -> DataFrame:
    """Dated tiers per person up to the freeze date, the latest flagged.

    Columns: person_id, situation, situation_date, is_latest.
    """
    items = tier_items(tables)
    profiles = tables.raw("talent_profiles").select("profile_id", "person_id")
    labels = section_labels(tables)
    content = labelled_content_types(tables)

    eligible = (
        items.join(content, F.col("content_type_id").cast("string") == F.col("content_code"), "left_semi")
        .join(labels, F.col("section_id").cast("string") == F.col("section_code"), "left")
    )
    slots = unpivot_slots(
        eligible,
        ["profile_id"],
        [(1, "attribute1", "attribute_date1"), (2, "attribute2", "attribute_date2")],
        value="situation",
        date="situation_date",
        extra={1: F.col("section_label").isin(list(SLOT1_SECTIONS)),
               2: F.col("section_label").isin(list(SLOT2_SECTIONS))},
    ).filter(F.col("slot_ok") & (F.col("situation_date") <= F.lit(plan.freeze)))

    dated = (
        slots.join(profiles, "profile_id")
        .select("person_id", "situation", "situation_date")
        .distinct()
    )
    return only_if_found(flag_latest(dated, ["person_id"], "situation_date"), plan)


def freeze_situation(history: DataFrame) -> DataFrame:
    """Each person's tiers on their latest dated entry up to the freeze date."""
    return (
        history.filter(F.col("is_latest") == "Y")
        .select("person_id", F.col("situation").alias("freeze_situation"), "situation_date")
        .distinct()
    )


def tier_sections(tables: Tables) -> DataFrame:
    """Codes of the sections that hold tiers."""
    return section_labels(tables).filter(F.col("section_label").isin(list(TIER_SECTIONS))).select("section_code")


def situation_pick(tables: Tables, plan: Plan) -> DataFrame:
    """Older tier rule, one tier per item: slot 2 when dated by the freeze date,
    else slot 1 when dated by it and slot 2 is undated, else none."""
    fz = F.lit(plan.freeze)
    items = tier_items(tables)
    profiles = tables.raw("talent_profiles").select("profile_id", "person_id")
    picked = (
        items.join(tier_sections(tables),
                   F.col("section_id").cast("string") == F.col("section_code"), "left_semi")
        .join(profiles, "profile_id")
    )
    use2 = F.col("attribute_date2") <= fz
    use1 = (F.col("attribute_date1") <= fz) & F.col("attribute_date2").isNull()
    return only_if_found(picked.select(
        "profile_item_id",
        "person_id",
        F.when(use2, F.col("attribute2")).when(use1, F.col("attribute1")).alias("situation"),
        F.when(use2, F.col("attribute_date2")).when(use1, F.col("attribute_date1")).alias("situation_date"),
    ), plan)


ITEM_COLUMNS = ("profile_item_id", "content_type_id", "section_id", "attribute_category",
                "attribute1", "attribute2", "attribute_date1", "attribute_date2", "comments")


def profile_items_of_categories(
    tables: Tables,
    categories: DataFrame,
    people: Sequence[int] | None = None,
    columns: Sequence[str] = ITEM_COLUMNS,
) -> DataFrame:
    """Items of the given categories for each profile, one all-NULL item row
    for a profile without any; people without a profile give no rows.

    ``categories`` has one column, ``category``. Items are not de-duplicated:
    a repeated item row repeats.
    """
    profiles = tables.raw("talent_profiles").select("profile_id", "person_id")
    if people is not None:
        profiles = profiles.filter(F.col("person_id").isin(list(people)))
    items = (
        tables.raw("profile_items")
        .join(categories, F.col("attribute_category") == F.col("category"), "left_semi")
        .withColumnRenamed("profile_id", "item_profile_id")
    )
    joined = profiles.join(items, F.col("profile_id") == F.col("item_profile_id"), "left")
    return joined.select("person_id", "profile_id", *columns)


def report_profile_items(
    tables: Tables, category: str | None = None, people: Sequence[int] | None = None
) -> DataFrame:
    """Profile items of one category (exact text) for a set of people.

    Without a category, the absence section's category is used.
    """
    if category is None:
        cats = section_categories(tables, ABSENCE_SECTION)
    else:
        cats = tables.spark.createDataFrame([(category,)], "category string")
    return profile_items_of_categories(
        tables, cats, people, [c for c in ITEM_COLUMNS if c != "content_type_id"]
    )


def section_categories(tables: Tables, label: str) -> DataFrame:
    """Item categories of the sections whose English label is ``label``."""
    return (
        section_labels(tables, REPORT_LANGUAGE)
        .filter(F.col("section_label") == label)
        .select(F.concat(F.lit(CATEGORY_PREFIX), F.col("section_code")).alias("category"))
        .distinct()
    )


def report_absence_items(tables: Tables) -> DataFrame:
    """Absence-section items of every profile."""
    return profile_items_of_categories(tables, section_categories(tables, ABSENCE_SECTION))


def report_circle_items(tables: Tables) -> DataFrame:
    """Management-circle items of every profile."""
    return profile_items_of_categories(tables, section_categories(tables, CIRCLE_SECTION))
