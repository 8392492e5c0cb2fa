"""Configuration catalogues: custom fields and payroll formulas.

Both read small, fixed-size configuration tables, so their plans are a few
narrow stages; the custom-field report ends in one range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasekit.functions.dates import day_month_year
from phasekit.sources.tables import Tables

GLOBAL_CONTEXT = "Global Data Elements"

BRANCH_COLUMNS = ("application_id", "flexfield_code", "context_code", "segment_code", "column_name",
                  "value_set_code", "value_data_type", "required_flag")
SEGMENT_COLUMNS = ("segment_code", "segment_identifier", "column_name", "value_set_code",
                   "value_data_type", "required_flag", "last_updated_by", "last_update_date")
REPORT_COLUMNS = ("branch", "application_id", "flexfield_code", "flexfield_name", "table_name",
                  "context_code") + SEGMENT_COLUMNS
CONTEXT_KEY = ["application_id", "flexfield_code", "context_code"]


def eligible_segments(tables: Tables) -> DataFrame:
    """Rows of descriptive field sets with a descriptive usage on a base table.

    Rows are kept as delivered: a repeated input row repeats in the reports.
    """
    return tables.raw("flex_segments").filter(
        (F.col("flexfield_type") == "DFF") & (F.col("usage_type") == "D") & (F.col("table_type") == "BASE")
    )


def writable_segment() -> Column:
    """A present, enabled segment that is not read-only (flags compare exactly)."""
    return (
        F.col("segment_code").isNotNull()
        & (F.col("enabled_flag") == "Y")
        & (F.coalesce(F.col("read_only_flag"), F.lit("N")) != "Y")
    )


def _context_rows(tables: Tables, columns: tuple[str, ...]) -> DataFrame:
    enabled = eligible_segments(tables).filter(F.col("context_enabled_flag") == "Y")
    with_segments = enabled.filter(writable_segment())
    header_cols = [c for c in columns if c not in SEGMENT_COLUMNS and c not in CONTEXT_KEY and c != "branch"]
    contexts = (
        enabled.groupBy(*CONTEXT_KEY).agg(*[F.min(c).alias(c) for c in header_cols])
        if header_cols else enabled.select(*CONTEXT_KEY).distinct()
    )
    empty = contexts.join(with_segments.select(*CONTEXT_KEY).distinct(), CONTEXT_KEY, "left_anti")
    schema = dict(enabled.dtypes)
    empty = empty.select(*[
        F.col(c) if c not in SEGMENT_COLUMNS else F.lit(None).cast(schema[c]).alias(c)
        for c in columns if c != "branch"
    ])
    return with_segments.select(*[c for c in columns if c != "branch"]).unionByName(empty)


def custom_fields_context_branch(tables: Tables) -> DataFrame:
    """Enabled contexts with their writable segments, or one empty row each."""
    return _context_rows(tables, BRANCH_COLUMNS)


def _global_rows(tables: Tables, columns: tuple[str, ...]) -> DataFrame:
    return eligible_segments(tables).filter(
        (F.col("context_code") == GLOBAL_CONTEXT) & writable_segment() & F.col("value_set_code").isNotNull()
    ).select(*[c for c in columns if c != "branch"])


def custom_fields_global_branch(tables: Tables) -> DataFrame:
    """Writable global-context segments that have a value set."""
    return _global_rows(tables, BRANCH_COLUMNS)


def report_custom_fields(tables: Tables) -> DataFrame:
    """Both branches with their duplicates, sorted by field set and context."""
    context = _context_rows(tables, REPORT_COLUMNS).withColumn("branch", F.lit("CONTEXT"))
    glob = _global_rows(tables, REPORT_COLUMNS).withColumn("branch", F.lit("GLOBAL"))
    return (
        context.unionByName(glob)
        .select(*REPORT_COLUMNS)
        .orderBy(F.col("flexfield_code").asc_nulls_last(), F.col("context_code").asc_nulls_last())
    )


def report_formulas(tables: Tables) -> DataFrame:
    """Every formula version and type-name translation, dates as day-month-year."""
    f = tables.raw("formulas")
    return f.select(
        "formula_id", "formula_type_id", "formula_type_name", "language", "base_formula_name",
        "formula_name", "description", "edit_status", "formula_text", "compile_flag",
        "legislation_code", "created_by",
        day_month_year("creation_date").alias("creation_date_text"),
        "last_updated_by",
        day_month_year("last_update_date").alias("last_update_date_text"),
        day_month_year("effective_start_date").alias("effective_start_text"),
        day_month_year("effective_end_date").alias("effective_end_text"),
    )
