"""Declared schemas of the workforce and compensation extracts.

Every table is read with its schema instead of inferring one, so a file whose
columns drift fails at read time rather than producing silently different
types further down a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "comp_plans": _schema(
        ("plan_id", _L), ("language", _S), ("plan_name", _S), ("period_name", _S),
        ("start_date", _D), ("end_date", _D), ("freeze_date", _D),
    ),
    "organizations": _schema(
        ("org_id", _L), ("org_type", _S), ("name", _S),
        ("effective_start_date", _D), ("effective_end_date", _D),
    ),
    "code_labels": _schema(
        ("lookup_type", _S), ("lookup_code", _S), ("language", _S), ("meaning", _S),
    ),
    "currency_rates": _schema(
        ("from_currency", _S), ("to_currency", _S), ("conversion_type", _S),
        ("conversion_date", _D), ("conversion_rate", T.DecimalType(18, 10)),
    ),
    "flex_segments": _schema(
        ("application_id", _L), ("flexfield_code", _S), ("flexfield_name", _S),
        ("flexfield_type", _S), ("deployment_status", _S), ("usage_type", _S),
        ("table_type", _S), ("table_name", _S), ("context_code", _S),
        ("context_enabled_flag", _S), ("segment_code", _S), ("segment_identifier", _S),
        ("column_name", _S), ("value_set_code", _S), ("value_data_type", _S),
        ("required_flag", _S), ("enabled_flag", _S), ("read_only_flag", _S),
        ("last_updated_by", _S), ("last_update_date", _TS),
    ),
    "formulas": _schema(
        ("formula_id", _L), ("formula_type_id", _L), ("language", _S),
        ("formula_type_name", _S), ("base_formula_name", _S), ("formula_name", _S),
        ("description", _S), ("edit_status", _S), ("formula_text", _S),
        ("compile_flag", _S), ("legislation_code", _S), ("created_by", _S),
        ("creation_date", _TS), ("last_updated_by", _S), ("last_update_date", _TS),
        ("effective_start_date", _D), ("effective_end_date", _D),
    ),
    "persons": _schema(
        ("person_id", _L), ("person_number", _S), ("name_type", _S),
        ("first_name", _S), ("last_name", _S),
        ("effective_start_date", _D), ("effective_end_date", _D),
    ),
    "assignment_versions": _schema(
        ("assignment_id", _L), ("person_id", _L), ("assignment_number", _S),
        ("assignment_type", _S), ("assignment_status_type", _S),
        ("business_unit_id", _L), ("organization_id", _L), ("contract_type", _S),
        ("fte", T.DecimalType(9, 4)), ("reason_code", _S),
        ("period_of_service_id", _L), ("actual_termination_date", _D),
        ("effective_start_date", _D), ("effective_end_date", _D),
        ("last_update_date", _TS),
    ),
    "salary_history": _schema(
        ("salary_id", _L), ("person_id", _L), ("assignment_id", _L),
        ("assignment_type", _S), ("date_from", _D), ("date_to", _D),
        ("salary_amount", T.DecimalType(18, 2)), ("currency_code", _S),
        ("salary_reason_code", _S), ("last_update_date", _TS),
    ),
    "element_entries": _schema(
        ("element_entry_id", _L), ("person_id", _L), ("assignment_id", _L),
        ("element_name", _S), ("input_name", _S), ("screen_entry_value", _S),
        ("effective_start_date", _D), ("entry_start_date", _D), ("entry_end_date", _D),
        ("value_start_date", _D), ("value_end_date", _D),
    ),
    "talent_profiles": _schema(
        ("profile_id", _L), ("person_id", _L), ("profile_status", _S),
    ),
    "profile_items": _schema(
        ("profile_item_id", _L), ("profile_id", _L), ("content_type_id", _L),
        ("section_id", _L), ("attribute_category", _S), ("attribute1", _S),
        ("attribute2", _S), ("attribute_date1", _D), ("attribute_date2", _D),
        ("comments", _S),
    ),
}

# Tables whose extracts may carry re-sent copies of a row. The others are
# delivered with every row once, so reading them needs no de-duplication.
MAY_REPEAT_ROWS = frozenset(
    {"persons", "assignment_versions", "salary_history", "profile_items", "flex_segments"}
)

# Tables whose repeated rows are whole copies whenever one column is equal:
# de-duplicating on that column alone equals whole-row de-duplication, and
# lets Catalyst read only the columns a report uses.
COPY_KEY = {
    "salary_history": "salary_id",
    "profile_items": "profile_item_id",
}

# The column that closes the versions of a table and may be NULL while they are open.
OPEN_END_COLUMN = {
    "assignment_versions": "effective_end_date",
    "salary_history": "date_to",
}

# Tables whose rows are checked before a run, and which can be read without those
# that broke a rule.
CHECKED = frozenset({"assignment_versions", "salary_history", "element_entries", "profile_items"})
