SELECT formula_id, formula_type_id, formula_type_name, language, base_formula_name, formula_name,
       description, edit_status, formula_text, compile_flag, legislation_code, created_by,
       upper(strftime(creation_date, '%d-%b-%Y')) AS creation_date_text, last_updated_by,
       upper(strftime(last_update_date, '%d-%b-%Y')) AS last_update_date_text,
       upper(strftime(effective_start_date, '%d-%b-%Y')) AS effective_start_text,
       upper(strftime(effective_end_date, '%d-%b-%Y')) AS effective_end_text
FROM formulas
