-- With no category given, the report reads the Absences section's category.
SELECT person_id, profile_id, profile_item_id, section_id, attribute_category, attribute1, attribute2,
       attribute_date1, attribute_date2, comments
FROM ({report_absence_items}) AS items
