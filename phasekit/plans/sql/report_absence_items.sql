WITH cat AS (
  SELECT DISTINCT 'ACCOMPLISHMENT_' || lookup_code AS category FROM code_labels
  WHERE lookup_type = 'PROFILE_SECTION' AND language = 'US' AND meaning = 'Absences'
)
SELECT tp.person_id, tp.profile_id, i.profile_item_id, i.content_type_id, i.section_id, i.attribute_category,
       i.attribute1, i.attribute2, i.attribute_date1, i.attribute_date2, i.comments
FROM talent_profiles tp
LEFT JOIN (SELECT * FROM profile_items WHERE attribute_category IN (SELECT category FROM cat)) i
  ON i.profile_id = tp.profile_id
