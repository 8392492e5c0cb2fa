SELECT DISTINCT profile_item_id, profile_id, content_type_id, section_id,
       NULLIF(attribute_category, '') AS attribute_category, NULLIF(attribute1, '') AS attribute1,
       NULLIF(attribute2, '') AS attribute2, attribute_date1, attribute_date2,
       NULLIF(comments, '') AS comments
FROM profile_items
