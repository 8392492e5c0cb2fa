WITH i AS (SELECT DISTINCT * FROM profile_items)
SELECT profile_item_id, profile_id, section_id, 1 AS slot, attribute1 AS situation, attribute_date1 AS situation_date
FROM i WHERE attribute1 IS NOT NULL AND attribute_date1 IS NOT NULL
UNION ALL
SELECT profile_item_id, profile_id, section_id, 2, attribute2, attribute_date2
FROM i WHERE attribute2 IS NOT NULL AND attribute_date2 IS NOT NULL
