, byname AS (SELECT lower(trim(name)) AS k, min(recipe_id) AS recipe_id FROM recipes GROUP BY 1)
SELECT c.command_id, c.recipe, b.recipe_id,
       CASE WHEN c.recipe IS NOT NULL THEN b.recipe_id IS NOT NULL END AS recipe_found
FROM fermenter_commands c LEFT JOIN byname b ON b.k = lower(trim(c.recipe))
WHERE c.action = 'start'
