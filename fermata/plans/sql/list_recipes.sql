SELECT CAST(row_number() OVER (ORDER BY name COLLATE "binary", recipe_id COLLATE "binary") AS INTEGER) AS position,
       recipe_id, name, style_name, last_synced_at
FROM recipes
