, f AS (SELECT * FROM recipe_rows WHERE recipe_id IS NOT NULL AND name IS NOT NULL),
w AS (
  SELECT recipe_id, last_synced_at AS synced_at, lag(recipe_id) OVER win IS NOT NULL AS has_prev,
         list_filter([
           CASE WHEN name IS DISTINCT FROM lag(name) OVER win THEN 'name' END,
           CASE WHEN style_name IS DISTINCT FROM lag(style_name) OVER win THEN 'style_name' END,
           CASE WHEN og IS DISTINCT FROM lag(og) OVER win THEN 'og' END,
           CASE WHEN fg IS DISTINCT FROM lag(fg) OVER win THEN 'fg' END,
           CASE WHEN yeast_name IS DISTINCT FROM lag(yeast_name) OVER win THEN 'yeast_name' END,
           CASE WHEN fermentation_temp_c IS DISTINCT FROM lag(fermentation_temp_c) OVER win
                THEN 'fermentation_temp_c' END], lambda x: x IS NOT NULL) AS changed_fields
  FROM f WINDOW win AS (PARTITION BY recipe_id ORDER BY last_synced_at, raw_data))
SELECT recipe_id, synced_at, changed_fields FROM w WHERE has_prev AND len(changed_fields) > 0
