, terms AS (
  SELECT DISTINCT trim(search) AS term FROM fermenter_commands
  WHERE action = 'recipes' AND length(trim(search)) > 0),
m AS (
  SELECT t.term, r.recipe_id, r.name,
         row_number() OVER (PARTITION BY t.term ORDER BY r.name COLLATE "binary", r.recipe_id COLLATE "binary") AS rk
  FROM terms t JOIN recipes r ON contains(lower(r.name), lower(t.term)))
SELECT term, CAST(rk AS INTEGER) AS rank, recipe_id, name FROM m WHERE rk <= 25
