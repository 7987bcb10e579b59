, yb AS (
  SELECT lower(trim(name)) AS k, arg_min(yeast_id, yeast_id) AS yeast_id FROM yeasts GROUP BY 1),
y AS (SELECT yb.k, yeasts.* FROM yb JOIN yeasts ON yeasts.yeast_id = yb.yeast_id)
SELECT b.batch_id, r.name AS recipe_name, r.style_name, r.og AS recipe_og, r.fg AS recipe_fg,
       r.fermentation_temp_c AS recipe_fermentation_temp_c, y.name AS yeast_name,
       y.min_temp_c AS yeast_min_temp_c, y.max_temp_c AS yeast_max_temp_c, y.attenuation AS yeast_attenuation,
       y.min_attenuation AS yeast_min_attenuation, y.max_attenuation AS yeast_max_attenuation
FROM batches b LEFT JOIN recipes r ON r.recipe_id = b.recipe_id
LEFT JOIN y ON y.k = lower(trim(r.yeast_name))
