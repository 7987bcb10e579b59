, h AS (
  SELECT recipe_id,
         from_json(json_extract(raw_data, '$.hops'),
                   '[{"name": "VARCHAR", "use": "VARCHAR", "time": "VARCHAR", "amount": "VARCHAR"}]') AS hops
  FROM recipes),
e AS (
  SELECT h.recipe_id, x.hop.name AS name, x.hop.time AS day, x.hop.amount AS amount,
         TRY_CAST(trim(x.hop.time) AS DOUBLE) AS t
  FROM h LEFT JOIN LATERAL (SELECT unnest(h.hops) AS hop) x ON true
  WHERE contains(lower(x.hop.use), 'dry')),
p AS (
  SELECT recipe_id,
         list(struct_pack(day := day, name := name, amount_g := amount)
              ORDER BY t IS NULL, t, name NULLS FIRST, amount NULLS FIRST) AS plan
  FROM e GROUP BY 1),
ent AS (
  SELECT p.recipe_id, i AS pos, p.plan[i].day AS day, p.plan[i].name AS name, p.plan[i].amount_g AS amount
  FROM p, range(1, len(p.plan) + 1) r(i)),
ent2 AS (
  SELECT recipe_id, pos, TRY_CAST(trim(day) AS DOUBLE) AS hop_day, name,
         coalesce(TRY_CAST(trim(amount) AS DOUBLE), 0.0) AS amount
  FROM ent WHERE TRY_CAST(trim(day) AS DOUBLE) IS NOT NULL),
j AS (
  SELECT g.batch_id, g.cutoff, e.hop_day, e.pos, e.name, e.amount,
         g.start_date + to_microseconds(CAST(trunc(e.hop_day * 86400000000) AS BIGINT)) AS due_at
  FROM grid g JOIN batches b ON b.batch_id = g.batch_id JOIN ent2 e ON e.recipe_id = b.recipe_id)
SELECT batch_id, cutoff, hop_day, due_at, list(name ORDER BY pos) AS hop_names, sum(amount) AS total_amount_g
FROM j WHERE due_at >= cutoff AND due_at < cutoff + INTERVAL 24 HOUR
GROUP BY batch_id, cutoff, hop_day, due_at
