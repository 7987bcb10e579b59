SELECT b.batch_id, b.beer_name, b.pill_id, b.controller_id, d.device_name AS controller_name, b.start_date,
       b.recipe_id
FROM bat b LEFT JOIN devices d ON d.device_id = b.controller_id
