SELECT batch_id, start_date, cutoff,
       strftime(timezone('UTC', cutoff) + INTERVAL 7 HOUR, '%d/%m/%Y') AS day_label
FROM grid
