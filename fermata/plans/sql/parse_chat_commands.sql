, m AS (SELECT message_id, sent_at, regexp_replace(content, '^\s+|\s+$', '', 'g') AS t FROM chat_messages),
c AS (
  SELECT message_id, sent_at,
         lower(regexp_extract(t, '(?i)^!ferment\s+(start|stop)\s+([^\r\n]*)$', 1)) AS action,
         regexp_extract(t, '(?i)^!ferment\s+(start|stop)\s+([^\r\n]*)$', 2) AS rest
  FROM m WHERE regexp_full_match(t, '(?i)!ferment\s+(start|stop)\s+[^\r\n]*')),
pr AS (SELECT *, regexp_extract_all(rest, '(\w+)=("[^"]*"|\S+)', 0) AS pairs FROM c),
v AS (
  SELECT message_id, sent_at, action,
         CASE WHEN len(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'pill')) > 0 THEN CASE WHEN starts_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'pill')[-1], '^\w+=(.*)$', 1), '"') AND ends_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'pill')[-1], '^\w+=(.*)$', 1), '"') AND length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'pill')[-1], '^\w+=(.*)$', 1)) >= 2 THEN substring(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'pill')[-1], '^\w+=(.*)$', 1), 2, length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'pill')[-1], '^\w+=(.*)$', 1)) - 2) ELSE regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'pill')[-1], '^\w+=(.*)$', 1) END END AS pill,
         CASE WHEN len(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'controller')) > 0 THEN CASE WHEN starts_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'controller')[-1], '^\w+=(.*)$', 1), '"') AND ends_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'controller')[-1], '^\w+=(.*)$', 1), '"') AND length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'controller')[-1], '^\w+=(.*)$', 1)) >= 2 THEN substring(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'controller')[-1], '^\w+=(.*)$', 1), 2, length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'controller')[-1], '^\w+=(.*)$', 1)) - 2) ELSE regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'controller')[-1], '^\w+=(.*)$', 1) END END AS controller,
         CASE WHEN len(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'beer')) > 0 THEN CASE WHEN starts_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'beer')[-1], '^\w+=(.*)$', 1), '"') AND ends_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'beer')[-1], '^\w+=(.*)$', 1), '"') AND length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'beer')[-1], '^\w+=(.*)$', 1)) >= 2 THEN substring(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'beer')[-1], '^\w+=(.*)$', 1), 2, length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'beer')[-1], '^\w+=(.*)$', 1)) - 2) ELSE regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'beer')[-1], '^\w+=(.*)$', 1) END END AS beer,
         CASE WHEN len(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'recipe')) > 0 THEN CASE WHEN starts_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'recipe')[-1], '^\w+=(.*)$', 1), '"') AND ends_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'recipe')[-1], '^\w+=(.*)$', 1), '"') AND length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'recipe')[-1], '^\w+=(.*)$', 1)) >= 2 THEN substring(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'recipe')[-1], '^\w+=(.*)$', 1), 2, length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'recipe')[-1], '^\w+=(.*)$', 1)) - 2) ELSE regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'recipe')[-1], '^\w+=(.*)$', 1) END END AS recipe,
         CASE WHEN len(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'date')) > 0 THEN CASE WHEN starts_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'date')[-1], '^\w+=(.*)$', 1), '"') AND ends_with(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'date')[-1], '^\w+=(.*)$', 1), '"') AND length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'date')[-1], '^\w+=(.*)$', 1)) >= 2 THEN substring(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'date')[-1], '^\w+=(.*)$', 1), 2, length(regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'date')[-1], '^\w+=(.*)$', 1)) - 2) ELSE regexp_extract(list_filter(pairs, lambda p: regexp_extract(p, '^(\w+)=', 1) = 'date')[-1], '^\w+=(.*)$', 1) END END AS date
  FROM pr),
d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2})')
                 THEN try_strptime(regexp_replace(date, '\s+', ' ', 'g'), '%d/%m/%Y %H:%M') END AS local_t
  FROM v)
SELECT message_id, sent_at, action, pill, controller, beer, recipe, date,
       coalesce(timezone('UTC', local_t - INTERVAL 7 HOUR), sent_at) AS start_at, local_t IS NULL AS date_defaulted
FROM d
