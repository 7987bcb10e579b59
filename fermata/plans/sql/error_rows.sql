, e AS (
  SELECT failure_id, occurred_at,
         nullif(json_extract_string(event, '$.workflow.name'), '') AS wn,
         nullif(json_extract_string(event, '$.execution.error.node.name'), '') AS en,
         nullif(json_extract_string(event, '$.execution.lastNodeExecuted'), '') AS ln,
         nullif(json_extract_string(event, '$.execution.error.message'), '') AS msg,
         nullif(json_extract_string(event, '$.execution.id'), '') AS eid,
         nullif(json_extract_string(event, '$.execution.mode'), '') AS md,
         nullif(json_extract_string(event, '$.execution.url'), '') AS url
  FROM workflow_failures)
SELECT failure_id, occurred_at, wn AS workflow_name, coalesce(en, ln, '-') AS node_name, msg AS message,
       coalesce(eid, '-') AS execution_id, coalesce(md, '-') AS mode, url
FROM e
