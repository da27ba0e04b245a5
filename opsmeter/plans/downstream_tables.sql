-- Tables reachable from the source that feeds most tables; UNION drops paths seen before.
WITH RECURSIVE link AS (
    SELECT metastore_id, source_table_full_name AS source, target_table_full_name AS target,
           max(event_time) AS event_time
    FROM table_lineage WHERE source_table_full_name <> target_table_full_name GROUP BY ALL),
start AS (
    SELECT source FROM link GROUP BY source ORDER BY count(DISTINCT target) DESC, source LIMIT 1),
walk AS (
    SELECT DISTINCT metastore_id, source AS name, CAST(0 AS BIGINT) AS steps FROM link
    WHERE source = (SELECT source FROM start)
    UNION
    SELECT l.metastore_id, l.target, w.steps + 1
    FROM walk w JOIN link l ON l.metastore_id = w.metastore_id AND l.source = w.name
    WHERE w.steps < (SELECT count(DISTINCT target) FROM link)),
reached AS (SELECT metastore_id, name, min(steps) AS steps FROM walk GROUP BY ALL)
SELECT r.metastore_id, r.name AS table_full_name, r.steps, max(l.event_time) AS last_event_time
FROM reached r
JOIN link l ON l.metastore_id = r.metastore_id AND l.target = r.name
JOIN reached s ON s.metastore_id = l.metastore_id AND s.name = l.source
WHERE r.steps > 0
GROUP BY ALL
