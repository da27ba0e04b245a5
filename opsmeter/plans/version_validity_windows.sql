-- Validity window of every distinct version in the five histories.
SELECT *, valid_to IS NULL AS is_current FROM (
SELECT 'clusters' AS history, version_seq, workspace_id, cluster_id AS entity_id,
       change_time AS valid_from,
       lead(change_time) OVER (PARTITION BY workspace_id, cluster_id
                               ORDER BY change_time, version_seq) AS valid_to
FROM (SELECT DISTINCT ON (version_seq) * FROM clusters)
UNION ALL
SELECT 'instance_pools' AS history, version_seq, workspace_id, instance_pool_id AS entity_id,
       change_time AS valid_from,
       lead(change_time) OVER (PARTITION BY workspace_id, instance_pool_id
                               ORDER BY change_time, version_seq) AS valid_to
FROM (SELECT DISTINCT ON (version_seq) * FROM instance_pools)
UNION ALL
SELECT 'warehouses' AS history, version_seq, workspace_id, warehouse_id AS entity_id,
       change_time AS valid_from,
       lead(change_time) OVER (PARTITION BY workspace_id, warehouse_id
                               ORDER BY change_time, version_seq) AS valid_to
FROM (SELECT DISTINCT ON (version_seq) * FROM warehouses)
UNION ALL
SELECT 'jobs' AS history, version_seq, workspace_id, job_id AS entity_id,
       change_time AS valid_from,
       lead(change_time) OVER (PARTITION BY workspace_id, job_id
                               ORDER BY change_time, version_seq) AS valid_to
FROM (SELECT DISTINCT ON (version_seq) * FROM jobs)
UNION ALL
SELECT 'served_entities' AS history, version_seq, workspace_id, served_entity_id AS entity_id,
       change_time AS valid_from,
       lead(change_time) OVER (PARTITION BY workspace_id, served_entity_id
                               ORDER BY change_time, version_seq) AS valid_to
FROM (SELECT DISTINCT ON (version_seq) * FROM served_entities)
)
