-- Entities, versions, repeats, depth, ties and deletions of each history.
SELECT history, CAST(entities AS BIGINT) AS entities, CAST(versions AS BIGINT) AS versions,
       CAST(repeated_rows AS BIGINT) AS repeated_rows, CAST(max_versions AS BIGINT) AS max_versions,
       CAST(multi_version_entities AS BIGINT) AS multi_version_entities,
       CAST(tied_versions AS BIGINT) AS tied_versions,
       CAST(deleted_entities AS BIGINT) AS deleted_entities FROM (
SELECT 'clusters' AS history,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, cluster_id FROM clusters)) AS entities,
       (SELECT count(DISTINCT version_seq) FROM clusters) AS versions,
       (SELECT count(*) FROM clusters) - (SELECT count(DISTINCT version_seq) FROM clusters) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM clusters
                                       GROUP BY workspace_id, cluster_id)) AS max_versions,
       (SELECT count(*) FROM (SELECT count(DISTINCT version_seq) AS c FROM clusters
                              GROUP BY workspace_id, cluster_id) WHERE c > 1) AS multi_version_entities,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM clusters
                                       GROUP BY workspace_id, cluster_id, change_time)
        WHERE c > 1) AS tied_versions,
       (SELECT count(*) FROM (
            SELECT *, row_number() OVER (PARTITION BY workspace_id, cluster_id
                                         ORDER BY change_time DESC, version_seq DESC) AS rn
            FROM clusters) WHERE rn = 1 AND delete_time IS NOT NULL) AS deleted_entities
UNION ALL
SELECT 'instance_pools' AS history,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, instance_pool_id FROM instance_pools)) AS entities,
       (SELECT count(DISTINCT version_seq) FROM instance_pools) AS versions,
       (SELECT count(*) FROM instance_pools) - (SELECT count(DISTINCT version_seq) FROM instance_pools) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM instance_pools
                                       GROUP BY workspace_id, instance_pool_id)) AS max_versions,
       (SELECT count(*) FROM (SELECT count(DISTINCT version_seq) AS c FROM instance_pools
                              GROUP BY workspace_id, instance_pool_id) WHERE c > 1) AS multi_version_entities,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM instance_pools
                                       GROUP BY workspace_id, instance_pool_id, change_time)
        WHERE c > 1) AS tied_versions,
       (SELECT count(*) FROM (
            SELECT *, row_number() OVER (PARTITION BY workspace_id, instance_pool_id
                                         ORDER BY change_time DESC, version_seq DESC) AS rn
            FROM instance_pools) WHERE rn = 1 AND delete_time IS NOT NULL) AS deleted_entities
UNION ALL
SELECT 'warehouses' AS history,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, warehouse_id FROM warehouses)) AS entities,
       (SELECT count(DISTINCT version_seq) FROM warehouses) AS versions,
       (SELECT count(*) FROM warehouses) - (SELECT count(DISTINCT version_seq) FROM warehouses) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM warehouses
                                       GROUP BY workspace_id, warehouse_id)) AS max_versions,
       (SELECT count(*) FROM (SELECT count(DISTINCT version_seq) AS c FROM warehouses
                              GROUP BY workspace_id, warehouse_id) WHERE c > 1) AS multi_version_entities,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM warehouses
                                       GROUP BY workspace_id, warehouse_id, change_time)
        WHERE c > 1) AS tied_versions,
       (SELECT count(*) FROM (
            SELECT *, row_number() OVER (PARTITION BY workspace_id, warehouse_id
                                         ORDER BY change_time DESC, version_seq DESC) AS rn
            FROM warehouses) WHERE rn = 1 AND delete_time IS NOT NULL) AS deleted_entities
UNION ALL
SELECT 'jobs' AS history,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, job_id FROM jobs)) AS entities,
       (SELECT count(DISTINCT version_seq) FROM jobs) AS versions,
       (SELECT count(*) FROM jobs) - (SELECT count(DISTINCT version_seq) FROM jobs) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM jobs
                                       GROUP BY workspace_id, job_id)) AS max_versions,
       (SELECT count(*) FROM (SELECT count(DISTINCT version_seq) AS c FROM jobs
                              GROUP BY workspace_id, job_id) WHERE c > 1) AS multi_version_entities,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM jobs
                                       GROUP BY workspace_id, job_id, change_time)
        WHERE c > 1) AS tied_versions,
       (SELECT count(*) FROM (
            SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id
                                         ORDER BY change_time DESC, version_seq DESC) AS rn
            FROM jobs) WHERE rn = 1 AND delete_time IS NOT NULL) AS deleted_entities
UNION ALL
SELECT 'served_entities' AS history,
       (SELECT count(*) FROM (SELECT DISTINCT workspace_id, served_entity_id FROM served_entities)) AS entities,
       (SELECT count(DISTINCT version_seq) FROM served_entities) AS versions,
       (SELECT count(*) FROM served_entities) - (SELECT count(DISTINCT version_seq) FROM served_entities) AS repeated_rows,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM served_entities
                                       GROUP BY workspace_id, served_entity_id)) AS max_versions,
       (SELECT count(*) FROM (SELECT count(DISTINCT version_seq) AS c FROM served_entities
                              GROUP BY workspace_id, served_entity_id) WHERE c > 1) AS multi_version_entities,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(DISTINCT version_seq) AS c FROM served_entities
                                       GROUP BY workspace_id, served_entity_id, change_time)
        WHERE c > 1) AS tied_versions,
       (SELECT count(*) FROM (
            SELECT *, row_number() OVER (PARTITION BY workspace_id, served_entity_id
                                         ORDER BY change_time DESC, version_seq DESC) AS rn
            FROM served_entities) WHERE rn = 1 AND endpoint_delete_time IS NOT NULL) AS deleted_entities
)
