-- Shape of the job runs' compute id arrays, to judge them as a join key.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE compute_ids IS NULL) AS null_rows,
       count(*) FILTER (WHERE len(compute_ids) = 0) AS empty_rows,
       count(*) FILTER (WHERE len(compute_ids) >= 1) AS keyed_rows,
       CASE WHEN count(*) = 0 THEN NULL ELSE
           (count(*) FILTER (WHERE compute_ids IS NULL)
            + count(*) FILTER (WHERE len(compute_ids) = 0)) / count(*) END AS empty_share,
       CAST(max(len(compute_ids)) AS INTEGER) AS max_length,
       (SELECT count(DISTINCT id) FROM (SELECT unnest(compute_ids) AS id
                                       FROM job_run_timeline)) AS distinct_ids
FROM job_run_timeline
