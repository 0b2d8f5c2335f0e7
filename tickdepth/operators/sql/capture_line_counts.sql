WITH landed AS (
  SELECT file_name, count(*) AS landed, count(reason) AS rejected FROM classified GROUP BY file_name)
SELECT file_name, c.file_name IS NOT NULL AS listed, CAST(c.declared_lines AS BIGINT) AS declared,
       CAST(coalesce(l.landed, 0) AS BIGINT) AS landed,
       CAST(coalesce(l.landed - l.rejected, 0) AS BIGINT) AS accepted,
       CAST(coalesce(l.rejected, 0) AS BIGINT) AS rejected,
       CASE WHEN c.file_name IS NULL THEN 'unlisted'
            WHEN c.declared_lines IS NULL THEN 'open'
            WHEN c.declared_lines = coalesce(l.landed, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM capture_files c FULL OUTER JOIN landed l USING (file_name)
