-- with: paperwork_status_monthly
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_date NULLS LAST, school NULLS LAST, team NULLS LAST,
           role NULLS LAST, created NULLS LAST, approved NULLS LAST, completed NULLS LAST,
           viewed NULLS LAST, not_started NULLS LAST, in_progress NULLS LAST,
           rejected NULLS LAST) AS BIGINT) AS position, *
  FROM paperwork_status_monthly
) t WHERE position BETWEEN 1 AND 25
