SELECT DISTINCT id, CAST(created_at AS DATE) AS created_date,
       CAST(date_trunc('month', created_at) AS DATE) AS created_month
FROM paperwork_form
