SELECT waiting.id AS log_id, university.name AS school, sport_team.name AS team,
       if(submitted_at IS NULL, 'submitter', 'approver') AS waiting_for,
       if(submitted_at IS NULL, period_end_date, CAST(submitted_at AS DATE)) AS waiting_since,
       (SELECT count(DISTINCT asked.user_id) FROM cara_survey AS asked
        WHERE asked.cara_logs_id = waiting.id AND NOT EXISTS (
          SELECT 1 FROM cara_survey AS answer
          WHERE answer.cara_logs_id = asked.cara_logs_id AND answer.user_id = asked.user_id
            AND answer.status = 'CONFIRMED' AND answer.completed_at IS NOT NULL)) AS athletes_open
FROM (SELECT DISTINCT * FROM cara_logs WHERE approved_or_rejected_at IS NULL) AS waiting
JOIN cara_logs_settings AS kept ON kept.id = waiting.cara_logs_settings_id
JOIN university ON university.id = kept.university_id
LEFT JOIN sport_team ON sport_team.id = kept.sport_team_id
