-- Each user who counts in a pilot, with their arm and the time from which they do.
SELECT lower(strip(pilot)) AS pilot, user_id, min(lower(strip(arm))) = 'treatment' AS treated,
    min(assigned_ts) AS joined_ts
FROM pilot_assignments
WHERE lower(strip(arm)) IN ('control', 'treatment')
GROUP BY 1, 2
HAVING count(DISTINCT lower(strip(arm))) = 1
