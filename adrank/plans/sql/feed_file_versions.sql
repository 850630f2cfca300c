-- Paths delivered more than once: versions, current version, whether all bodies are equal.
SELECT path, count(*) AS versions,
       arg_max(file_id, (received_at, file_id)) AS current_file_id,
       (count(*) FILTER (WHERE body IS NULL) = 0 AND min(body) = max(body))
         OR count(*) FILTER (WHERE body IS NULL) = count(*) AS same_body
FROM feed_files
GROUP BY path
HAVING count(*) >= 2
