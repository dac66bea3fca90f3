-- uses: archive_plain
WITH counts AS (
    SELECT job_id, term, count(*) AS tf
    FROM (SELECT job_id, unnest(regexp_extract_all(job_description, '[a-z0-9]+')) AS term FROM archive_plain)
    GROUP BY ALL
)
SELECT *, tf * ln(((SELECT count(*) FROM posting_archive) + 1) / (df + 1)) AS tfidf
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM counts)
