-- uses: archive_plain
SELECT job_id, regexp_replace(concat_ws(' ', tech_stack, job_title, job_description), '[^a-z0-9+#./-]+', ' ',
    'g') AS searched
FROM archive_plain
