-- uses: raw_tidied, raw_slugs
SELECT
    row_id, t.job_title, t.company_name, t.job_description,
    trim(regexp_replace(
        regexp_replace(s.job_title, '\b(junior|middle|mid|senior|lead|principal|staff|intern|fresher|manager)\b', '',
            'g'),
        ' +', ' ', 'g'
    )) AS title_key,
    s.company_name AS company_key
FROM raw_tidied t JOIN raw_slugs s USING (row_id)
