-- The archive's texts in lower case and without accents, full-width letters or the fi ligature.
SELECT
    job_id,
    translate(
        strip_accents(replace(lower(coalesce(COLUMNS(* EXCLUDE (job_id)), '')), 'ﬁ', 'fi')),
        'đａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９',
        'dabcdefghijklmnopqrstuvwxyz0123456789'
    )
FROM (SELECT job_id, tech_stack, job_title, job_description, company_name FROM posting_archive)
