-- uses: clean_postings
SELECT * FROM clean_postings WHERE has_salary = 1
