-- uses: cleaned_with_keys
SELECT * EXCLUDE (title_key, company_key) FROM cleaned_with_keys
