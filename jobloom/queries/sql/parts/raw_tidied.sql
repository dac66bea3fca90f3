-- Every raw column composed, with its white space collapsed; blank is null.
SELECT
    row_id,
    nullif(trim(regexp_replace(nfc_normalize(COLUMNS(* EXCLUDE (row_id))), '[\s\pZ\x0b\x{85}]+', ' ', 'g')), '')
FROM raw_postings
