-- uses: raw_slugs
WITH pieces AS (
    SELECT row_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_id, regexp_split_to_array(plain_location, '[,&/|]|[\s\pZ]-[\s\pZ]') AS parts FROM raw_slugs)
), spellings AS (
    SELECT
        row_id, place,
        regexp_replace(regexp_replace(piece, '\([^)]*\)', ' ', 'g'), '[^a-z0-9]+', ' ', 'g') AS slug,
        regexp_replace(regexp_replace(slug, '\b(moi|new)\b', '', 'g'), '\b(tp|thanh pho)\b', '', 'g') AS bare,
        trim(regexp_replace(bare, ' +', ' ', 'g')) AS spelling
    FROM pieces
), labels AS (
    SELECT
        row_id,
        CASE
            WHEN regexp_matches(spelling, 'remote|hybrid|work depending on project|^[0-9]+ noi khac$') THEN 'Others'
            ELSE coalesce(city, array_to_string(list_transform(string_split(spelling, ' '),
                lambda w: upper(w[1]) || w[2:]), ' '))
        END AS label,
        min(place) AS first_place
    FROM spellings LEFT JOIN place_aliases USING (spelling)
    WHERE spelling <> ''
    GROUP BY ALL
), lists AS (
    SELECT
        row_id,
        list(label ORDER BY first_place) AS cities,
        arg_min(label, first_place) FILTER (label IN ('Ha Noi', 'Ho Chi Minh', 'Da Nang', 'Can Tho',
            'Hai Phong')) AS hub
    FROM labels GROUP BY row_id
)
SELECT
    row_id,
    coalesce(cities, []) AS location_list,
    coalesce(hub, cities[1]) AS primary_city,
    CASE WHEN cities IS NOT NULL THEN coalesce(hub, 'Others') END AS location_bucket,
    coalesce(len(cities) > 1, false)::INT AS is_multi_location
FROM raw_postings LEFT JOIN lists USING (row_id)
