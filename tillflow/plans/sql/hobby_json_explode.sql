-- One row per hobby of each profile document; an empty, null or missing array gives one null row.
WITH docs AS (
    SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM profile_docs
),
parsed AS (
    SELECT CASE WHEN json_type(j, '$.name') NOT IN ('NULL') THEN json_extract_string(j, '$.name') END AS name,
           CASE WHEN json_type(j, '$.hobbies') = 'ARRAY' THEN from_json(json_extract(j, '$.hobbies'), '["VARCHAR"]') END AS lst
    FROM docs
)
SELECT name, UNNEST(CASE WHEN len(lst) > 0 THEN lst ELSE [NULL::VARCHAR] END) AS hobby FROM parsed
