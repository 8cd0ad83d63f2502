SELECT id, division,
       array_to_string(list_transform(
         regexp_extract_all(division, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
         lambda w: upper(w[1]) || lower(w[2:])), '') AS division_title
FROM university
