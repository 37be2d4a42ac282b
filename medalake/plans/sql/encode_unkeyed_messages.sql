-- Merging into an empty object leaves out the null fields.
SELECT CAST(NULL AS VARCHAR) AS key, json_merge_patch('{}', to_json(b))::VARCHAR AS value
FROM athlete_bio b
