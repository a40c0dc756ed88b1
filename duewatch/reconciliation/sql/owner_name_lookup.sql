-- The greatest name among the owners whose key starts with the prefix.
SELECT '100' AS key_prefix, count(*) AS match_count, left(max(owner_name), 20) AS owner_name
FROM owners WHERE starts_with(owner_key, '100')
