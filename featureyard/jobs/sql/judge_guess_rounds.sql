WITH split AS (
    SELECT DISTINCT round_id, string_split(regexp_replace(
        lower(coalesce(COLUMNS('^(actual_text|guess_1|guess_2)$'), '')),
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), ' ') AS '\0'
    FROM guess_rounds
)
SELECT round_id, CAST(len(actual_text) AS INTEGER) AS actual_words,
    CAST(trunc(100 * (len(list_filter(guess_1, lambda word: word IN actual_text)) / actual_words)) AS INTEGER) AS score_1,
    CAST(trunc(100 * (len(list_filter(guess_2, lambda word: word IN actual_text)) / actual_words)) AS INTEGER) AS score_2,
    CASE WHEN score_1 > score_2 THEN 'player_1' WHEN score_1 < score_2 THEN 'player_2' ELSE 'draw' END AS winner
FROM split
