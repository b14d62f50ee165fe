-- Spellings of a series key that differ from a more frequent one only in case, width or outer blanks.
WITH spellings AS (
    SELECT key, spelling, count(*) AS n_lines, count(DISTINCT series) AS n_series
    FROM (SELECT *, (part_id, warehouse_id, stream_id) AS series FROM $usable_history)
    UNPIVOT (spelling FOR key IN (part_id, warehouse_id, stream_id))
    GROUP BY ALL
), normalised AS (
    SELECT *, [unicode(c) FOR c IN regexp_extract_all(spelling, '(?s).')] AS codes,
           [if(c BETWEEN 65281 AND 65374, c - 65248, if(c = 12288, 32, c)) FOR c IN codes] AS narrow,
           trim(array_to_string([chr(if(c BETWEEN 97 AND 122, c - 32, c)) FOR c IN narrow], ''), ' ') AS normal
    FROM spellings
)
SELECT key, spelling, first(spelling) OVER alike AS usual_spelling, n_series, n_lines,
       first(n_lines) OVER alike AS n_usual_lines
FROM normalised
WINDOW alike AS (PARTITION BY key, coalesce(normal, '') ORDER BY n_lines DESC, spelling)
QUALIFY spelling <> usual_spelling
