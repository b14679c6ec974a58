-- Per file, the lines that the line-wise reader takes and skips, and the features that it loses.
WITH lines AS (
    SELECT DISTINCT file, line_no, coalesce(line, '') AS line FROM feature_lines
),
judged AS (
    SELECT file,
           regexp_full_match(line, '.*\{"type":"Feature".+\}.*')
               AND NOT regexp_matches(line, '[\r\x{85}\x{2028}\x{2029}]') AS matched,
           regexp_matches(line, '"type"[ \t]*:[ \t]*"Feature"') AS looks_like_feature,
           len(string_split(line, '{"type":"Feature"')) - 1 AS n_starts
    FROM lines
)
SELECT file,
       count(*) AS n_lines,
       count(*) FILTER (matched) AS n_matched,
       count(*) FILTER (NOT matched) AS n_skipped,
       count(*) FILTER (NOT matched AND looks_like_feature) AS n_suspect,
       sum(if(matched, n_starts - 1, 0))::BIGINT AS n_hidden
FROM judged
GROUP BY file
