SELECT file_name,
       count(*) AS total_lines,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'wrong_width') AS wrong_width,
       count(*) FILTER (status = 'bad_value') AS bad_value,
       count(*) FILTER (status = 'accepted' AND wide AND timed) AS usable,
       count(*) FILTER (status = 'accepted' AND (wide AND timed) IS NOT TRUE) AS implausible
FROM featured
WHERE source = 'labelled_line'
GROUP BY file_name
