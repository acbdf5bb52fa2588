SELECT file_name, dataset,
       count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (is_counted AND NOT is_accepted) AS rejected
FROM csv_records
GROUP BY ALL
