SELECT time_column, grain,
       date_trunc(replace(grain, 'raw', 'microsecond'),
                  if(time_column = 'valid_from', valid_from, valid_to)) AS period_start,
       warehouse_size, count(*) AS periods, count(DISTINCT warehouse_id) AS warehouses
FROM (SELECT *, unnest(['raw', 'MINUTE', 'HOUR', 'DAY', 'WEEK', 'MONTH']) AS grain
      FROM (SELECT *, unnest(['valid_from', 'valid_to']) AS time_column
            FROM monitoring_warehouse_history))
GROUP BY ALL
