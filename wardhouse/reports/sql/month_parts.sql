year(month_start)::SMALLINT AS year,
month(month_start)::SMALLINT AS month_number,
strftime(month_start, '%b') AS month_name
