SELECT *, coalesce(start_date <= end_date AND top_num >= 1, false) AS runnable FROM requests
