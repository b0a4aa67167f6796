SELECT * FROM daily ORDER BY date_posted
