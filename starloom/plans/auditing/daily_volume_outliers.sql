SELECT * EXCLUDE (true_postings) FROM outlier_days
