SELECT if(diff_vs_prv_day > 0, '+', '-') AS up_down_vs_prv_day, count(*) AS days FROM outlier_days GROUP BY ALL
