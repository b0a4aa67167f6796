SELECT job_key, job_id, date_posted, advert.*, delivery_id FROM merged
