SELECT row_number() OVER (ORDER BY place) AS location_key, place.* FROM (SELECT DISTINCT place FROM filled)
