SELECT hotel_id, list_sort(list_distinct(list(nullif(trim(f.title, :white_space), '')))) AS titles,
    len(titles)::INTEGER AS facility_count
FROM hotels LEFT JOIN hotel_facilities USING (hotel_id) LEFT JOIN facilities f USING (facility_id)
GROUP BY hotel_id
