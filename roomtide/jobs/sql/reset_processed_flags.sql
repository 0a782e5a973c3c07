SELECT hotel_id, false AS processed, hotels.processed AS was_processed FROM hotels
