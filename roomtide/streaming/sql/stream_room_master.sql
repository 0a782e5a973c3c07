-- uses: refresh_room_master
SELECT * EXCLUDE (outcome) FROM refresh_room_master
