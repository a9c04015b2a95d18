-- uses: encoded_shots
SELECT * EXCLUDE (feed_id) FROM encoded_shots
