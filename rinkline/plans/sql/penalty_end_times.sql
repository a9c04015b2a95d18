-- uses: penalties
SELECT * EXCLUDE (feed_id) FROM penalties
