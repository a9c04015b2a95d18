-- uses: feed_boards
SELECT * EXCLUDE (poll_id, shots) FROM feed_boards WHERE shots > 0
