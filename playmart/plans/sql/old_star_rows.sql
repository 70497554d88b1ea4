-- uses: listen_events = first_delivery, star_rows
SELECT * FROM star_rows
