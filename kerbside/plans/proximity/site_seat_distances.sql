-- uses: staged_sites
SELECT site_id, seat_state, METRES(s, seat) AS distance_m,
       row_number() OVER (PARTITION BY site_id ORDER BY METRES(s, seat), seat_state)::INT AS seat_rank
FROM staged_sites s, (SELECT state AS seat_state, seat_lat AS lat, seat_lon AS lon FROM state_borders) seat
