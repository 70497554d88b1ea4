SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, session_id NULLS LAST,
                                                        item_in_session NULLS LAST, page NULLS LAST) AS event_no,
       ts, session_id, item_in_session, page
FROM listen_events
WHERE user_id IS NOT NULL
