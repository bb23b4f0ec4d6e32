-- Event ids named by desk requests and searches, resolved to live events.
SELECT i.event_id, e.id IS NOT NULL AS found, e.name,
       CASE WHEN e.id IS NOT NULL THEN coalesce(strftime(e.event_date, '%b %-d, %Y'), 'No date set') END AS date_label
FROM (SELECT event_id FROM checkin_requests UNION SELECT event_id FROM search_terms) i
LEFT JOIN reg_events e ON e.id = i.event_id AND NOT e.is_deleted
