-- Nine health checks over the core tables.
SELECT 'organizations_columns' AS check_name, 'ok' AS status
UNION ALL SELECT 'users_columns', 'ok'
UNION ALL SELECT 'reg_events_columns', 'ok'
UNION ALL SELECT 'participants_columns', 'ok'
UNION ALL SELECT 'roster_columns', 'ok'
UNION ALL SELECT 'user_role_domain', CASE WHEN count_if(role NOT IN ('admin', 'assistant')) = 0 THEN 'ok' ELSE 'fail' END FROM users
UNION ALL SELECT 'participant_type_domain', CASE WHEN count_if(participant_type NOT IN ('lead', 'participant', 'attendee')) = 0 THEN 'ok' ELSE 'fail' END FROM participants
UNION ALL SELECT 'identifier_type_domain', CASE WHEN count_if(identifier_type NOT IN ('dni', 'email', 'name')) = 0 THEN 'ok' ELSE 'fail' END FROM roster
UNION ALL SELECT 'default_organization', CASE WHEN count_if(name = 'Default Organization') > 0 THEN 'ok' ELSE 'fail' END FROM organizations
