-- Every (table, id, rule) broken: NOT NULL, keys, unique email, enum domains, references.
SELECT 'organizations' AS table_name, id, 'not_null:name' AS rule FROM organizations WHERE name IS NULL
UNION
SELECT 'organizations' AS table_name, id, 'not_null:created_at' AS rule FROM organizations WHERE created_at IS NULL
UNION
SELECT 'organizations', id, 'duplicate_id' FROM organizations GROUP BY id HAVING count(*) > 1
UNION
SELECT 'users' AS table_name, id, 'not_null:email' AS rule FROM users WHERE email IS NULL
UNION
SELECT 'users' AS table_name, id, 'not_null:full_name' AS rule FROM users WHERE full_name IS NULL
UNION
SELECT 'users' AS table_name, id, 'not_null:role' AS rule FROM users WHERE role IS NULL
UNION
SELECT 'users' AS table_name, id, 'not_null:organization_id' AS rule FROM users WHERE organization_id IS NULL
UNION
SELECT 'users' AS table_name, id, 'not_null:created_at' AS rule FROM users WHERE created_at IS NULL
UNION
SELECT 'users' AS table_name, id, 'not_null:updated_at' AS rule FROM users WHERE updated_at IS NULL
UNION
SELECT 'users', id, 'duplicate_id' FROM users GROUP BY id HAVING count(*) > 1
UNION
SELECT 'reg_events' AS table_name, id, 'not_null:organization_id' AS rule FROM reg_events WHERE organization_id IS NULL
UNION
SELECT 'reg_events' AS table_name, id, 'not_null:created_by' AS rule FROM reg_events WHERE created_by IS NULL
UNION
SELECT 'reg_events' AS table_name, id, 'not_null:name' AS rule FROM reg_events WHERE name IS NULL
UNION
SELECT 'reg_events' AS table_name, id, 'not_null:is_deleted' AS rule FROM reg_events WHERE is_deleted IS NULL
UNION
SELECT 'reg_events' AS table_name, id, 'not_null:created_at' AS rule FROM reg_events WHERE created_at IS NULL
UNION
SELECT 'reg_events' AS table_name, id, 'not_null:updated_at' AS rule FROM reg_events WHERE updated_at IS NULL
UNION
SELECT 'reg_events', id, 'duplicate_id' FROM reg_events GROUP BY id HAVING count(*) > 1
UNION
SELECT 'participants' AS table_name, id, 'not_null:event_id' AS rule FROM participants WHERE event_id IS NULL
UNION
SELECT 'participants' AS table_name, id, 'not_null:participant_type' AS rule FROM participants WHERE participant_type IS NULL
UNION
SELECT 'participants' AS table_name, id, 'not_null:full_name' AS rule FROM participants WHERE full_name IS NULL
UNION
SELECT 'participants' AS table_name, id, 'not_null:email' AS rule FROM participants WHERE email IS NULL
UNION
SELECT 'participants' AS table_name, id, 'not_null:area' AS rule FROM participants WHERE area IS NULL
UNION
SELECT 'participants' AS table_name, id, 'not_null:registered_at' AS rule FROM participants WHERE registered_at IS NULL
UNION
SELECT 'participants' AS table_name, id, 'not_null:updated_at' AS rule FROM participants WHERE updated_at IS NULL
UNION
SELECT 'participants', id, 'duplicate_id' FROM participants GROUP BY id HAVING count(*) > 1
UNION
SELECT 'roster' AS table_name, id, 'not_null:event_id' AS rule FROM roster WHERE event_id IS NULL
UNION
SELECT 'roster' AS table_name, id, 'not_null:identifier_type' AS rule FROM roster WHERE identifier_type IS NULL
UNION
SELECT 'roster' AS table_name, id, 'not_null:identifier_value' AS rule FROM roster WHERE identifier_value IS NULL
UNION
SELECT 'roster' AS table_name, id, 'not_null:is_registered' AS rule FROM roster WHERE is_registered IS NULL
UNION
SELECT 'roster' AS table_name, id, 'not_null:uploaded_at' AS rule FROM roster WHERE uploaded_at IS NULL
UNION
SELECT 'roster', id, 'duplicate_id' FROM roster GROUP BY id HAVING count(*) > 1
UNION
SELECT 'users', id, 'duplicate_email' FROM users WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(*) > 1)
UNION
SELECT 'users', id, 'domain:role' FROM users WHERE role NOT IN ('admin', 'assistant')
UNION
SELECT 'participants', id, 'domain:participant_type' FROM participants WHERE participant_type NOT IN ('lead', 'participant', 'attendee')
UNION
SELECT 'roster', id, 'domain:identifier_type' FROM roster WHERE identifier_type NOT IN ('dni', 'email', 'name')
UNION
SELECT 'users', id, 'missing_parent:id' FROM users WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM auth_accounts)
UNION
SELECT 'users', id, 'missing_parent:organization_id' FROM users WHERE organization_id IS NOT NULL AND organization_id NOT IN (SELECT id FROM organizations)
UNION
SELECT 'reg_events', id, 'missing_parent:organization_id' FROM reg_events WHERE organization_id IS NOT NULL AND organization_id NOT IN (SELECT id FROM organizations)
UNION
SELECT 'reg_events', id, 'missing_parent:created_by' FROM reg_events WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users)
UNION
SELECT 'participants', id, 'missing_parent:registered_by' FROM participants WHERE registered_by IS NOT NULL AND registered_by NOT IN (SELECT id FROM users)
UNION
SELECT 'participants', id, 'missing_parent:event_id' FROM participants WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM reg_events)
UNION
SELECT 'roster', id, 'missing_parent:event_id' FROM roster WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM reg_events)
UNION
SELECT 'roster', id, 'missing_parent:registered_participant_id' FROM roster WHERE registered_participant_id IS NOT NULL AND registered_participant_id NOT IN (SELECT id FROM participants)
