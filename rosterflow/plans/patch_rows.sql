-- Next users after self-patches of full_name from account metadata, as of 2027-01-01 00:00 UTC.
WITH p AS (
  SELECT id, json_extract_string(raw_user_meta_data, '$.full_name') AS full_name FROM auth_accounts
  WHERE json_valid(raw_user_meta_data) AND json_type(raw_user_meta_data) = 'OBJECT'
    AND json_type(raw_user_meta_data, '$.full_name') = 'VARCHAR'
)
SELECT u.id, u.email, CASE WHEN p.id IS NOT NULL THEN p.full_name ELSE u.full_name END AS full_name,
  u.role, u.organization_id, u.created_at,
  CASE WHEN p.id IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE u.updated_at END AS updated_at
FROM users u LEFT JOIN p ON p.id = u.id
