-- Next users: provisionable accounts upserted as of 2027-01-01 00:00 UTC.
WITH d AS (
  SELECT arg_min(id, (created_at, id)) AS id FROM organizations WHERE name = 'Default Organization'
), m AS (
  SELECT a.id, a.email,
    CASE WHEN json_valid(a.raw_user_meta_data) AND json_type(a.raw_user_meta_data) = 'OBJECT'
         THEN a.raw_user_meta_data ELSE '{}' END AS j
  FROM auth_accounts a
), f AS (
  SELECT id, email,
    json_extract_string(j, '$.full_name') AS full_name,
    json_extract_string(j, '$.role') AS role,
    json_extract_string(j, '$.organization_id') AS org
  FROM m
), s AS (
  SELECT f.*, CASE
    WHEN org IS NOT NULL AND NOT regexp_full_match(org, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN 'bad_organization'
    WHEN org IS NOT NULL AND org NOT IN (SELECT id FROM organizations) THEN 'unknown_organization'
    WHEN role IS NOT NULL AND role NOT IN ('admin', 'assistant') THEN 'bad_role'
    ELSE 'provisioned' END AS status
  FROM f
), req AS (
  SELECT id AS user_id, status,
    CASE WHEN status = 'provisioned' THEN email END AS email,
    CASE WHEN status = 'provisioned' THEN coalesce(full_name, email) END AS full_name,
    CASE WHEN status = 'provisioned' THEN coalesce(role, 'assistant') END AS role,
    CASE WHEN status = 'provisioned' THEN coalesce(org, (SELECT id FROM d)) END AS organization_id
  FROM s
)
, r AS (SELECT * FROM req WHERE status = 'provisioned')
SELECT coalesce(u.id, r.user_id) AS id,
  CASE WHEN r.user_id IS NOT NULL THEN r.email ELSE u.email END AS email,
  CASE WHEN r.user_id IS NOT NULL THEN r.full_name ELSE u.full_name END AS full_name,
  CASE WHEN r.user_id IS NOT NULL THEN r.role ELSE u.role END AS role,
  CASE WHEN r.user_id IS NOT NULL THEN r.organization_id ELSE u.organization_id END AS organization_id,
  coalesce(u.created_at, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS created_at,
  CASE WHEN r.user_id IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE u.updated_at END AS updated_at
FROM users u FULL OUTER JOIN r ON r.user_id = u.id
