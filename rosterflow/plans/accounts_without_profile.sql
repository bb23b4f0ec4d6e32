-- Every account beside its profile.
SELECT a.id AS account_id, a.email, u.id IS NOT NULL AS has_profile, u.email AS profile_email, u.full_name AS profile_name
FROM auth_accounts a LEFT JOIN users u ON u.id = a.id
