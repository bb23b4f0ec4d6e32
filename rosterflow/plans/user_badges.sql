-- Initials, first name and organization name of every user.
SELECT u.id AS user_id,
  substr(upper(array_to_string(list_transform(list_filter(string_split(u.full_name, ' '), lambda x: x <> ''), lambda x: substr(x, 1, 1)), '')), 1, 2) AS initials,
  split_part(u.full_name, ' ', 1) AS first_name,
  o.name AS organization_name
FROM users u LEFT JOIN organizations o ON o.id = u.organization_id
