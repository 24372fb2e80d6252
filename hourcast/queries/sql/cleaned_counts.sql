-- The cleaned hours, once per user type, with that type's count as users.
SELECT *, unnest(['guest_users', 'registered_users']) AS user_type, unnest([guest_users, registered_users]) AS users
FROM {clean_hourly_series}
