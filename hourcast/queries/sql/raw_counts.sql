-- Every raw row, once per user type, with that type's count as users.
SELECT city_id, station_id, unnest(['guest_users', 'registered_users']) AS user_type,
    unnest([guest_users, registered_users]) AS users
FROM rental_hours
