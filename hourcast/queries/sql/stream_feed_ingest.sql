SELECT * REPLACE (
    {repaired_label} AS weather,
    if(guest_users < 0, 0, guest_users) AS guest_users,
    if(registered_users < 0, 0, registered_users) AS registered_users
)
FROM {valid_messages}
