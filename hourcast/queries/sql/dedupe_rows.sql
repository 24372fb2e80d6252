SELECT * REPLACE (
        if(guest_users < 0, 0, guest_users) AS guest_users,
        if(registered_users < 0, 0, registered_users) AS registered_users
    ),
    count(*) AS copies
FROM {valid_reports} GROUP BY ALL
