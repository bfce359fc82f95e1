"""Feed and message logs small enough to compute every expected metric by hand."""

from tests.tables import at

AS_OF = at("2024-03-10 11:07")

FEED_ROWS = [
    {"user_id": user, "action": action, "time": at(time)}
    for user, action, time in [
        (1, "view", "2024-03-02 23:59:59"),  # just before the seven-day window
        (
            1,
            "view",
            "2024-03-03 00:00:00",
        ),  # start of the window, on a day without messages
        (1, "view", "2024-03-08 09:00:00"),
        (
            2,
            "view",
            "2024-03-08 09:05:00",
        ),  # user 2 receives messages but never sends any
        (2, "like", "2024-03-08 09:06:00"),
        (1, "view", "2024-03-09 10:00:00"),
        (1, "like", "2024-03-09 10:14:59"),  # the last second of a bucket
        (
            2,
            "view",
            "2024-03-09 10:15:00",
        ),  # the first second of the next bucket, which has no messages
        (3, "view", "2024-03-09 10:20:00"),
        (4, "like", "2024-03-09 10:45:00"),  # a bucket without views
        (1, "view", "2024-03-10 10:59:59"),  # the last closed bucket
        (2, "view", "2024-03-10 11:00:00"),  # the open bucket
        (2, "view", "2024-03-11 00:00:00"),  # after AS_OF
    ]
]

MESSAGE_ROWS = [
    {"user_id": user, "receiver_id": receiver, "time": at(time)}
    for user, receiver, time in [
        (
            1,
            2,
            "2024-02-01 08:00:00",
        ),  # membership has no lookback limit, so user 1 qualifies
        (5, 1, "2024-03-08 09:00:00"),  # user 5 never uses the feed
        (5, 1, "2024-03-09 10:01:00"),
        (
            5,
            None,
            "2024-03-09 10:02:00",
        ),  # counts as sender activity, but not as a sent message
        (6, 5, "2024-03-09 10:30:00"),  # a bucket with messages only
        (
            None,
            2,
            "2024-03-09 10:46:00",
        ),  # counts as a sent message, but not as user activity
        (
            3,
            1,
            "2024-03-10 10:50:00",
        ),  # retroactively makes user 3 a member for the previous day too
    ]
]
