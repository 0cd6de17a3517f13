"""Test data for a fictional firm, small enough to compute expected results by hand."""

from datetime import datetime

SOURCE = {
    "src_clients": [
        (1, "Acme", True),
        (2, "Birch", False),
        (3, "Cedar/Co", True),
        (4, None, True),
        (5, "Elm", True),
    ],
    "src_projects": [
        (10, "Site", True, 1, datetime(2020, 1, 5)),
        (11, "App", False, 2, datetime(2020, 3, 1)),
        (12, "Audit", True, 3, datetime(2020, 2, 1)),
        (13, "Stray", True, 99, datetime(2020, 4, 1)),
        (14, "Credit", True, 1, None),
        (15, "Move", True, 3, datetime(2020, 1, 1)),
    ],
    "time_entries": [
        (1, 10, 2.0, 50.0, 100.0),
        (2, 10, 1.5, 40.0, None),
        (3, 12, 0.75, 20.06, None),
        (4, 13, 1.0, 10.0, 20.0),
        (5, 14, -0.5, 0.25, 0.0),
        (6, 15, 0.5, 0.01, 60.0),
        (7, 15, 0.5, 0.01, 60.0),
        (8, 77, 1.0, 10.0, 20.0),
        (9, None, 1.0, 10.0, 20.0),
    ],
}
DESTINATION = {
    "dest_clients": [
        ("recC1", 0, True, "1", "Acme", True, "keep"),
        ("recC2z", 1, True, "2", "Old", True, "keep"),
        ("recC2a", 2, True, "2", "Old", True, "keep"),
        ("recC4", 3, True, "04", "Padded", True, "keep"),
        ("recC5", 4, False, "5", "Elm", True, "keep"),
        ("recC9", 5, True, "9", "Gone", True, "keep"),
    ],
    "dest_projects": [
        ("recP10", 0, True, "10", "1", "Site", "recC1", True, 160.0, 200.0, "keep"),
        ("recP11", 1, True, "11", "2", "App", "recC2z", True, 5.0, 5.0, "keep"),
        ("recP15", 2, True, "15", "1", "Move", "recC1", True, 1.0, 1.0, "keep"),
        ("recP88", 3, True, "88", "9", "Gone", "recC9", True, 1.0, 1.0, "keep"),
    ],
}
TABLES = SOURCE | DESTINATION


def clients(count: int) -> dict[str, list[tuple]]:
    """Return source data containing only ``count`` clients, whose names sort in ID order."""
    return {
        "src_clients": [
            (client_id, f"Client {client_id:03d}", True) for client_id in range(count)
        ]
    }
