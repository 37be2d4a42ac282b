"""A few synthetic athletes and results, with hand-computed expected averages.

The batch and streaming averages differ wherever the two jobs apply different rules.
"""

_BIO_COLUMNS = ("athlete_id", "sex", "height", "weight", "country_noc")
_RESULT_COLUMNS = ("result_id", "athlete_id", "sport", "medal", "country_noc")

BIO_ROWS = [
    dict(zip(_BIO_COLUMNS, row))
    for row in [
        (1, "Male", "180", "80", "USA"),
        (1, " male ", "180", "80", "usa"),  # duplicate after text normalization
        (2, "Male", "190", "70-75", "USA"),
        (3, "Female", "165", "55", "UKR"),  # competed for another country
        (4, "Female", None, None, "FRA"),
        (5, "Male", "170", "70", "USA"),
        (6, "Female", "160", "50", "GER"),  # has no results
    ]
]
RESULT_ROWS = [
    dict(zip(_RESULT_COLUMNS, row))
    for row in [
        (10, 1, "Judo", "Gold", "USA"),
        (11, 1, "Judo", "Gold", "USA"),
        (12, 2, "Judo", "Gold", "USA"),
        (13, 5, "Judo", "Gold", "USA"),
        (13, 5, "Judo", "Gold", "USA"),
        (14, 3, "Rowing", None, "POL"),
        (15, 4, "Rowing", "Bronze", "FRA"),
        (16, 99, "Judo", "Gold", "USA"),
        (17, None, "Judo", "Gold", "USA"),
    ]
]

BATCH_AVERAGES = [
    ("judo", "gold", "male", "usa", 180.0, 230 / 3),
    ("rowing", None, "female", "pol", 165.0, 55.0),
    ("rowing", "bronze", "female", "fra", None, None),
]
STREAM_AVERAGES = [
    ("Judo", "Gold", "Male", "USA", 175.0, 75.0),
    ("Judo", "Gold", " male ", "usa", 180.0, 80.0),
    ("Rowing", None, "Female", "UKR", 165.0, 55.0),
]
